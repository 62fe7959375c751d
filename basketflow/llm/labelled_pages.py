"""Small invented pages whose main text is known, to learn extraction weights from.

Each layout is a page with places for text: ``{main}`` marks main text and
``{other}`` everything else. ``{name}`` takes a class or id name of the list
that belongs to the layout.
"""

#: Names that site templates give to the parts around an article.
AROUND = ("ad ads advert advertisement adverts sponsored sponsor promo promotion banner nav navbar navigation menu "
          "breadcrumb breadcrumbs sidebar aside related recommended share sharing social cookie cookies consent notice "
          "notices alert newsletter subscribe subscription signup login comment comments reply replies discussion disqus "
          "footer header masthead popup modal overlay widget toolbar pagination pager skip search").split()
#: Names that site templates give to the article itself.
INSIDE = "article content main post entry story text body page container wrapper".split()

LAYOUTS = (
    ('<body><header>{other}</header><nav><ul><li><a>{other}</a></li><li><a>{other}</a></li></ul></nav>'
     '<article><h1>{main}</h1><p>{main}</p><div class="{name}"><p>{other}</p></div><p>{main}</p></article>'
     '<footer><p>{other}</p></footer></body>', AROUND),
    ('<body><div class="{name}">{other}</div><main><p>{main}</p><ul><li>{main}</li></ul><p>{main}</p>'
     '<aside>{other}</aside><form><p>{other}</p></form></main><div id="{name}"><p>{other}</p></div></body>', AROUND),
    ('<body><div id="{name}"><h2>{main}</h2><p>{main}</p><table><tr><td>{main}</td></tr></table></div>'
     '<footer>{other}</footer></body>', INSIDE),
    ('<body><section class="{name}"><article><header><h1>{main}</h1></header><p>{main}</p><blockquote>{main}</blockquote>'
     '<section class="comments"><article><p>{other}</p></article></section></article></section></body>', INSIDE),
    ('<body><h1>{main}</h1><p>{main}</p><p>{main}</p><dialog>{other}</dialog><menu>{other}</menu></body>', ("",)),
)

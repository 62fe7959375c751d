"""Page extraction, web archives and nearest neighbours on small made-up rows."""

import hashlib

import numpy as np
import pytest

from basketflow.llm import main_text, nearest, warc


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li><a>Home</a></li></ul></nav>"
            "<!-- x --><div class='ad'>Buy this very good thing today.</div><article><h1>A title</h1><p>One &amp; two\n  <b>three<p>Four.<br>Five"
            "<form><p>Your name</p></form><div class=\"comments\"><p>First!</p></div><p>Last</article><footer>&copy; someone</footer></body></html>")
    assert main_text.main_text(page) == "A title\nOne & two three\nFour. Five\nLast"


@pytest.mark.parametrize("page, text", [
    ("<body><div><p>A</p><p>B</p></div></body>", "A\nB"),
    ('<article><div class="column"><p>A</p></div></article>', "A"),
    ("<article><section><p>A</p></section><p>B</p></article>", "A\nB"),
    ('<article class="post no-comments"><p>A</p></article>', "A"),
    ('<body class="has-sidebar"><table><tr><td><p>A</td></tr></table></body>', "A"),
    ('<article><p>A</p><svg width="1"/><p>B</p><button-group>C</button-group><p>D</p></article>', "A\nB\nC\nD"),
    ('<article><p>A</p><p class="advert">Buy<ul><li>one<li class="share">Send<li>two</ul></article>', "A\none\ntwo"),
    ('<article><table><tr><td>x<td class="sidebar">menu<td>y</table><p>E <span class="advert">Buy <span>now</span> it</span> F</p></article>', "x\ny\nE F"),
    ('<div id="wrap"><div><h2>T</h2><p>Text</p></div><div class="col sidebar"><p>side</p></div></div><div class="site-footer">foot</div>', "T\nText"),
])
def test_main_text_of_layouts_not_learned_from(page, text):
    assert main_text.main_text(page) == text


def test_main_text_of_odd_pages(spark):
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<script>x", "plain  words\nonly")] == ["", "", "", "", "plain words only"]
    rows = [(1, "u", None), (2, None, "<p>é x</p>" * 3), (None, "u", "a" * 100_000)]
    found = {r.page_id: r for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "" and found[2].n_chars == 11 and found[None].n_chars == 100_000


def test_archives_round_trip(spark):
    long = "é" * 700
    rows = [(1, "u", long), (2, None, long), (3, "u v", long), (4, "u", "s"), (5, "u", "s"), (6, "u", None)]
    rows += [(10 + i, f"http://x/{i}", f"<p>{i}</p>" * 40) for i in range(60)]
    path = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{np.random.default_rng().integers(1 << 60)}"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 3, 2: 3}


def test_archives_of_repeated_rows_and_of_none(spark):
    rows, schema = [(1, "u", "<p>same</p>" * 200)] * 30 + [(None, None, "x")] * 2, "page_id long, url string, html string"
    for some in (rows, []):
        path = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{np.random.default_rng().integers(1 << 60)}"
        warc.write_archives(spark.createDataFrame(some, schema), path)
        assert warc.read_archives(spark, path).count() == len(some)


def test_nearest_equals_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = [r.integers(-300, 300, 8).tolist() for _ in range(300)] + [[5] * 8] * 200 + [None, [], [7]]
    rows = list(enumerate(vectors))
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, vec array<long>"), (nearest.F.col("vec_id") % 50) == 0)
    matrix = {i: np.array(v + [0] * (8 - len(v))) for i, v in rows if v is not None}
    want = []
    for q in (i for i in matrix if i % 50 == 0):
        scores = sorted((-int(matrix[q] @ x), i) for i, x in matrix.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == want


def test_nearest_in_cells_of_several_slices(spark, monkeypatch):
    rows = [(i, [i % 7, i % 11, i % 13]) for i in range(400)]
    frame = spark.createDataFrame(rows, "vec_id long, vec array<long>")
    want = sorted(map(tuple, nearest.nearest(frame, nearest.F.col("vec_id") % 20 == 0).collect()))
    monkeypatch.setattr(nearest, "SLICE_ROWS", 5)
    assert sorted(map(tuple, nearest.nearest(frame, nearest.F.col("vec_id") % 20 == 0).collect())) == want and len(want) == 200


def test_queries_are_not_sent_to_every_task(spark):
    """A query goes to many cells, which Spark's estimate of the size leaves out."""
    found = nearest.nearest(spark.range(300).selectExpr("id vec_id", "array(id % 7, id % 11) vec"), nearest.F.col("vec_id") % 50 == 0)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [1.5, 2.0]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, None), (5, [float("inf"), 0.0]), (6, [-0.0001, 0.5])]
    found = spark.createDataFrame(rows, "vec_id long, v array<float>").select("vec_id", nearest.whole_numbers(nearest.F.col("v")).alias("v"))
    assert {r.vec_id: r.v for r in found.collect()} == {1: [1536, 2048], 2: None, 3: None, 4: None, 5: None, 6: [-1, 512]}
    assert nearest.nearest(found.where("vec_id = 4").withColumnRenamed("v", "vec"), nearest.F.lit(True)).count() == 0

"""Manifest, rearranged documents and fingerprints against plain versions. All texts are made up."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketflow.llm import fill_in_middle, merkle, simhash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- manifest -------------------------------------------------------------------

def tree(leaves, width):
    """Root and, per leaf, the siblings from the lowest level up."""
    nodes, proofs, of = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + width] for i in range(0, len(nodes), width)]
        for k, at in enumerate(of):
            run = runs[at // width]
            proofs[k] += run[:at % width] + run[at % width + 1:]
        of = [at // width for at in of]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("width", [2, 3, 8])
def test_manifest_equals_plain_trees(spark, width):
    sizes = {None: 1, "": 2, "de": 75, "en": 8, "é": 9}
    rows = [(i if i != 5 else None, lang, sha(f"{lang}{i // 2}")) for lang, n in sizes.items() for i in range(n)]
    shuffled = random.Random(1).sample(rows, len(rows))
    frame = spark.createDataFrame(shuffled, "id long, lang string, leaf string").withColumn("root_of", F.lit(1))
    found = merkle.manifest(frame, "lang", ["id"], "leaf", width).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "proof", merkle.proof_digest(F.col("proof"))).collect()
    expected, subroots, below = [], [], {}
    for lang in sizes:
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subroot, proofs = tree([r[2] for r in members], width)
        subroots.append(subroot)
        below[lang] = members, subroot, proofs
    root, above = tree(subroots, width)
    for (lang, (members, subroot, proofs)), upper in zip(below.items(), above, strict=True):
        expected += [(i, lang, leaf, subroot, root, sha("".join(p + upper)), root) for (i, _, leaf), p in zip(members, proofs, strict=True)]
    got = [(r.id, r.lang, r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_manifest_of_one_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, sha("x"))], "id long, lang string, leaf string")
    row = merkle.manifest(one, "lang", ["id"], "leaf").first()
    assert (row.subroot, row.root, row.proof) == (sha("x"), sha("x"), [])
    assert merkle.manifest(one.limit(0), "lang", ["id"], "leaf").count() == 0


def test_changed_rows_miss_the_root(spark, tmp_path):
    rows = [(i, f"Text {i}" if i % 4 else None, "en" if i % 3 else None, None, i) for i in range(60)] + [(99, "no capitals", "x", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in merkle.document_manifest(spark, str(tmp_path)).collect()}
    for doc_id, text, lang, source, n in rows:
        parts = [str(doc_id), source, lang, str(n), text]
        assert found[doc_id].leaf == sha("".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))
        changed = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None and text != text.lower()
        assert found[doc_id].verified == (not changed) and len({r.root for r in found.values()}) == 1


# --- filling in the middle --------------------------------------------------------

@pytest.mark.parametrize("block", [1, 7, 4096])
def test_line_index_finds_every_line_end(block):
    r = random.Random(2)
    for n in range(60):
        text = "".join(r.choice("ab\n\né漢🙂") for _ in range(n * 3))
        index, lines = fill_in_middle.LineIndex(text.encode(), block), re.findall(r"[^\n]*\n|[^\n]+", text)
        assert index.lines == len(lines)
        for k in range(len(lines) + 1):
            start = "".join(lines[:k])
            assert index.end_of(k) == (len(start.encode()), len(start))


def test_rearranged_documents(spark):
    texts = {1: "a\nb\nc", 2: "é\n" * 5000, 3: None, 4: "", 5: "has <S> in it\nx", 6: "\n", 7: "one line", 8: "<<P\n>S>\n<M"}
    texts |= {i: "".join(f"line {i} {k}\n" for k in range(i)) for i in range(10, 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n", F.lit("kept out"))
    found = fill_in_middle.fill_in_middle(docs).withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: r.text for r in found} == {k: v or "" for k, v in texts.items()}
    for r in found:
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha(f"7:{r.doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if r.doc_id in (3, 4, 5):
            want = "plain", None, None, text
        elif h[3] % 100 < 50:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(lines), *want)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, share=0).collect()} == {"plain"}
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(docs, marks=("<<", "<S>", "<M>"))


# --- fingerprints -------------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest id reachable from every id, by comparing all pairs of fingerprints."""
    least = {}
    for p, i in prints:
        least[p] = min(least.get(p, i), i)
    changed = True
    while changed:
        changed = False
        for p in least:
            low = min(least[q] for q in least if (p ^ q).bit_count() <= 2)
            changed, least[p] = changed or low < least[p], low
    return least


def test_fingerprints_and_components(spark):
    r = random.Random(3)
    base = [f"w{r.randrange(10**6)}" for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "One two", "É one two", "x " * 70_000]
    texts += [" ".join(f"w{r.randrange(10**6)}" for _ in range(r.randrange(1, 60))) for _ in range(200)]
    for _ in range(150):  # near copies
        copy = list(base)
        for _ in range(r.randrange(4)):
            copy[r.randrange(400)] = "new"
        texts.append("  ".join(copy).upper())
    rows = list(enumerate(texts, 10))
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = {i: plain_fingerprint(t) for i, t in rows}
    assert {x.doc_id: int(x.fingerprint, 16) for x in found} == expected and all(len(x.fingerprint) == 16 for x in found)
    least = classes([(p, i) for i, p in expected.items()])
    assert {x.doc_id: x.component_id for x in found} == {i: least[p] for i, p in expected.items()}
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_entries_are_not_sent_to_every_task(spark):
    """There are 64 entries to a fingerprint, which Spark's estimate of their size leaves out."""
    found = simhash.links(spark.range(500).selectExpr("xxhash64(id) print"))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("crowd", [1, 16, 10**6])
def test_links_join_all_near_fingerprints(spark, monkeypatch, crowd):
    """Many fingerprints share a half, so that both ways of joining them are used."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r = random.Random(4)
    prints = {(r.choice([5, 7, 1 << 31]) << 32) | r.getrandbits(9) for _ in range(150)} | {r.getrandbits(32) << 32 | 77 ^ 1 << r.randrange(32) for _ in range(150)}
    prints |= {p ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for p in r.sample(sorted(prints), 60)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    found = simhash.links(spark.createDataFrame([(s,) for s in signed.values()], "print long")).collect()
    assert all(((x.a ^ x.b) & (1 << 64) - 1).bit_count() <= 2 for x in found)
    root = {s: s for s in signed.values()}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for x in found:
        root[top(x.a)] = top(x.b)
    least = classes([(p, p) for p in prints])
    groups = {}
    for p in prints:
        groups.setdefault(top(signed[p]), set()).add(least[p])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(least.values()))

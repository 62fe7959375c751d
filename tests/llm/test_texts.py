"""Operations on document texts against brute force, exact round trips and held-out accuracy. All texts are made up."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import language, leaks, mixing, near_copies, sieve, token_files, word_model
from tests.oracle import data_dir

SCHEMA = "doc_id long, text string"


def words(n, seed, size=10**6):
    r = random.Random(seed)
    return [f"w{r.randrange(size)}" for _ in range(n)]


# --- repeated strings ---------------------------------------------------------

def without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[doc_id] = len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()
    return out


def test_marks_hold_all_hashes_that_occur_twice(spark):
    """Also where the two are in different tasks, and however often one hash occurs."""
    hashes = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 30_000)
    rows = spark.createDataFrame([(int(x),) for x in [*hashes, *hashes[:100], *hashes[:1].repeat(5000)]], "x long").repartition(6)
    packed = rows.mapInArrow(lambda batches: sieve.dealt((b.column("x").to_numpy().view(np.uint64) for b in batches), 2), "share int, hashes binary")
    assert packed.agg(F.sum(F.length("hashes"))).first()[0] <= 8 * (30_100 + 12)
    found = sieve.marked(sieve.marks(packed, 2), hashes.view(np.uint64))
    assert found[:100].all() and found[100:].sum() < 10


# --- near copies --------------------------------------------------------------

def test_signatures_estimate_weighted_similarity():
    text = words(400, 2)
    changed = text[:50] + words(15, 3) + text[65:]
    bags = [" ".join(text), " ".join(changed), "a b " * 9, "a b " * 8 + "a c"]
    signed = near_copies.signatures(*near_copies.bags(bags), 4, 4000)
    for a, b in ((0, 1), (2, 3)):
        sets = [Counter(zip(*[bags[k].split()[i:] for i in range(5)])) for k in (a, b)]
        exact = (sets[0] & sets[1]).total() / (sets[0] | sets[1]).total()
        assert abs((signed[a] == signed[b]).mean() - exact) < 0.03


def test_near_copy_classes(spark):
    common, r, base = words(150, 4), random.Random(5), words(200, 6)
    rows = [(i, " ".join(common + words(45, 100 + i))) for i in range(40)]  # alike, but under the limit
    for i in range(200, 260):
        text = list(base)
        text[r.randrange(200)] = text[r.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(text)))
    rows += [(500, rows[7][1] + " end"), (501, rows[7][1]), (600, None), (601, ""), (602, "!!"), (603, "?!"), (None, "a b"), (604, "One, two"), (605, "one two")]
    found = {x.doc_id: (x.class_id, x.kept) for x in near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {found[i][0] for i in range(200, 260)} == {200}
    assert all(found[i] == (i, True) for i in range(40))
    assert found[500] == found[501] == (7, False)
    assert found[601] == (600, False) and found[605] == (604, False)
    assert found[602][1] and found[603][1] and found[None] == (None, True)


def links_between_classes(spark, starts, near):
    """Links found in one band of texts that are stretches of 300 words; starts up to 32 words apart make two similar."""
    text = words(1000, 10)
    texts = [" ".join(words(300, 700 + i) if k is None else text[k:k + 300]) for i, k in enumerate(starts)]
    alone = spark.createDataFrame([(i, [1]) for i in range(len(texts))], "doc_id long, bands array<long>")
    found = near_copies._between_classes(spark.createDataFrame(list(enumerate(texts)), SCHEMA), alone, spark.createDataFrame(near, "a long, b long"), 0.8)
    return {(x.a, x.b) for x in found.collect()}


def test_documents_linked_to_a_centre_still_link_others(spark):
    assert links_between_classes(spark, [0, 25, 50] + [None] * 9, []) == {(0, 1), (1, 2)}


def test_inner_members_of_a_class_link_others(spark):
    # of the class 0, 1, 2 only document 1 is similar to document 3
    assert links_between_classes(spark, [25, 50, 0, 75], [(0, 1), (0, 2)]) == {(1, 3)}
    assert links_between_classes(spark, [25, 50, 0, 75] + [None] * 9, [(0, 1), (0, 2)]) == {(0, 2), (1, 3)}


def test_rare_shingles_propose_every_similar_pair(spark):
    common, r = words(120, 8), random.Random(9)
    texts = [" ".join(words(r.randrange(25), 300 + i) + common + common[:r.randrange(30)]) for i in range(60)]
    roots = [i - i % 3 if i < 12 else i for i in range(60)]
    left = spark.createDataFrame(list(enumerate(roots)), "doc_id long, root long")
    found = near_copies._by_rare_shingles(spark.createDataFrame(list(enumerate(texts)), SCHEMA), left, 0.8).collect()
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    apart = {(a, b) for b in range(60) for a in range(b) if roots[a] != roots[b]}
    similar = {(a, b) for a, b in apart if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()}
    assert similar and similar <= {(x.a, x.b) for x in found} < apart


# --- benchmark leaks ----------------------------------------------------------

def test_leaks_equal_shingle_search(spark):
    items = [(i, " ".join(words(n, 300 + i, 3000))) for i, n in enumerate([5, 12, 40, 60, 150, 300])] + [(90, None), (91, "too short"), (92, "")]
    noise = lambda n, seed: " ".join(words(n, seed, 3000))
    docs = [(i, f"{noise(30 * i, i)} {items[i][1].upper()}! {noise(200, 50 + i)}") for i in range(6)]
    half = items[3][1].split()
    docs += [(10, noise(2000, 60)), (11, None), (12, ""), (13, " ".join(half[:30]) + " " + noise(100, 61)), (14, items[3][1] + "\n" + items[1][1])]
    found = leaks.leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(6)} | {(14, 3), (14, 1)}
    parts = leaks.leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), index_chars=2000)
    assert {(r.doc_id, r.item_id) for r in parts.collect()} == {(r.doc_id, r.item_id) for r in found}


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "床前明月光疑是地上霜举头望明月低头思故乡"
    docs = [(1, "He said: Blue-green moon rises!"), (2, "moon green blue rises"), (3, "blue"), (4, "green moon"), (5, None),
            (6, "前言" + chinese + "后记"), (7, "床前的故乡没有明月"), (8, "他望明月而去")]
    items = [(10, "blue green moon"), (11, chinese), (12, "望明月"), (13, None), (14, "?!"), (15, "blue green moon")]
    found = leaks.leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (1, 15), (6, 11), (6, 12), (8, 12)]


def test_no_leaks_without_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.leaks(spark.createDataFrame([(1, "a b c d e f")], SCHEMA), none).count() == 0


# --- language -----------------------------------------------------------------

def test_language_on_held_out_documents(spark):
    root = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    found = language.document_languages(spark, root).where("held_out").collect()
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.98
    assert np.mean([r.rejected for r in found]) < 0.01


def test_language_of_odd_texts(spark):
    model = language.train(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    names, scores, rejected = model.predict([None, "", "123 !?", "the dog", "und die"])
    assert names == ["und"] * 3 + ["en", "de"] and not scores[:3].any() and rejected[:3].all() and (scores <= 1).all()
    empty = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert empty.predict(["text"])[0] == ["und"]


# --- mixture ------------------------------------------------------------------

def test_raking_meets_every_target():
    r = np.random.default_rng(1)
    tokens, codes = r.integers(100, 1000, 24).astype(float), [np.arange(24) % 4, np.arange(24) // 4 % 3, np.arange(24) // 12]
    targets = [mixing.tempered(np.bincount(c, tokens), 0.8) * tokens.sum() / 2 for c in codes]
    keep = mixing.rake(tokens, codes, targets)
    assert keep.max() <= 1
    for code, target in zip(codes, targets):
        assert np.allclose(np.bincount(code, keep * tokens), target, rtol=1e-6)


def test_mixture_keeps_every_row_with_its_probability(spark):
    rows = [(i, "a b c" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", "en", "prose") for i in range(60)]
    schema = "doc_id long, text string, source string, lang string, topic string"
    found = mixing.mix(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 60 and all(0 <= r.probability <= 1 for r in found)
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0


def test_mixture_of_documents_with_columns_of_the_same_names(spark):
    rows = [(i, "a b", "s", "en", "prose", 7.0, "x", 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string, Probability double, source_key string, tokens int")
    found = mixing.mix(docs)
    assert found.columns == ["doc_id", "text", "source", "lang", "topic", "source_key", "tokens", "probability", "kept"]
    assert all(r.source_key == "x" and r.tokens == 2 and abs(r.probability - 0.6) < 1e-6 for r in found.collect())


def test_every_source_has_its_own_target(spark, monkeypatch):
    from pyspark.sql import functions as F
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.format_string("s%04d", F.pmod("id", F.lit(400))).alias("source"),
                                    F.lit("en").alias("lang"), F.lit("prose").alias("topic"))
    assert all(abs(r.probability - 0.6) < 1e-6 for r in mixing.mix(docs).collect())
    for few in (mixing.FEW_CELLS, 0):  # in memory and as a table
        monkeypatch.setattr(mixing, "FEW_CELLS", few)
        found = mixing.mix(docs, {"source": {"s0399": 1, "other": 999}}, kept_share=0.5).collect()
        assert len(found) == 1200
        assert all(abs(r.probability - (0.2 if r.source == "s0399" else 0.4995 * 400 / 399)) < 1e-3 for r in found)


# --- token files --------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_tokenizer(tokenizer):
    texts = ["", " ", "  a b", "a  b", "a \n b", "a b ", "a\n b c", "\xa0x y　 z", "it's  they'll 123 456", "a\tb c\t d", "\n", "x\x1c y z",
             "<|endoftext|> hi x<|endoftext|>y <|endoftext|>", "word \n next word"]
    found = token_files.Encoder(tokenizer.to_str()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_blocks_decode_at_random():
    r = np.random.default_rng(2)
    docs = [r.integers(0, 6, n).astype("<u4") for n in (0, 1, 5000, 300)] + [np.zeros(1000, "<u4")]
    data = token_files.pack([4, None, 6, 7, 8], [d.tobytes() for d in docs]) + b"\n"
    block, = token_files.blocks(data)
    assert len(block.rules) and block.doc_ids[1] == -(1 << 63)
    for i, ids in enumerate(docs):
        assert (block.ids(i) == ids).all()
    assert (block.ids(2, 777, 3210) == docs[2][777:3210]).all() and (block.ids(4, 1, 2) == docs[4][1:2]).all()


def test_token_files_round_trip(spark, tokenizer):
    rows = [(9, "b c"), (3, None), (5, ""), (1, "a b a b a b"), (7, " ".join(words(3000, 8)))]
    found = token_files.tokenized(spark.createDataFrame(rows, SCHEMA)).collect()
    start, want = 0, []
    for doc_id, text in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == want


# --- word model ---------------------------------------------------------------

def test_word_model_scores(spark):
    root = data_dir("sf0.001")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(w for r in rows if not held(r.doc_id) for w in [*word_model.words(r.text), None])
    n, v = counts.total(), len(counts)
    found = {r.doc_id: r for r in word_model.document_scores(spark, root).collect()}
    for r in rows:
        tokens = [*word_model.words(r.text), None]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        got = found[r.doc_id]
        assert (got.held_out, got.n_tokens, got.n_known, got.train_tokens) == (held(r.doc_id), len(tokens), sum(w in counts for w in tokens), n)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)
    tests = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in tests) > sum(r.base_score for r in tests)


def test_class_probabilities_sum_to_one():
    weights = word_model.train_classes(*word_model.triples(np.array([1, 2, 3, word_model.END] * 50)), epochs=1)
    assert np.allclose((10.0 ** word_model.normalised(*weights)).sum(-1), 1, atol=1e-3)


def test_long_documents_teach_contexts(spark):
    model = word_model.fit(spark.createDataFrame([(1, "one two three " * 3000)], SCHEMA))[0]
    one, two, three = (model.head_class[model.head[w]] for w in (b"one", b"two", b"three"))
    assert model.table[one, two, three] > math.log10(0.6)


def test_word_model_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "A b")], SCHEMA)
    from pyspark.sql import functions as F
    assert all(r.n_tokens >= 1 and r.score <= 0 for r in word_model.score(docs, F.col("doc_id") == 3).collect())

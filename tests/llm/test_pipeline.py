"""The corpus pipeline, stage by stage, on made-up documents."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    sentence = {"en": "the cat and the dog went to the old house near wood number", "de": "der Hund und die Katze gingen zum alten Haus am Wald Nummer"}
    rows = [(i, " ".join(f"{sentence[lang]} {i * 31 + k}" for k in range(6)), lang, f"s{i % 3}", 1, "x")
            for i in range(60) for lang in [("en", "de")[i % 2]]]
    leak = "a benchmark question about seven green bottles on a wall"
    rows += [(100, rows[0][1], "en", "s0", 1, None), (101, "12345", None, None, None, None), (102, None, None, None, None, None),
             (103, f"{rows[4][1]} {leak} {rows[8][1]}", "en", "s1", 1, None)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = spark.createDataFrame(rows, COLUMNS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert ids[0] == {*range(60), 100, 103}
    assert ids[1] == {*range(60), 103}
    assert ids[2] == set(range(60))
    assert ids[3] and ids[3] <= ids[2]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(ids[3])

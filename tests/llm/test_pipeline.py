"""Stages of the training-corpus pipeline on small, odd rows."""

import corpus_pipeline

ITEM = "the quick survey of nine northern rivers found that salmon return later every spring than before"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], SCHEMA)


def test_one_document_stays_of_each_group(spark):
    rows = [(5, "one text here now"), (3, "one text here now"), (3, "one text here now"), (3, "another thing altogether said"),
            (None, "one text here now"), (None, "nobody knows my number today"), (9, None), (8, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, frame(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, "nobody knows my number today"), (3, "another thing altogether said"), (3, "one text here now"), (8, "")]


def test_leaks_go_whatever_their_id(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"see {ITEM} ok"), (4, f"again {ITEM}"), (4, "clean text"), (None, "clean too"), (None, None)]
    kept = corpus_pipeline.drop_leaks(spark, frame(spark, rows), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "clean too"), (4, "clean text")]

"""The corpus pipeline on a few rows that are made up here."""

import corpus_pipeline


def test_texts_stay_where_no_language_is_known(spark):
    docs = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = corpus_pipeline.with_language(spark, frame, "")
    assert got.columns == frame.columns and sorted(r.doc_id for r in got.collect()) == [1, 4]


def test_each_stage_takes_effect(spark, scratch_dir):
    common = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(k, f"text number {k} with words {k * 7} and {k * 11} more", "en", "a") for k in range(40)]
    docs += [(100, common, "en", "b"), (101, common, "en", "a"), (102, "123", None, "a"), (103, None, "en", None), (None, common, "en", "a")]
    docs += [(104, "benchmark item of exactly ten words is right here now", "en", "a"), docs[0]]
    columns = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(docs, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    items = [("i", "Benchmark item of exactly ten words is right here now!")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    got = corpus_pipeline.run(spark, scratch_dir)
    assert got.columns == ["doc_id", "text", "lang", "source", "shard"]
    ids = [r.doc_id for r in got.collect()]
    assert not {102, 103, 104} & set(ids)
    assert len({i for i in ids if i in (100, 101, None)}) == 1

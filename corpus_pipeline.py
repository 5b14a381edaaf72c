"""Turns raw documents into a training corpus: five stages, each stored before the next.

Documents without a language go, one of each group of near copies stays, documents that
repeat benchmark items go, sources are mixed to their weights, and what is left is placed
on shards. Stages know rows by a hash of id and text, so documents without an id, or with
another's, are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedscope import runtime
from feedscope.llm import languages, mixing, near_copies, search, shards

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 256


def _keyed(docs: DataFrame) -> DataFrame:
    """``key`` and the document as one column, so that no name of its columns can clash."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))


def with_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose text has a language: null texts and those without a letter go.

    Where no document has a label there is no language to tell, and only the text counts."""
    model = languages.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), "text")
    found = languages.identify(whole, model, ["doc"])
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, and
    one row of each document that is there several times."""
    rows = _keyed(docs)
    groups = near_copies.near_copies(rows.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text")))
    kept = groups.where("kept").select(F.col("doc_id").alias("key"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, "key", "left_semi").withColumn("nth", nth).where("nth = 1").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that share no ten words in a row, and no whole shorter item, with a benchmark."""
    rows = _keyed(docs)
    index = search.build_index(rows.select("key", F.col("doc.text").alias("text")), "key")
    found = search.benchmark_overlaps(index, spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    leaks = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("key"))
    return rows.join(leaks, "key", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Each document as often as the mix of sources uses it, which may be never."""
    rows = _keyed(docs)
    size = F.coalesce(F.regexp_count("doc.text", F.lit(mixing.WORDS)), F.lit(0))
    sized = rows.select(F.col("key").alias("doc_id"), F.array("doc.source").alias("sources"), size.alias("size"))
    used, _ = mixing.mix_sources(sized, SOURCE_WEIGHTS)
    copies = used.where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return rows.join(copies, "key").select("doc", times.alias("copy")).select("doc.*")


def on_shards(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents with their shard."""
    return shards.place(docs, F.col("doc_id"), shards.shard_names(SHARDS))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", on_shards),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corpus made from the documents in ``table_dir``."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = runtime.store(stage(spark, docs, table_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

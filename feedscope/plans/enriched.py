"""One table of posts with everything that the reports ask about worked out once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.places import first_place
from feedscope.functions.text import hashtags, retweet_source
from feedscope.functions.time import iso_instant, utc_date
from feedscope.operators.countries import post_country_pairs
from feedscope.operators.geo import author_home_countries
from feedscope.operators.posts import earliest_rows
from feedscope.operators.rules import match_rules
from feedscope.runtime import broadcast_if_small, job_dir, store
from feedscope.sources.tables import read_table

COLUMNS = ["post_id", "author_id", "captured_at", "created_at", "text", "lang", "origin", "origin_source", "countries", "hashtags",
           "rule_ids", "reshared"]


def enrich(posts: DataFrame, places: DataFrame, countries: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per post, from its earliest capture.

    ``origin`` is the country of the post's own place, else that of the place its id stands
    for, else the one its author posts from most; ``origin_source`` says which. ``countries``,
    ``hashtags`` and ``rule_ids`` are what the text names, sorted, and empty if there is none.
    """
    fields = {"text": F.col("data.text"), "lang": F.col("data.lang"), "created": F.col("data.created_at"),
              "place_id": F.col("data.geo.place_id"), "country": first_place("country")}
    kept = store(earliest_rows(posts.withColumns(fields), ["author_id", *fields]), "earliest_posts")

    # Countries and rules are looked up in the shape of the post table.
    own = F.struct(F.array(F.struct("country")).alias("places"))
    texts = kept.select("post_id", F.struct("text").alias("data"), own.alias("includes"))
    named = post_country_pairs(texts, countries).select("post_id", "referenced", F.lit(None).cast("bigint").alias("rule_id"))
    matched = match_rules(texts, rules).select("post_id", F.lit(None).cast("string").alias("referenced"), "rule_id")
    found = named.unionByName(matched).groupBy("post_id").agg(
        *(F.array_sort(F.collect_set(c)).alias(name) for c, name in (("referenced", "countries"), ("rule_id", "rule_ids")))
    )

    known = broadcast_if_small(places.select("place_id", F.col("country").alias("place_country")))
    homes = author_home_countries(posts).select("author_id", "home_country")
    sources = {"post": "country", "place": "place_country", "author": "home_country"}
    origin = F.coalesce(*(F.when(F.col(c) != "", F.struct(F.col(c).alias("name"), F.lit(s).alias("source"))) for s, c in sources.items()))
    tags = F.array_sort(F.array_distinct(hashtags("text")))
    none = F.array()
    return (
        kept.join(found, "post_id", "left").join(known, "place_id", "left").join(homes, "author_id", "left")
        .withColumns({
            "created_at": iso_instant("created"), "origin": origin["name"], "origin_source": origin["source"],
            "countries": F.coalesce("countries", none.cast("array<string>")), "hashtags": F.coalesce(tags, none.cast("array<string>")),
            "rule_ids": F.coalesce("rule_ids", none.cast("array<bigint>")), "reshared": retweet_source("text"),
        })
        .select(*COLUMNS)
    )


def enriched_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The enriched table of all posts, stored by UTC day of capture (``capture_date``)."""
    root = table_dir or job_dir(spark, "enriched_posts")
    rows = enrich(*(read_table(spark, data_dir, t) for t in ("posts", "places", "countries", "stream_rules")))
    dated = rows.withColumn("capture_date", utc_date("captured_at"))
    dated.hint("rebalance", "capture_date").write.mode("overwrite").partitionBy("capture_date").parquet(root)
    return spark.read.schema(dated.schema).parquet(root).select(*COLUMNS)

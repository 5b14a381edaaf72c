"""Landing jobs: raw feed lines to typed posts, quarantine, file health and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import file_time, utc_date
from feedscope.operators import posts as post_ops, rules
from feedscope.operators.stored import _fs, merge_insert_only, not_stored
from feedscope.runtime import job_dir
from feedscope.sources import feeds
from feedscope.sources.tables import read_table, stream_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def land_lines(lines: DataFrame, root: str) -> DataFrame:
    """Append the published lines not landed before to the landing table at
    ``root``, partitioned by outcome and capture date, and return the whole table.

    Landed posts and quarantined lines (with their reason and raw text) go out in one
    write, in folders of their own; blank keep-alive lines are left out. A rerun adds the lines that are missing, also those of files
    that an interrupted run left in part.
    """
    spark = lines.sparkSession
    classified = feeds.lines_to_store(lines)
    fs, hroot, _ = _fs(spark, root)
    if fs.exists(hroot):
        done = spark.read.schema(classified.schema).parquet(root)
        dates = lines.select(utc_date(file_time("source_file")).alias("capture_date"))
        classified = not_stored(classified, done, ["source_file", "line_no"], "capture_date", dates)
    classified.write.mode("append").partitionBy("outcome", "capture_date").parquet(root)
    return spark.read.schema(classified.schema).parquet(root)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.landed_posts(spark.read.parquet(root))


def land_feed_files(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Typed post table from the raw lines of published feed files (one row per post
    line, capture time from the file name), written partitioned by capture date."""
    root = table_dir or job_dir(spark, "landed_feed")
    land_lines(_lines(spark, data_dir), root)
    return read_landed(spark, root)


def quarantined_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published, non-blank feed lines that cannot land as posts, with the reason."""
    return feeds.quarantined_lines(feeds.classify_lines(feeds.published(_lines(spark, data_dir))))


def filtered_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the posts of filtered feeds hold the rules they were delivered for."""
    landed = feeds.landed_posts(feeds.classify_lines(feeds.published(_lines(spark, data_dir))))
    return rules.audit_deliveries(landed, read_table(spark, data_dir, "stream_rules"))


def feed_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_file_stats(_lines(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf field path and its type, inferred over all raw feed lines."""
    leaves = feeds.schema_leaves(feeds.inferred_schema(_lines(spark, data_dir)))
    return spark.createDataFrame(leaves, "path string, type string")


def roll_feed_files(spark: SparkSession, data_dir: str, lines_per_file: int = 1000,
                    out_dir: str | None = None) -> DataFrame:
    """Land every feed line as text files of at most ``lines_per_file`` lines.

    The lines are read as a stream and written by the file sink: a file is published
    in the sink's log only once complete, and the checkpoint lets a stopped run resume
    without losing or repeating lines. The files are read back through the sink log.
    """
    root = out_dir or job_dir(spark, "rolled_feed")
    stream = stream_table(spark, data_dir, "feed_lines").select(F.col("line").alias("value"))
    query = (
        stream.writeStream.format("text")
        .option("path", f"{root}/files")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("maxRecordsPerFile", lines_per_file)
        .option("lineSep", "\n")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_rolled(spark, f"{root}/files")


def read_rolled(spark: SparkSession, path: str) -> DataFrame:
    """Lines of rolled files with the name of the file holding each."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")
    )


MERGE_COLUMNS = ["author_id", "captured_at", "source_file", "line_no", "text", "lang"]


def merge_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert two batches into a post table keyed by post id: first the stored posts,
    then the posts landed from the raw feed lines. A batch inserts only post ids not
    yet stored (its earliest capture of each); stored posts are never overwritten, so
    running a batch again changes nothing."""
    root = table_dir or job_dir(spark, "post_table")
    first = post_ops.earliest_rows(
        read_table(spark, data_dir, "posts").select(
            "post_id", "author_id", "captured_at", "source_file", "line_no",
            F.col("data.text").alias("text"), F.col("data.lang").alias("lang"),
        ),
        ["author_id", "text", "lang"],
    )
    landed = land_feed_files(spark, data_dir, f"{root}/_landing")
    second = post_ops.earliest_rows(landed, ["author_id", "text", "lang"])
    cols = ["post_id", *MERGE_COLUMNS]
    merge_insert_only(f"{root}/table", first.select(*cols).withColumn("batch", F.lit(1)), "post_id")
    merged = merge_insert_only(f"{root}/table", second.select(*cols).withColumn("batch", F.lit(2)), "post_id")
    return merged.select(*cols, "batch")


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
_CLASSIFIED = r"""
  c AS (
    SELECT source_file, line_no, line,
      CASE
        WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
        WHEN NOT json_valid(line) THEN 'unparseable'
        WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(line, '$.data.id') IS DISTINCT FROM 'VARCHAR'
             OR NOT regexp_full_match(line ->> '$.data.id', '[0-9]+') THEN 'no_post'
        ELSE 'landed' END AS outcome
    FROM feed_lines)"""

QUARANTINED_FEED_LINES_SQL = f"""
WITH {_CLASSIFIED}
SELECT source_file, line_no, outcome AS reason, line FROM c
WHERE NOT ends_with(source_file, '.tmp') AND outcome NOT IN ('blank', 'landed')
"""

FEED_FILE_STATS_SQL = f"""
WITH {_CLASSIFIED}
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(CASE WHEN outcome = 'landed' THEN 1
                  WHEN outcome = 'no_post' THEN nullif(json_type(line, '$.data.id') = 'VARCHAR', false)::INT END) AS posts,
       count(*) - count(*) FILTER (WHERE outcome = 'blank') - posts AS other,
       NOT ends_with(source_file, '.tmp') AS published
FROM c GROUP BY source_file
"""

LAND_FEED_FILES_SQL = f"""
WITH {_CLASSIFIED},
  l AS (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS base FROM c
        WHERE outcome = 'landed' AND NOT ends_with(source_file, '.tmp')),
  t AS (SELECT *, make_timestamp(1000 * TRY_CAST(nullif(regexp_extract(base, '^.+-([0-9]+)-[0-9]+$', 1), '') AS BIGINT))
                  AS captured_at FROM l)
SELECT source_file, line_no, CAST(line ->> '$.data.id' AS BIGINT) AS post_id,
       TRY_CAST(line ->> '$.data.author_id' AS BIGINT) AS author_id,
       split_part(base, '-', 1) AS feed, captured_at, CAST(captured_at AS DATE) AS capture_date,
       timezone('UTC', TRY_CAST(line ->> '$.data.created_at' AS TIMESTAMPTZ)) AS created_at,
       line ->> '$.data.text' AS text, line ->> '$.data.lang' AS lang,
       line ->> '$.data.geo.place_id' AS place_id,
       CAST(json_extract(line, '$.includes.places') AS STRUCT(id VARCHAR, country VARCHAR, full_name VARCHAR)[]) AS places,
       list_transform(CAST(json_extract(line, '$.matching_rules') AS STRUCT(id VARCHAR, tag VARCHAR)[]),
                      lambda r: TRY_CAST(r.id AS BIGINT)) AS rule_ids
FROM t
"""

FILTERED_FEED_AUDIT_SQL = rf"""
WITH l AS ({LAND_FEED_FILES_SQL}),
  d AS (SELECT DISTINCT post_id, text, unnest(rule_ids) AS rule_id FROM l),
  m AS (SELECT d.rule_id, post_id, list_contains(regexp_extract_all(lower(text), '#?[\p{{L}}\p{{Nd}}_]+'),
                                                 nullif(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '')) AS holds
        FROM d LEFT JOIN stream_rules r ON r.rule_id = d.rule_id WHERE d.rule_id IS NOT NULL),
  n AS (SELECT rule_id, count(DISTINCT post_id) AS delivered, count(DISTINCT post_id) FILTER (WHERE holds) AS confirmed
        FROM m GROUP BY rule_id)
SELECT coalesce(r.rule_id, n.rule_id) AS rule_id, value, tag, coalesce(delivered, 0) AS delivered, coalesce(confirmed, 0) AS confirmed
FROM stream_rules r FULL JOIN n ON n.rule_id = r.rule_id
"""

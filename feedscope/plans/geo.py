"""Where posts come from: countries, places, languages and weekdays of geotagged posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import geo
from feedscope.operators.posts import with_file_time
from feedscope.operators.stored import is_complete
from feedscope.runtime import job_dir
from feedscope.sources.tables import read_table

DEFAULT_DAY = "2026-03-06"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts by the country of their first place."""
    return geo.country_counts(_posts(spark, data_dir))


def country_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-language geotagged posts by first-place country and language."""
    return geo.country_language_counts(_posts(spark, data_dir))


def second_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged posts by the full name of their second place."""
    return geo.second_place_counts(_posts(spark, data_dir))


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places ranked by geotagged posts (first place's full name)."""
    return geo.place_counts(_posts(spark, data_dir))


def known_language_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.known_language_posts(_posts(spark, data_dir))


def geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geotagged_posts(_posts(spark, data_dir))


def post_text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.post_text_language(_posts(spark, data_dir))


def language_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.language_share_by_country(_posts(spark, data_dir))


def place_coordinates_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.place_coordinates_extent(_posts(spark, data_dir))


def withheld_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.withheld_country_counts(_posts(spark, data_dir))


def expand_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post row with its geo place resolved against the place table."""
    return geo.expand_places(_posts(spark, data_dir), read_table(spark, data_dir, "places"))


def place_consistency_check(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows with a geo field by consistency status; non-ok rows are written, with their
    status, to a quarantine table (below the checkpoint root unless given)."""
    statuses = geo.place_consistency(_posts(spark, data_dir), read_table(spark, data_dir, "places"))
    out = quarantine_dir or job_dir(spark, "place_quarantine")
    statuses.filter(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def place_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.place_regions(read_table(spark, data_dir, "places"))


def top_places_by_weekday(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return geo.top_places_by_weekday(_posts(spark, data_dir), k)


def store_by_capture_date(posts: DataFrame, path: str, date_col=None) -> None:
    """Write posts partitioned by capture date so a day's query reads one folder."""
    posts.withColumn("capture_date", date_col if date_col is not None else F.col("capture_date")) \
        .write.mode("overwrite").partitionBy("capture_date").parquet(path)


def capture_day_posts(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                      store_dir: str | None = None) -> DataFrame:
    """Posts captured on ``day``, the capture time taken from the file name.

    The posts are stored partitioned by capture date, and the day is read back with a
    partition filter, so only that day's folder is scanned. A complete table that is there in
    ``store_dir`` already is used as it is.
    """
    path = store_dir or job_dir(spark, "posts_by_capture_date")
    if not is_complete(spark, path):
        posts = with_file_time(_posts(spark, data_dir)).select(
            "post_id", "source_file", "file_time", "capture_date"
        )
        store_by_capture_date(posts, path)
    day_value = dt.date.fromisoformat(day)
    return spark.read.parquet(path).filter(F.col("capture_date") == F.lit(day_value)).select(
        "post_id", "source_file", "file_time", "capture_date"
    )


def day_place_report(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, n: int = 20) -> DataFrame:
    """The leading places of geotagged posts captured on ``day`` (UTC)."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    captured = F.col("captured_at")
    posts = _posts(spark, data_dir).where((captured >= F.lit(start)) & (captured < F.lit(start + dt.timedelta(days=1))))
    day_rows = geo.geotagged(posts)
    return geo.top_places(day_rows, n)


def place_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """States, cities and other regions by their geotagged posts."""
    return geo.place_region_counts(_posts(spark, data_dir))


def author_home_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each author posts from most, to tell residents from visitors."""
    return geo.author_home_countries(_posts(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
COUNTRY_COUNTS_SQL = """
SELECT includes.places[1].country AS Country, count(*) AS count
FROM posts WHERE includes.places IS NOT NULL GROUP BY 1
"""

COUNTRY_LANGUAGE_COUNTS_SQL = """
SELECT includes.places[1].country AS Country, data.lang AS Language, count(*) AS count
FROM posts
WHERE includes.places IS NOT NULL AND data.lang IS NOT NULL AND NOT contains(data.lang, 'und')
GROUP BY 1, 2
"""

SECOND_PLACE_COUNTS_SQL = """
SELECT includes.places[2].full_name AS Place, count(*) AS count
FROM posts WHERE includes.places IS NOT NULL GROUP BY 1
"""

PLACE_COUNTS_SQL = """
SELECT includes.places[1].full_name AS Place, count(*) AS count
FROM posts WHERE includes.places IS NOT NULL GROUP BY 1
"""

KNOWN_LANGUAGE_POSTS_SQL = """
SELECT post_id, data.lang AS lang FROM posts
WHERE includes.places IS NOT NULL AND data.lang IS NOT NULL AND NOT contains(data.lang, 'und')
"""

GEOTAGGED_POSTS_SQL = """
SELECT post_id, CAST(len(includes.places) AS INTEGER) AS places_size
FROM posts WHERE includes.places IS NOT NULL
"""

POST_TEXT_LANGUAGE_SQL = "SELECT data.text AS text, data.lang AS Language FROM posts"

LANGUAGE_SHARE_BY_COUNTRY_SQL = """
WITH g AS (
  SELECT includes.places[1].country AS Country, data.lang AS lang
  FROM posts WHERE includes.places IS NOT NULL AND includes.places[1].country IS NOT NULL
), c AS (SELECT Country, lang, count(*) AS posts FROM g GROUP BY 1, 2)
SELECT Country, lang, posts, posts / sum(posts) OVER (PARTITION BY Country) AS share FROM c
"""

PLACE_COORDINATES_EXTENT_SQL = """
WITH p AS (
  SELECT post_id, includes.places[1].country AS Country,
         data.geo.coordinates.coordinates[1] AS lon, data.geo.coordinates.coordinates[2] AS lat
  FROM posts
  WHERE len(list_filter(data.geo.coordinates.coordinates, lambda x: x IS NOT NULL)) >= 2
)
SELECT Country, count(DISTINCT post_id) AS points, min(lon) AS min_lon, max(lon) AS max_lon,
       min(lat) AS min_lat, max(lat) AS max_lat
FROM p GROUP BY 1
"""

WITHHELD_COUNTRY_COUNTS_SQL = """
WITH r AS (
  SELECT post_id, coalesce(data.withheld.copyright, false) AS copyright,
         unnest(list_distinct(list_filter(data.withheld.country_codes, lambda c: c IS NOT NULL))) AS country_code
  FROM posts WHERE data.withheld IS NOT NULL
), p AS (SELECT country_code, post_id, bool_or(copyright) AS cr FROM r GROUP BY 1, 2)
SELECT country_code, count(*) AS posts, CAST(count(*) FILTER (WHERE cr) AS BIGINT) AS copyright_posts
FROM p GROUP BY 1
"""

EXPAND_PLACES_SQL = """
SELECT p.post_id, p.data.geo.place_id AS place_id, d.full_name, d.country, d.country_code
FROM posts p LEFT JOIN places d ON d.place_id = p.data.geo.place_id
"""

PLACE_CONSISTENCY_CHECK_SQL = """
WITH r AS (
  SELECT p.includes.places AS pl, p.data.geo.place_id AS gid, d.place_id AS did, d.country AS dc
  FROM posts p LEFT JOIN places d ON d.place_id = p.data.geo.place_id
  WHERE p.data.geo IS NOT NULL
)
SELECT CASE
  WHEN pl IS NULL THEN 'no_expansion'
  WHEN len(pl) = 0 THEN 'empty'
  WHEN pl[1].id IS DISTINCT FROM gid THEN 'id_mismatch'
  WHEN did IS NULL THEN 'unknown_place'
  WHEN pl[1].country IS DISTINCT FROM dc THEN 'country_mismatch'
  ELSE 'ok' END AS status, count(*) AS rows
FROM r GROUP BY 1
"""

_REGION = r"""CASE
    WHEN regexp_matches(full_name, ',[ \t\n\x0B\f\r][A-Za-z0-9_]')
      THEN regexp_extract(full_name, '^(?s:.*),[ \t\n\x0B\f\r]([A-Za-z0-9_](?s:.*))$', 1)
    WHEN regexp_matches(full_name, '^[A-Za-z0-9_]') THEN full_name
  END"""

PLACE_REGIONS_SQL = f"SELECT place_id, full_name, {_REGION} AS region FROM places"

PLACE_REGION_COUNTS_SQL = f"""
SELECT region, count(*) AS count, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM (SELECT {_REGION} AS region
      FROM (SELECT includes.places[1].full_name AS full_name FROM posts WHERE includes.places IS NOT NULL))
GROUP BY region
"""

AUTHOR_HOME_COUNTRIES_SQL = """
WITH l AS (SELECT DISTINCT author_id, post_id, includes.places[1].country AS country FROM posts
           WHERE includes.places[1].country <> ''),
  c AS (SELECT author_id, country, count(*) AS posts,
               row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, country) AS nth
        FROM l GROUP BY author_id, country),
  a AS (SELECT author_id, count(DISTINCT post_id) AS located_posts FROM l GROUP BY 1)
SELECT c.author_id, country AS home_country, posts AS home_posts, located_posts
FROM c JOIN a ON c.author_id IS NOT DISTINCT FROM a.author_id WHERE nth = 1
"""

TOP_PLACES_BY_WEEKDAY_SQL = """
WITH c AS (
  SELECT CAST(isodow(timezone('UTC', captured_at)) AS INTEGER) AS weekday,
         includes.places[1].full_name AS Place, count(*) AS count
  FROM posts WHERE includes.places IS NOT NULL AND includes.places[1].full_name IS NOT NULL
  GROUP BY 1, 2
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY weekday ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT weekday, Place, count, rank FROM r WHERE rank <= 3
"""

CAPTURE_DAY_POSTS_SQL = r"""
WITH f AS (
  SELECT post_id, source_file,
         make_timestamp(1000 * TRY_CAST(nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
             '^.+-([0-9]+)-[0-9]+$', 1), '') AS BIGINT)) AS file_time
  FROM posts
)
SELECT post_id, source_file, file_time, CAST(file_time AS DATE) AS capture_date
FROM f WHERE CAST(file_time AS DATE) = DATE '2026-03-06'
"""

DAY_PLACE_REPORT_SQL = """
SELECT includes.places[1].full_name AS Place, count(*) AS count
FROM posts
WHERE includes.places IS NOT NULL AND CAST(timezone('UTC', captured_at) AS DATE) = DATE '2026-03-06'
GROUP BY 1 ORDER BY count DESC, Place ASC NULLS LAST LIMIT 20
"""

"""What posts say: tokens, terms, hashtags, mentions, countries named and rule matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.places import first_place, is_geotagged
from feedscope.functions.text import term_occurrences
from feedscope.operators import countries, expressions, post_languages, posts as post_ops, reach, rules, text
from feedscope.operators.expansion import expand_hashtags
from feedscope.operators.stored import complete_folders
from feedscope.runtime import job_dir
from feedscope.sources.tables import read_table, stream_table

SOCCER_TERMS = ("fútbol", "soccer")  # 'fútbol' with precomposed ú
TOPICS = (
    (1, "(soccer OR fútbol) -#america"),
    (2, '"north arvenia" OR "isles of tam"'),
    (3, "#america -(soccer OR #cupfinal) OR #matchnight #newmusic"),
)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.whitespace_token_rows(_posts(spark, data_dir))


def space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.space_token_rows(_posts(spark, data_dir))


def associated_hashtags(spark: SparkSession, data_dir: str, exclude: str = "america") -> DataFrame:
    return text.associated_hashtags(_posts(spark, data_dir), exclude)


def america_hashtag_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top hashtags accompanying the america rule set, without tags containing 'america'."""
    topic = rules.rows_matching_tag(_posts(spark, data_dir), read_table(spark, data_dir, "stream_rules"), "america")
    return text.associated_hashtags(topic, "america").limit(n)


def term_count(spark: SparkSession, data_dir: str, term: str = "soccer") -> DataFrame:
    return text.term_count(_posts(spark, data_dir), term)


def term_comparison(spark: SparkSession, data_dir: str, terms=SOCCER_TERMS) -> DataFrame:
    return text.term_counts(_posts(spark, data_dir), terms)


def terms_by_country(spark: SparkSession, data_dir: str, terms=SOCCER_TERMS) -> DataFrame:
    return text.terms_by_country(_posts(spark, data_dir), terms)


def soccer_country_report(spark: SparkSession, data_dir: str, tag: str = "soccer",
                          terms=SOCCER_TERMS) -> DataFrame:
    """For posts matching the soccer rules: occurrences of each term (section 'term')
    and geotagged rows by first-place country (section 'country').

    One pass: rows are aggregated once by (geotagged, country) with per-term sums, and
    both sections are read off that small aggregate.
    """
    topic = rules.rows_matching_tag(_posts(spark, data_dir), read_table(spark, data_dir, "stream_rules"), tag)
    terms = list(terms)
    agg = topic.groupBy(is_geotagged().alias("geo"), first_place("country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(term_occurrences("data.text", t)).alias(f"t{i}") for i, t in enumerate(terms)],
    )
    parts = [
        F.struct(F.lit("term").alias("section"), F.lit(t).alias("value"), F.col(f"t{i}").cast("bigint").alias("n"))
        for i, t in enumerate(terms)
    ]
    parts.append(
        F.struct(
            F.lit("country").alias("section"),
            F.col("country").alias("value"),
            F.when(F.col("geo"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("n"),
        )
    )
    rows = agg.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
    out = rows.groupBy("section", "value").agg(F.sum("n").alias("count"))
    return out.filter(F.col("count") > 0).select("section", "value", F.col("count").cast("bigint"))


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.post_mentions(_posts(spark, data_dir))


def all_mentions_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.all_mentions_counts(_posts(spark, data_dir))


def retweet_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.retweet_source_counts(_posts(spark, data_dir))


def hashtag_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.hashtag_counts_normalized(_posts(spark, data_dir))


def hashtag_trends_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return text.hashtag_trends_by_day(_posts(spark, data_dir), k)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.hashtag_cooccurrence(_posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return text.approx_top_hashtags(_posts(spark, data_dir), n)


def approx_distinct_hashtags_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_distinct_hashtags_by_day(_posts(spark, data_dir))


def approx_distinct_authors_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_distinct_authors_by_language(_posts(spark, data_dir))


def hashtag_association_expansion(spark: SparkSession, data_dir: str, seed: str = "#america",
                                  min_posts: int = 5, min_share: float = 0.2) -> DataFrame:
    return expand_hashtags(text.post_hashtags(_posts(spark, data_dir)), seed, min_posts, min_share)


def referenced_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.referenced_countries(_posts(spark, data_dir), read_table(spark, data_dir, "countries"))


def referenced_countries_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.referenced_countries_by_origin(
        _posts(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def resident_vs_foreigner(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.resident_vs_foreigner(_posts(spark, data_dir), read_table(spark, data_dir, "countries"))


def posts_matching_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.posts_matching_rules(_posts(spark, data_dir), read_table(spark, data_dir, "stream_rules"))


def posts_matching_expressions(spark: SparkSession, data_dir: str, topics=TOPICS) -> DataFrame:
    """Posts that fit filter expressions, each given with its rule_id."""
    return expressions.posts_matching_expressions(_posts(spark, data_dir), topics)


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_match_counts(_posts(spark, data_dir), read_table(spark, data_dir, "stream_rules"))


def fill_unknown_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely language of posts that the feed left undetermined."""
    return post_languages.fill_unknown_languages(_posts(spark, data_dir))


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    return post_ops.sample_posts(_posts(spark, data_dir), fraction)


def sample_posts_by_language(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return post_ops.sample_posts_by_language(_posts(spark, data_dir), k)


def hashtag_reach_by_week(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Estimated accounts that used each hashtag in the week up to each day. The summaries of
    the days are stored by day, for other spans as well."""
    root = table_dir or job_dir(spark, "hashtag_authors")
    posts = _posts(spark, data_dir)
    daily = reach.daily_authors(posts)
    daily.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(root)
    last = posts.agg(F.max(reach.created_day())).first()[0]
    return reach.authors_in_span(spark.read.schema(daily.schema).parquet(root), last)


def late_posts(spark: SparkSession, data_dir: str, threshold_seconds: int = 60) -> DataFrame:
    return post_ops.late_posts(_posts(spark, data_dir), threshold_seconds)


def hourly_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.hourly_post_volume(_posts(spark, data_dir))


def dedupe_posts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per post (its earliest capture) with the number of copies; the
    de-duplicated table is written and read back."""
    out = table_dir or job_dir(spark, "posts_deduplicated")
    post_ops.dedupe_posts(_posts(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filtered_feed(posts: DataFrame, stream_rules: DataFrame) -> DataFrame:
    """Posts matching any rule: one row per post_id from its earliest stored row, with
    the distinct matching rule ids and non-null tags, both ascending."""
    return _matched_posts(posts, stream_rules).drop("source_file", "line_no")


def _matched_posts(posts: DataFrame, stream_rules: DataFrame) -> DataFrame:
    matched = rules.match_rules(
        posts.withColumn("text", F.col("data.text")),
        stream_rules,
        ["post_id", "captured_at", "source_file", "line_no", "text"],
    )
    return _earliest_match(matched.withColumns({"rule_ids": F.array("rule_id"), "tags": F.array("tag")}))


def _earliest_match(matched: DataFrame) -> DataFrame:
    """One row per post: its earliest matched copy, with the rules and tags of all copies."""
    def all_of(name: str):
        return F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set(name))))).alias(name)

    return matched.groupBy("post_id").agg(
        F.min(F.struct("captured_at", "source_file", "line_no", "text")).alias("b"), all_of("rule_ids"), all_of("tags")
    ).select("post_id", "b.*", "rule_ids", "tags")


FILTERED_FEED_SCHEMA = (
    "post_id bigint, captured_at timestamp, source_file string, line_no int, text string, "
    "rule_ids array<bigint>, tags array<string>"
)
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def filtered_feed_writer(stream_rules: DataFrame, out: str, lines_per_file: int = 50):
    """``foreachBatch`` function landing the matched posts of each micro-batch.

    A batch writes only to its own ``batch-N`` folder with overwrite, so a retried batch
    replaces its own files. Earlier output is not read: a post that is delivered again in
    a later batch is settled by ``read_filtered_feed``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _matched_posts(batch, stream_rules).write.mode("overwrite").options(**_TIMES).option(
            "maxRecordsPerFile", lines_per_file
        ).json(f"{out}/batch-{batch_id}")

    return write


def read_filtered_feed(spark: SparkSession, out: str) -> DataFrame:
    """The landed feed, one row per post from its earliest capture, whatever order its
    copies arrived in."""
    paths = [f"{out}/batch-{n}" for n in complete_folders(spark, out, "batch-")]
    if not paths:
        landed = spark.createDataFrame([], FILTERED_FEED_SCHEMA)
    else:
        landed = spark.read.schema(FILTERED_FEED_SCHEMA).options(**_TIMES).json(paths)
    return _earliest_match(landed).drop("source_file", "line_no")


def capture_filtered_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          lines_per_file: int = 50, max_files_per_trigger: int | None = None) -> DataFrame:
    """Re-create the filtered feed from posts read as a stream: posts matching any
    stream rule land as JSON-line files of at most ``lines_per_file`` lines, tagged
    with their rule ids and tags. Files appear only when their task commits, and the
    checkpoint lets a stopped capture resume without writing a batch twice."""
    out = out_dir or job_dir(spark, "filtered_feed")
    rules_df = read_table(spark, data_dir, "stream_rules")
    posts = stream_table(spark, data_dir, "posts", max_files_per_trigger)
    query = (
        posts.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(filtered_feed_writer(rules_df, f"{out}/feed", lines_per_file))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_filtered_feed(spark, f"{out}/feed")


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
# DuckDB's \s and '.' differ from Java's, so white space is written out.
_WS_TOKENS = r"list_filter(regexp_split_to_array(data.text, '[ \t\n\x0B\f\r]+'), lambda t: t <> '')"
_SPACE_TOKENS = "list_filter(string_split(data.text, ' '), lambda t: t <> '')"
_RULE_TERMS = r"""
  rt AS (SELECT rule_id, value, tag, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS term
         FROM stream_rules WHERE lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) <> '')"""
_ROW_TOKENS = r"list_distinct(regexp_extract_all(lower(data.text), '#?[\p{L}\p{Nd}_]+'))"

WHITESPACE_TOKENS_SQL = f"""
SELECT post_id, CAST(generate_subscripts(tk, 1) AS INTEGER) AS pos, unnest(tk) AS token
FROM (SELECT post_id, {_WS_TOKENS} AS tk FROM posts WHERE data.text IS NOT NULL)
"""

SPACE_TOKENS_SQL = f"""
SELECT post_id, CAST(generate_subscripts(tk, 1) AS INTEGER) AS pos, unnest(tk) AS token
FROM (SELECT post_id, {_SPACE_TOKENS} AS tk FROM posts WHERE data.text IS NOT NULL)
"""

ASSOCIATED_HASHTAGS_SQL = f"""
SELECT t AS Hashtags, count(*) AS count
FROM (SELECT unnest({_WS_TOKENS}) AS t FROM posts)
WHERE starts_with(t, '#') AND NOT contains(lower(t), 'america')
GROUP BY 1
"""

AMERICA_HASHTAG_REPORT_SQL = f"""
WITH {_RULE_TERMS},
  topic AS (
    SELECT * FROM posts p
    WHERE EXISTS (SELECT 1 FROM rt WHERE rt.tag = 'america' AND list_contains({_ROW_TOKENS}, rt.term))
  )
SELECT t AS Hashtags, count(*) AS count
FROM (SELECT unnest({_WS_TOKENS}) AS t FROM topic)
WHERE starts_with(t, '#') AND NOT contains(lower(t), 'america')
GROUP BY 1 ORDER BY count DESC, Hashtags LIMIT 20
"""

TERM_COUNT_SQL = f"""
SELECT t AS value, count(*) AS count
FROM (SELECT unnest({_SPACE_TOKENS}) AS t FROM posts) WHERE t = 'soccer' GROUP BY 1
"""

TERM_COMPARISON_SQL = f"""
SELECT t AS Word, count(*) AS count
FROM (SELECT unnest({_SPACE_TOKENS}) AS t FROM posts) WHERE t IN ('fútbol', 'soccer') GROUP BY 1
"""

TERMS_BY_COUNTRY_SQL = f"""
SELECT Country, t AS Word, count(*) AS count
FROM (SELECT includes.places[1].country AS Country, unnest({_SPACE_TOKENS}) AS t
      FROM posts WHERE includes.places IS NOT NULL)
WHERE t IN ('fútbol', 'soccer') GROUP BY 1, 2
"""

SOCCER_COUNTRY_REPORT_SQL = f"""
WITH {_RULE_TERMS},
  topic AS (
    SELECT * FROM posts p
    WHERE EXISTS (SELECT 1 FROM rt WHERE rt.tag = 'soccer' AND list_contains({_ROW_TOKENS}, rt.term))
  )
SELECT 'term' AS section, t AS value, count(*) AS count
FROM (SELECT unnest({_SPACE_TOKENS}) AS t FROM topic) WHERE t IN ('fútbol', 'soccer') GROUP BY 2
UNION ALL
SELECT 'country', includes.places[1].country, count(*)
FROM topic WHERE includes.places IS NOT NULL GROUP BY 2
"""

POST_MENTIONS_SQL = r"""
SELECT post_id, h AS handle FROM (
  SELECT post_id, regexp_extract(data.text,
    '\A[^\n\r\x{85}\x{2028}\x{2029}]*(@[A-Za-z0-9_]+)[ \t\n\x0B\f\r]+[^\n\r\x{85}\x{2028}\x{2029}]*\z', 1) AS h
  FROM posts WHERE data.text IS NOT NULL)
WHERE h <> ''
"""

ALL_MENTIONS_COUNTS_SQL = """
SELECT h AS value, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(data.text, '@[A-Za-z0-9_]+')) AS h FROM posts) GROUP BY 1
"""

RETWEET_SOURCE_COUNTS_SQL = r"""
SELECT lower(h) AS handle, count(DISTINCT post_id) AS retweets FROM (
  SELECT post_id, regexp_extract(data.text, '^[ \t\n\x0B\f\r]*RT @([A-Za-z0-9_]+):', 1) AS h FROM posts)
WHERE h <> '' GROUP BY 1
"""

_POST_HASHTAGS = r"""
  ph AS (SELECT DISTINCT post_id, lower(unnest(regexp_extract_all(data.text, '#[\p{L}\p{Nd}_]+'))) AS hashtag
         FROM posts)"""

HASHTAG_COUNTS_NORMALIZED_SQL = f"""
WITH {_POST_HASHTAGS}
SELECT hashtag, count(*) AS posts FROM ph GROUP BY 1
"""

HASHTAG_TRENDS_BY_DAY_SQL = r"""
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ)) AS DATE) AS day, post_id,
         lower(unnest(regexp_extract_all(data.text, '#[\p{L}\p{Nd}_]+'))) AS hashtag
  FROM posts WHERE TRY_CAST(data.created_at AS TIMESTAMPTZ) IS NOT NULL
), c AS (SELECT day, hashtag, count(*) AS posts FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT day, hashtag, posts, rank FROM r WHERE rank <= 10
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_POST_HASHTAGS}
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM ph a JOIN ph b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

POSTS_MATCHING_RULES_SQL = f"""
WITH {_RULE_TERMS},
  tok AS (SELECT post_id, unnest({_ROW_TOKENS}) AS term FROM posts)
SELECT tok.post_id, rt.rule_id, rt.tag FROM tok JOIN rt ON tok.term = rt.term
"""

RULE_MATCH_COUNTS_SQL = f"""
WITH {_RULE_TERMS},
  tok AS (SELECT post_id, unnest({_ROW_TOKENS}) AS term FROM posts),
  m AS (SELECT rt.rule_id, count(DISTINCT tok.post_id) AS posts FROM tok JOIN rt ON tok.term = rt.term GROUP BY 1)
SELECT rt.rule_id, rt.value, rt.tag, coalesce(m.posts, 0) AS posts FROM rt LEFT JOIN m USING (rule_id)
"""

CAPTURE_FILTERED_FEED_SQL = f"""
WITH {_RULE_TERMS},
  tok AS (SELECT post_id, captured_at, source_file, line_no, data.text AS text, unnest({_ROW_TOKENS}) AS term
          FROM posts),
  m AS (SELECT tok.*, rt.rule_id, rt.tag FROM tok JOIN rt ON tok.term = rt.term)
SELECT post_id,
       arg_min(captured_at, (captured_at, source_file, line_no)) AS captured_at,
       arg_min(text, (captured_at, source_file, line_no)) AS text,
       list_sort(list_distinct(list(rule_id))) AS rule_ids,
       coalesce(list_sort(list_distinct(list(tag) FILTER (WHERE tag IS NOT NULL))), CAST([] AS VARCHAR[])) AS tags
FROM m GROUP BY post_id
"""

_SPACED_TOKENS = r"' ' || array_to_string(regexp_extract_all(lower(data.text), '#?[\p{L}\p{Nd}_]+'), ' ') || ' '"

POSTS_MATCHING_TOPICS_SQL = f"""
WITH t AS (SELECT DISTINCT post_id, {_SPACED_TOKENS} AS s FROM posts WHERE data.text IS NOT NULL)
SELECT DISTINCT post_id, 1 AS rule_id FROM t
WHERE (contains(s, ' soccer ') OR contains(s, ' fútbol ')) AND NOT contains(s, ' #america ')
UNION ALL
SELECT DISTINCT post_id, 2 FROM t WHERE contains(s, ' north arvenia ') OR contains(s, ' isles of tam ')
UNION ALL
SELECT DISTINCT post_id, 3 FROM t
WHERE (contains(s, ' #america ') AND NOT (contains(s, ' soccer ') OR contains(s, ' #cupfinal ')))
   OR (contains(s, ' #matchnight ') AND contains(s, ' #newmusic '))
"""

SAMPLE_POSTS_BY_LANGUAGE_SQL = """
WITH d AS (SELECT post_id, data.lang AS lang, data.text AS text,
                  row_number() OVER (PARTITION BY post_id ORDER BY captured_at, source_file, line_no) AS copy
           FROM posts)
SELECT post_id, lang, text FROM d WHERE copy = 1
QUALIFY row_number() OVER (PARTITION BY lang ORDER BY md5(CAST(post_id AS VARCHAR)), post_id) <= 100
"""

HASHTAG_AUTHORS_BY_WEEK_SQL = r"""
WITH p AS (SELECT CAST(timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ)) AS DATE) AS created, author_id,
                  unnest(list_distinct(list_transform(regexp_extract_all(data.text, '#[\p{L}\p{Nd}_]+'), lambda t: lower(t)))) AS hashtag
           FROM posts),
  e AS (SELECT max(CAST(timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ)) AS DATE)) AS last FROM posts),
  s AS (SELECT created + CAST(unnest(range(7)) AS INTEGER) AS day, hashtag, author_id FROM p WHERE created IS NOT NULL)
SELECT day, hashtag, count(DISTINCT author_id) AS authors FROM s, e WHERE day <= last GROUP BY day, hashtag
"""

SAMPLE_POSTS_SQL = """
SELECT post_id, bucket FROM (
  SELECT post_id, CAST(('0x' || substr(md5(CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
  FROM posts)
WHERE bucket < 100
"""

LATE_POSTS_SQL = """
SELECT post_id, source_file, created_at, captured_at,
       CAST(floor((epoch_us(captured_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT post_id, source_file, TRY_CAST(data.created_at AS TIMESTAMPTZ) AS created_at, captured_at FROM posts)
WHERE created_at IS NOT NULL AND epoch_us(captured_at) - epoch_us(created_at) > 60000000
"""

HOURLY_POST_VOLUME_SQL = """
SELECT date_trunc('hour', timezone('UTC', TRY_CAST(data.created_at AS TIMESTAMPTZ))) AS hour,
       data.lang AS lang, count(DISTINCT post_id) AS posts
FROM posts WHERE TRY_CAST(data.created_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY 1, 2
"""

DEDUPE_POSTS_SQL = """
SELECT post_id,
       arg_min(captured_at, (captured_at, source_file, line_no)) AS captured_at,
       arg_min(source_file, (captured_at, source_file, line_no)) AS source_file,
       arg_min(line_no, (captured_at, source_file, line_no)) AS line_no,
       arg_min(data.text, (captured_at, source_file, line_no)) AS text,
       count(*) AS copies
FROM posts GROUP BY post_id
"""

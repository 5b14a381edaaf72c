"""Token, term, hashtag and mention analyses over post texts.

Counting is done on arrays inside each row wherever possible (``filter``/``size`` on
the token array), so only the tokens that are counted are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.places import first_place, is_geotagged
from feedscope.functions.text import (
    hashtags,
    mention_handles,
    raw_hashtags,
    retweet_source_list,
    space_tokens,
    term_occurrences,
    whitespace_tokens,
    whole_text_mention_list,
)
from feedscope.functions.time import iso_instant, utc_date

TEXT = "data.text"
TERMS = ("fútbol", "soccer")  # the two spellings compared; 'fútbol' with precomposed ú


def token_rows(posts: DataFrame, tokenizer=whitespace_tokens) -> DataFrame:
    """One row per token: post_id, 1-based position among non-empty tokens, token."""
    return posts.select("post_id", F.posexplode(tokenizer(TEXT)).alias("pos", "token")).select(
        "post_id", (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def whitespace_token_rows(posts: DataFrame) -> DataFrame:
    return token_rows(posts, whitespace_tokens)


def space_token_rows(posts: DataFrame) -> DataFrame:
    return token_rows(posts, space_tokens)


def associated_hashtags(posts: DataFrame, exclude: str = "america") -> DataFrame:
    """Raw hashtag tokens and their occurrences, leaving out tags containing ``exclude``."""
    return (
        posts.select(F.explode(raw_hashtags(TEXT, exclude)).alias("Hashtags"))
        .groupBy("Hashtags")
        .count()
        .orderBy(F.desc("count"), F.asc("Hashtags"))
    )


def term_counts(posts: DataFrame, terms=TERMS) -> DataFrame:
    """Occurrences of each exact term among single-space tokens: (Word, count), one
    row per term that occurs. One pass; each row contributes per-term counts."""
    terms = list(terms)
    sums = posts.agg(
        *[F.sum(term_occurrences(TEXT, t)).alias(f"t{i}") for i, t in enumerate(terms)]
    )
    stacked = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(t).alias("Word"), F.col(f"t{i}").cast("bigint").alias("count"))
                    for i, t in enumerate(terms)
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.filter(F.col("count") >= 1)


def term_count(posts: DataFrame, term: str = "soccer") -> DataFrame:
    return term_counts(posts, [term]).withColumnRenamed("Word", "value")


def terms_by_country(posts: DataFrame, terms=TERMS) -> DataFrame:
    """Term occurrences in geotagged rows, by first-place country."""
    terms = list(terms)
    per_country = (
        posts.filter(is_geotagged())
        .groupBy(first_place("country").alias("Country"))
        .agg(*[F.sum(term_occurrences(TEXT, t)).alias(f"t{i}") for i, t in enumerate(terms)])
    )
    return (
        per_country.select(
            "Country",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(t).alias("Word"), F.col(f"t{i}").cast("bigint").alias("count"))
                        for i, t in enumerate(terms)
                    ]
                )
            ).alias("r"),
        )
        .select("Country", "r.Word", "r.count")
        .filter(F.col("count") >= 1)
    )


def post_mentions(posts: DataFrame) -> DataFrame:
    """At most one handle per row, by the whole-text mention rule."""
    return posts.select("post_id", F.explode(whole_text_mention_list(TEXT)).alias("handle"))


def mention_totals(posts: DataFrame) -> DataFrame:
    """Rows per handle under the whole-text rule (a running total on a stream)."""
    return posts.select(F.explode(whole_text_mention_list(TEXT)).alias("value")).groupBy("value").count()


def all_mentions_counts(posts: DataFrame) -> DataFrame:
    """Every handle occurrence anywhere in the texts, case kept."""
    return posts.select(F.explode(mention_handles(TEXT)).alias("value")).groupBy("value").count()


def retweet_source_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts resharing each handle, from the 'RT @handle:' prefix."""
    return (
        posts.select("post_id", F.explode(retweet_source_list(TEXT)).alias("h"))
        .groupBy(F.lower("h").alias("handle"))
        .agg(F.count_distinct("post_id").alias("retweets"))
    )


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Distinct (post_id, hashtag) pairs: a post's hashtags are the union over its rows."""
    return (
        posts.select("post_id", F.explode(F.array_distinct(hashtags(TEXT))).alias("hashtag"))
        .distinct()
    )


def hashtag_counts_normalized(posts: DataFrame) -> DataFrame:
    return post_hashtags(posts).groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))


def approx_top_hashtags(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most used hashtags by posts. The counts are exact (a two-stage distinct
    count), which meets any error bound; the top-k runs map-side."""
    return (
        hashtag_counts_normalized(posts)
        .orderBy(F.desc("posts"), F.asc("hashtag"))
        .limit(n)
        .select("hashtag", F.col("posts").alias("posts_estimate"))
    )


def _created_day_hashtags(posts: DataFrame) -> DataFrame:
    created = iso_instant("data.created_at")
    return posts.select(
        "post_id", utc_date(created).alias("day"), F.array_distinct(hashtags(TEXT)).alias("tags")
    ).filter(F.col("day").isNotNull())


def hashtag_trends_by_day(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per creation day (UTC), hashtags ranked by distinct posts; rank <= k, ties kept."""
    per_day = (
        _created_day_hashtags(posts)
        .select("day", "post_id", F.explode("tags").alias("hashtag"))
        .distinct()
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("posts"))
    return (
        per_day.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "hashtag", "posts", "rank")
    )


def _distinct_count(col: str, rsd: float | None):
    """Exact distinct count (two-phase: de-duplicated map-side, then counted per group),
    or a HyperLogLog++ sketch when ``rsd`` is given. Spark's sketch can miss by several
    percent at a few dozen values, so exact counting is the default."""
    return F.count_distinct(col) if rsd is None else F.approx_count_distinct(col, rsd)


def approx_distinct_hashtags_by_day(posts: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct hashtags per creation day (UTC)."""
    return (
        _created_day_hashtags(posts)
        .select("day", F.explode("tags").alias("hashtag"))
        .groupBy("day")
        .agg(_distinct_count("hashtag", rsd).alias("hashtags"))
    )


def approx_distinct_authors_by_language(posts: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct authors per language (null language its own group)."""
    return posts.groupBy(F.col("data.lang").alias("lang")).agg(
        _distinct_count("author_id", rsd).alias("authors")
    )


def post_hashtag_sets(posts: DataFrame) -> DataFrame:
    """One row per post with its sorted set of normalised hashtags (union over rows).

    The group of a post is bounded by its few stored copies."""
    return (
        posts.select("post_id", F.explode(hashtags(TEXT)).alias("hashtag"))
        .groupBy("post_id")
        .agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts containing each unordered pair of different hashtags (tag_a < tag_b).

    Pairs are formed inside each post's own hashtag set with higher-order array
    functions, so no join or cross product runs over posts; the pair counts then
    aggregate with map-side combining.
    """
    sets = post_hashtag_sets(posts).filter(F.size("tags") >= 2)
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a: F.transform(
                F.filter("tags", lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )

"""Countries named in post texts.

A name (a country's name or one of its alternative names) occurs where a stretch of
the text equals it ignoring case, and the characters around it, if any, are not
Unicode letters, digits or '_'. Occurrences are taken left to right without overlap,
and the longest name wins at each start, so 'Isles of Tam' names only that country.

Names are looked up by the word that the fewest of them hold, which a text must hold as
well. Only the few names found this way are then searched for in the text itself, so the
number of names hardly matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.places import first_place, is_geotagged
from feedscope.functions.time import iso_instant, utc_hour
from feedscope.runtime import broadcast_if_small, cut_lineage

WORD = r"[\p{L}\p{Nd}_]"
# Words, and single characters of names that hold no word.
PART = WORD + r"++|[^\s\p{L}\p{Nd}_]"


def country_names(countries: DataFrame) -> DataFrame:
    """Every lower-cased name and alternative name, with the countries that bear it."""
    alt = F.coalesce(F.col("alt_names"), F.array().cast("array<string>"))
    aliases = countries.select("name", F.explode(F.array_append(alt, F.col("name"))).alias("alias"))
    return aliases.filter("alias != ''").groupBy(F.lower("alias").alias("name")).agg(F.collect_set("name").alias("countries"))


def _by_rarest_part(names: DataFrame) -> DataFrame:
    """``name`` (with its countries) by the ``part`` of it that the fewest names hold."""
    parts = names.select(F.struct("name", "countries").alias("name"),
                         F.explode(F.array_distinct(F.regexp_extract_all("name", F.lit(PART), 0))).alias("part"))
    held = F.count("*").over(Window.partitionBy("part"))
    # Punctuation is common in texts, so a word comes first.
    rarity = F.struct(~F.col("part").rlike(WORD), "held", -F.length("part"), "part")
    return parts.withColumn("held", held).groupBy("name").agg(F.min_by("part", rarity).alias("part"))


def _named(text: str, names: str):
    """The countries whose names occur in ``text``, of an array of names with countries."""
    quoted = F.transform(
        F.array_sort(F.transform(names, lambda n: F.struct(-F.length(n["name"]), n["name"].alias("name")))),
        lambda n: F.concat(F.lit("\\Q"), F.replace(n["name"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")),
    )
    pattern = F.concat(F.lit("(?<!" + WORD + ")(?:"), F.array_join(quoted, "|"), F.lit(")(?!" + WORD + ")"))
    found = F.regexp_extract_all(text, pattern, 0)
    return F.array_distinct(F.flatten(F.filter(names, lambda n: F.array_contains(found, n["name"]))["countries"]))


def post_country_pairs(posts: DataFrame, countries: DataFrame, with_origin: bool = False,
                       also: dict[str, Column] | None = None) -> DataFrame:
    """Each country that a text of a post names: post_id, referenced[, origin] and the columns
    named in ``also``.

    Posts meet the names by their words, while these are few by a broadcast, and only posts
    that may name a country move on with their text.
    """
    names = cut_lineage(_by_rarest_part(country_names(countries)))
    base = posts.filter(F.col("data.text").isNotNull())
    also = also or {}
    keys = ["post_id", *also]
    if with_origin:
        base = base.filter(is_geotagged())
        keys.append("origin")
    rows = base.withColumns({"origin": first_place("country"), "text": F.lower("data.text"), **also}).select(*keys, "text")
    parts = rows.select("*", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PART), 0))).alias("part"))
    likely = parts.join(broadcast_if_small(names), "part").groupBy(*keys, "text").agg(F.collect_set("name").alias("names"))
    return likely.select(*keys, F.explode(_named("text", "names")).alias("referenced"))


def referenced_countries(posts: DataFrame, countries: DataFrame) -> DataFrame:
    return (
        post_country_pairs(posts, countries)
        .distinct()
        .groupBy("referenced")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("referenced"))
    )


def referenced_countries_by_origin(posts: DataFrame, countries: DataFrame) -> DataFrame:
    return (
        post_country_pairs(posts, countries, with_origin=True)
        .distinct()
        .groupBy("origin", "referenced")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def resident_vs_foreigner(posts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per named country, distinct posts from inside it (origin equals its name) and
    from elsewhere; posts without a known origin take no part."""
    pairs = (
        post_country_pairs(posts, countries, with_origin=True)
        .filter(F.col("origin").isNotNull() & (F.col("origin") != ""))
        .select("post_id", "referenced", (F.col("origin") == F.col("referenced")).alias("resident"))
        .distinct()
    )
    counts = pairs.groupBy("referenced").agg(
        F.count_if("resident").alias("residents"), F.count_if(~F.col("resident")).alias("foreigners")
    )
    return counts.withColumn(
        "resident_share",
        F.col("residents") / (F.col("residents") + F.col("foreigners")).cast("double"),
    )


def country_mentions_by_hour(posts: DataFrame, countries: DataFrame) -> DataFrame:
    """post_id, UTC hour of creation and country named, with the number of stored rows."""
    hour = utc_hour(iso_instant("data.created_at"))
    created = posts.filter(hour.isNotNull())
    keys = ["post_id", "hour", "referenced"]
    return post_country_pairs(created, countries, also={"hour": hour}).groupBy(*keys).agg(F.count("*").alias("rows"))


def leading_countries(mentions: DataFrame, hours: int = 24) -> DataFrame:
    """For each full hour, the countries that most posts of the ``hours`` before it name."""
    # Most posts have one hour, so few different sets of hours remain for each country.
    by_post = mentions.groupBy("post_id", "referenced").agg(F.array_sort(F.collect_set("hour")).alias("created"))
    alike = by_post.groupBy("referenced", "created").agg(F.count("*").alias("posts"))
    later = lambda h: F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda n: F.timestamp_seconds(F.unix_seconds(h) + n * 3600))
    ends = F.array_distinct(F.flatten(F.transform("created", later)))
    counts = alike.select(F.explode(ends).alias("as_of"), "referenced", "posts").groupBy("as_of", "referenced").agg(F.sum("posts").alias("count"))
    best = F.rank().over(Window.partitionBy("as_of").orderBy(F.desc("count")))
    return counts.withColumn("rank", best).filter("rank = 1").drop("rank")

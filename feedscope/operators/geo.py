"""Counts and checks over the geotag fields of posts.

A post is geotagged when it carries an expanded place array (``includes.places``),
an empty one included. Only a small share of a sampled feed is geotagged, so these
answers describe that slice of the conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.places import first_place, is_geotagged, place_at, region
from feedscope.functions.time import iso_weekday
from feedscope.runtime import broadcast_if_small


def geotagged(posts: DataFrame) -> DataFrame:
    return posts.filter(is_geotagged())


def country_counts(posts: DataFrame) -> DataFrame:
    """Geotagged rows per first-place country; count descending, then Country."""
    return (
        geotagged(posts)
        .groupBy(first_place("country").alias("Country"))
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last("Country"))
    )


def known_language(posts: DataFrame) -> DataFrame:
    """Geotagged rows whose language is known: not null and not containing 'und'."""
    lang = F.col("data.lang")
    return geotagged(posts).filter(lang.isNotNull() & ~lang.contains("und"))


def country_language_counts(posts: DataFrame) -> DataFrame:
    """Known-language geotagged rows by (Country, Language), Country descending."""
    return (
        known_language(posts)
        .groupBy(first_place("country").alias("Country"), F.col("data.lang").alias("Language"))
        .count()
        .orderBy(F.desc_nulls_last("Country"), F.desc("count"), F.asc("Language"))
    )


def country_language_totals(posts: DataFrame) -> DataFrame:
    """Geotagged rows by first-place country and language, keeping 'und' and null
    languages. Works on a stream (running totals)."""
    return geotagged(posts).groupBy(
        first_place("country").alias("Country"), F.col("data.lang").alias("Language")
    ).count()


def second_place_counts(posts: DataFrame) -> DataFrame:
    """Geotagged rows by the full name of their second place (null when absent)."""
    return (
        geotagged(posts)
        .groupBy(place_at(2, "full_name").alias("Place"))
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last("Place"))
    )


def place_counts(posts: DataFrame) -> DataFrame:
    """Geotagged rows by first-place full name; count descending, then Place."""
    return (
        geotagged(posts)
        .groupBy(first_place("full_name").alias("Place"))
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last("Place"))
    )


def top_places(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` leading places by geotagged rows (a top-k, planned map-side)."""
    return (
        geotagged(posts)
        .groupBy(first_place("full_name").alias("Place"))
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last("Place"))
        .limit(n)
    )


def known_language_posts(posts: DataFrame) -> DataFrame:
    return known_language(posts).select("post_id", F.col("data.lang").alias("lang"))


def geotagged_posts(posts: DataFrame) -> DataFrame:
    return geotagged(posts).select(
        "post_id", F.size("includes.places").cast("int").alias("places_size")
    )


def post_text_language(posts: DataFrame) -> DataFrame:
    return posts.select(F.col("data.text").alias("text"), F.col("data.lang").alias("Language"))


def place_text(posts: DataFrame) -> DataFrame:
    """First place name and text of each geotagged row (stateless; works on a stream)."""
    return geotagged(posts).select(
        first_place("full_name").alias("Place"), F.col("data.text").alias("Tweet")
    )


def language_share_by_country(posts: DataFrame) -> DataFrame:
    """Share of each language among the geotagged rows of each first-place country."""
    counts = (
        geotagged(posts)
        .select(first_place("country").alias("Country"), F.col("data.lang").alias("lang"))
        .filter(F.col("Country").isNotNull())
        .groupBy("Country", "lang")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    per_country = Window.partitionBy("Country")
    return counts.withColumn(
        "share", F.col("posts") / F.sum("posts").over(per_country).cast("double")
    )


def place_coordinates_extent(posts: DataFrame) -> DataFrame:
    """Bounding box of exact coordinates (longitude first) per first-place country."""
    coords = F.col("data.geo.coordinates.coordinates")
    with_points = posts.filter(
        F.coalesce(F.size(F.filter(coords, lambda x: x.isNotNull())), F.lit(0)) >= 2
    ).select(
        "post_id",
        first_place("country").alias("Country"),
        F.try_element_at(coords, F.lit(1)).alias("lon"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
    )
    return with_points.groupBy("Country").agg(
        F.count_distinct("post_id").alias("points"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )


def withheld_country_counts(posts: DataFrame) -> DataFrame:
    """Distinct withheld posts per country code, and those withheld for copyright."""
    codes = F.array_distinct(
        F.filter(F.col("data.withheld.country_codes"), lambda c: c.isNotNull())
    )
    per_post = (
        posts.filter(F.col("data.withheld").isNotNull())
        .select(
            "post_id",
            F.explode(codes).alias("country_code"),
            F.coalesce(F.col("data.withheld.copyright"), F.lit(False)).alias("copyright"),
        )
        .groupBy("country_code", "post_id")
        .agg(F.bool_or("copyright").alias("copyright"))
    )
    return per_post.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("copyright").alias("copyright_posts"),
    )


def expand_places(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve ``data.geo.place_id`` against the place dimension; unmatched rows stay.

    The dimension is broadcast after a size check, so the post side is never shuffled.
    """
    dim = broadcast_if_small(
        places.select("place_id", "full_name", "country", "country_code")
    )
    return posts.select("post_id", F.col("data.geo.place_id").alias("place_id")).join(
        dim, "place_id", "left"
    ).select("post_id", "place_id", "full_name", "country", "country_code")


def place_consistency(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Per row with ``data.geo``, the first status that applies:
    no_expansion, empty, id_mismatch, unknown_place, country_mismatch, else ok."""
    dim = broadcast_if_small(
        places.select(
            F.col("place_id").alias("dim_place_id"), F.col("country").alias("dim_country")
        )
    )
    rows = posts.filter(F.col("data.geo").isNotNull()).select(
        "post_id",
        "source_file",
        "line_no",
        F.col("data.geo.place_id").alias("geo_place_id"),
        F.col("includes.places").alias("places"),
    )
    joined = rows.join(dim, rows.geo_place_id == dim.dim_place_id, "left")
    first_id = F.try_element_at("places", F.lit(1)).getField("id")
    first_country = F.try_element_at("places", F.lit(1)).getField("country")
    status = (
        F.when(F.col("places").isNull(), "no_expansion")
        .when(F.size("places") == 0, "empty")
        .when(~first_id.eqNullSafe(F.col("geo_place_id")), "id_mismatch")
        .when(F.col("dim_place_id").isNull(), "unknown_place")
        .when(~first_country.eqNullSafe(F.col("dim_country")), "country_mismatch")
        .otherwise("ok")
    )
    return joined.select("post_id", "source_file", "line_no", "geo_place_id", status.alias("status"))


def place_regions(places: DataFrame) -> DataFrame:
    return places.select("place_id", "full_name", region("full_name").alias("region"))


def top_places_by_weekday(posts: DataFrame, k: int = 3) -> DataFrame:
    """Places per UTC weekday of capture, ranked by rows; ties share a rank and are kept.

    The rank filter lets Spark cut each weekday to its top ``k`` before the window's
    shuffle (a partial window-group limit), so only the leaders move.
    """
    counts = (
        geotagged(posts)
        .select(iso_weekday("captured_at").alias("weekday"), first_place("full_name").alias("Place"))
        .filter(F.col("Place").isNotNull())
        .groupBy("weekday", "Place")
        .count()
    )
    by_day = Window.partitionBy("weekday").orderBy(F.desc("count"))
    return (
        counts.withColumn("rank", F.rank().over(by_day).cast("int"))
        .filter(F.col("rank") <= k)
        .select("weekday", "Place", "count", "rank")
    )


def place_region_counts(posts: DataFrame) -> DataFrame:
    """Geotagged rows by the region of their first place, ranked over all countries."""
    counts = geotagged(posts).groupBy(region(first_place("full_name")).alias("region")).count()
    # Regions may be many, but few different counts are: only these are ranked in one task.
    ahead = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("count").agg(F.count("*").alias("regions")).select(
        "count", (1 + F.coalesce(F.sum("regions").over(ahead), F.lit(0))).cast("int").alias("rank")
    )
    ranked = counts.join(ranks, "count").select("region", "count", "rank")
    return ranked.orderBy(F.desc("count"), F.asc_nulls_last("region"))


def author_home_countries(posts: DataFrame) -> DataFrame:
    """The country most of an author's located posts come from (ties: the first by name)."""
    located = posts.select("author_id", "post_id", first_place("country").alias("country")).filter("country != ''")
    by_post = located.groupBy("author_id", "post_id").agg(F.collect_set("country").alias("countries"))
    by_country = (
        by_post.select("author_id", F.posexplode("countries").alias("nth", "country"))
        .groupBy("author_id", "country")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("nth") == 0).alias("located"))
    )
    home = F.min(F.struct((-F.col("posts")).alias("order"), "country", "posts")).alias("home")
    return by_country.groupBy("author_id").agg(home, F.sum("located").alias("located_posts")).select(
        "author_id", F.col("home.country").alias("home_country"), F.col("home.posts").alias("home_posts"), "located_posts"
    )

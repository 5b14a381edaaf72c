"""Declared schemas.

Raw feeds are newline-delimited JSON whose key order and optional fields vary from line
to line, so every reader uses a declared schema instead of sampling-based inference.
"""

from pyspark.sql import types as T

PLACE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)
PLACES = T.ArrayType(PLACE)

GEO = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField(
            "coordinates",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

WITHHELD = T.StructType(
    [
        T.StructField("copyright", T.BooleanType()),
        T.StructField("country_codes", T.ArrayType(T.StringType())),
    ]
)

INCLUDES = T.StructType([T.StructField("places", PLACES)])

# The nested ``data`` struct of the post table.
POST_DATA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("geo", GEO),
        T.StructField("withheld", WITHHELD),
    ]
)

# The landed post table: one row per captured line.
POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("data", POST_DATA),
        T.StructField("includes", INCLUDES),
    ]
)

# Raw lines of landed feed files.
FEED_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PUBLIC_METRICS = T.StructType(
    [
        T.StructField("followers_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("tweet_count", T.LongType()),
        T.StructField("listed_count", T.LongType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("public_metrics", PUBLIC_METRICS),
    ]
)

# One row per follower-lookup response: the accounts in request order.
SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(ACCOUNT)),
    ]
)

# One follower-lookup response file as the API sends it.
RAW_SNAPSHOT = T.StructType([T.StructField("data", T.ArrayType(ACCOUNT))])

WATCHLIST = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

PLACE_TABLE = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("alt_names", T.ArrayType(T.StringType())),
    ]
)

STREAM_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "snapshots": SNAPSHOTS,
    "watchlist": WATCHLIST,
    "places": PLACE_TABLE,
    "countries": COUNTRIES,
    "stream_rules": STREAM_RULES,
}

"""Places of posts while both keep arriving, in any order.

Each micro-batch stores the places it brings and looks up the posts it brings among all
places so far. Nearly every post is settled then. The few whose place is still unknown are
marked as open, and looked up again whenever the result is read, so a place may arrive any
time later and no state is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.operators.stored import complete_folders
from feedscope.runtime import broadcast_if_small

PLACE = ("full_name", "country", "country_code")
PLACE_SCHEMA = "place_id string, full_name string, country string, country_code string"
POST_SCHEMA = f"post_id bigint, {PLACE_SCHEMA}, open boolean"


def _stored(spark: SparkSession, root: str, schema: str, upto: int | None = None) -> DataFrame:
    folders = [f"{root}/batch={n}" for n in complete_folders(spark, root, "batch=") if upto is None or n <= upto]
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).drop("batch") if folders else spark.createDataFrame([], schema)


def _look_up(posts: DataFrame, places: DataFrame) -> DataFrame:
    """post_id, place_id and the place of each post; ``open`` where it is not there yet."""
    one = places.filter("place_id is not null").groupBy("place_id").agg(F.min(F.struct(*PLACE)).alias("place"))
    found = posts.select("post_id", "place_id").join(broadcast_if_small(one), "place_id", "left")
    is_open = F.col("place").isNull() & F.col("place_id").isNotNull()
    return found.select("post_id", "place_id", *(F.col("place")[c].alias(c) for c in PLACE), is_open.alias("open"))


def places_writer(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for rows with either a ``post`` or a ``place``. A batch that
    runs again replaces what it wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        places = batch.filter("place is not null").select("place.*")
        places.write.mode("overwrite").parquet(f"{root}/places/batch={batch_id}")
        known = _stored(batch.sparkSession, f"{root}/places", PLACE_SCHEMA, batch_id)
        posts = _look_up(batch.filter("post is not null").select("post.*"), known)
        posts.write.mode("overwrite").partitionBy("open").parquet(f"{root}/posts/batch={batch_id}")

    return write


def start_expand_places(posts: DataFrame, places: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start to resolve the place ids of streamed ``posts`` against streamed ``places``."""
    post = F.struct("post_id", F.col("data.geo.place_id").alias("place_id"))
    both = posts.select(post.alias("post")).unionByName(
        places.select(F.struct("place_id", *PLACE).alias("place")), allowMissingColumns=True
    )
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(places_writer(root))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_expanded(spark: SparkSession, root: str) -> DataFrame:
    """Each post row so far with its place, as of all places so far."""
    posts = _stored(spark, f"{root}/posts", POST_SCHEMA)
    late = _look_up(posts.filter("open"), _stored(spark, f"{root}/places", PLACE_SCHEMA))
    return posts.filter("not open").unionByName(late).drop("open")

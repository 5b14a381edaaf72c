"""How many accounts use a hashtag, from daily summaries that combine for any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import hashtags
from feedscope.functions.time import iso_instant, utc_date

SKETCH_BITS = 14  # a standard error of 0.8%; up to 2,000 accounts are counted almost exactly


def created_day() -> F.Column:
    return utc_date(iso_instant("data.created_at"))


def daily_authors(posts: DataFrame) -> DataFrame:
    """A sketch of the authors of each hashtag and UTC day of creation."""
    rows = posts.select(created_day().alias("day"), "author_id", F.explode(F.array_distinct(hashtags("data.text"))).alias("hashtag"))
    return rows.filter("day is not null").groupBy("day", "hashtag").agg(F.hll_sketch_agg("author_id", F.lit(SKETCH_BITS)).alias("authors"))


def authors_in_span(daily: DataFrame, last: dt.date | None, days: int = 7) -> DataFrame:
    """Estimated authors of each hashtag in the ``days`` up to each day, none after ``last``."""
    end = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    spans = daily.select(F.explode(F.sequence("day", end)).alias("day"), "hashtag", "authors")
    return spans.groupBy("day", "hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))

"""One report over the questions that the feed and the snapshots are collected for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.plans import accounts, geo, text


def leading_answers(candidates: DataFrame) -> DataFrame:
    """Of question, subject, answer and value, the rows with the greatest value for each
    question and subject; ties stay."""
    best = Window.partitionBy("question", "subject").orderBy(F.desc("value"))
    return candidates.withColumn("rank", F.rank().over(best)).filter("rank = 1").drop("rank")


def question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading answers, with their figures:

    - 1a: the country that posts name most, and 1b the same for each country posted from;
    - 1c: the share of mentions that come from inside the country;
    - 2: the place most posted from on each weekday, Monday being 1;
    - 3: the hashtag that most often goes with the america rules;
    - 4: the country that uses the soccer terms most;
    - 5: the mean correlation between new posts and new followers of an account.

    1c and 5 always have a row; its value is null where there is nothing to go by.
    """
    def rows(frame: DataFrame, question: str, answer: Column | str | None, value: Column | str, subject: Column | str | None = None) -> DataFrame:
        text_of = lambda c: (F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c).cast("string")
        number = F.col(value) if isinstance(value, str) else value
        return frame.select(F.lit(question).alias("question"), text_of(subject).alias("subject"), text_of(answer).alias("answer"),
                            number.cast("double").alias("value"))

    by_country = text.terms_by_country(spark, data_dir).filter("Country != ''").groupBy("Country").agg(F.sum("count").alias("count"))
    candidates = [
        rows(text.referenced_countries(spark, data_dir), "1a", "referenced", "count"),
        rows(text.referenced_countries_by_origin(spark, data_dir).filter("origin is not null"), "1b", "referenced", "count", "origin"),
        rows(geo.top_places_by_weekday(spark, data_dir), "2", "Place", "count", "weekday"),
        rows(text.america_hashtag_report(spark, data_dir), "3", "Hashtags", "count"),
        rows(by_country, "4", "Country", "count"),
    ]
    inside = text.resident_vs_foreigner(spark, data_dir).agg(
        F.try_divide(F.sum("residents").cast("double"), F.sum(F.col("residents") + F.col("foreigners")).cast("double")).alias("share")
    )
    growth = accounts.activity_follower_correlation(spark, data_dir).agg(F.avg("correlation").alias("mean"))
    leaders = leading_answers(reduce(DataFrame.unionByName, candidates))
    return leaders.unionByName(rows(inside, "1c", None, "share")).unionByName(rows(growth, "5", None, "mean"))

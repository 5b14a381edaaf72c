"""Physical plans: work stays in the JVM, scans read only what a job needs."""

import os
import re

import pytest

from feedscope.plans import accounts, feeds, geo, text


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


BATCH_JOBS = [
    geo.country_counts, geo.country_language_counts, geo.place_counts, geo.top_places_by_weekday,
    geo.expand_places, geo.language_share_by_country, geo.withheld_country_counts,
    text.associated_hashtags, text.america_hashtag_report, text.term_comparison,
    text.terms_by_country, text.soccer_country_report, text.post_mentions, text.hashtag_cooccurrence,
    text.hashtag_trends_by_day, text.referenced_countries, text.resident_vs_foreigner,
    text.posts_matching_rules, text.rule_match_counts, text.retweet_source_counts,
    accounts.account_leaderboard, accounts.account_growth, accounts.activity_follower_correlation,
    accounts.author_activity_vs_growth, accounts.lookup_accounts, accounts.top_authors,
    feeds.feed_file_stats, feeds.quarantined_feed_lines,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, _folder()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [text.term_comparison, accounts.account_leaderboard, text.soccer_country_report])
def test_one_scan(spark, job):
    plan = _plan(job(spark, _folder()))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_filter_and_columns_reach_the_scan(spark):
    plan = _plan(geo.country_counts(spark, _folder()))
    assert "PushedFilters: [IsNotNull(includes.places)]" in plan
    assert "ReadSchema: struct<includes:struct<places:array<struct<country:string>>>>" in plan


def test_day_report_reads_one_day(spark):
    plan = _plan(geo.day_place_report(spark, _folder()))
    pushed = re.search(r"PushedFilters: \[.*", plan)[0]
    assert "GreaterThanOrEqual(captured_at,2026-03-06" in pushed and "LessThan(captured_at,2026-03-07" in pushed


def test_leaderboards_are_map_side_top_k(spark):
    assert "TakeOrderedAndProject" in _plan(accounts.account_leaderboard(spark, _folder()))
    assert "TakeOrderedAndProject" in _plan(text.approx_top_hashtags(spark, _folder()))


def test_dimension_joins_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(geo.expand_places(spark, _folder()))

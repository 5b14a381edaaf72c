"""Every job that has reference SQL gives the same rows as DuckDB over the same
tables, on the regular tables and on the small set with nulls and repeated keys."""

import os

import pytest

from feedscope.plans import accounts, feeds, geo, text
from tests.compare import assert_same, duck

CASES = {
    "country_counts": (geo.country_counts, geo.COUNTRY_COUNTS_SQL),
    "country_language_counts": (geo.country_language_counts, geo.COUNTRY_LANGUAGE_COUNTS_SQL),
    "second_place_counts": (geo.second_place_counts, geo.SECOND_PLACE_COUNTS_SQL),
    "place_counts": (geo.place_counts, geo.PLACE_COUNTS_SQL),
    "known_language_posts": (geo.known_language_posts, geo.KNOWN_LANGUAGE_POSTS_SQL),
    "geotagged_posts": (geo.geotagged_posts, geo.GEOTAGGED_POSTS_SQL),
    "post_text_language": (geo.post_text_language, geo.POST_TEXT_LANGUAGE_SQL),
    "language_share_by_country": (geo.language_share_by_country, geo.LANGUAGE_SHARE_BY_COUNTRY_SQL),
    "place_coordinates_extent": (geo.place_coordinates_extent, geo.PLACE_COORDINATES_EXTENT_SQL),
    "withheld_country_counts": (geo.withheld_country_counts, geo.WITHHELD_COUNTRY_COUNTS_SQL),
    "expand_places": (geo.expand_places, geo.EXPAND_PLACES_SQL),
    "place_consistency_check": (geo.place_consistency_check, geo.PLACE_CONSISTENCY_CHECK_SQL),
    "place_regions": (geo.place_regions, geo.PLACE_REGIONS_SQL),
    "top_places_by_weekday": (geo.top_places_by_weekday, geo.TOP_PLACES_BY_WEEKDAY_SQL),
    "capture_day_posts": (geo.capture_day_posts, geo.CAPTURE_DAY_POSTS_SQL),
    "day_place_report": (geo.day_place_report, geo.DAY_PLACE_REPORT_SQL),
    "whitespace_tokens": (text.whitespace_tokens, text.WHITESPACE_TOKENS_SQL),
    "space_tokens": (text.space_tokens, text.SPACE_TOKENS_SQL),
    "associated_hashtags": (text.associated_hashtags, text.ASSOCIATED_HASHTAGS_SQL),
    "america_hashtag_report": (text.america_hashtag_report, text.AMERICA_HASHTAG_REPORT_SQL),
    "term_count": (text.term_count, text.TERM_COUNT_SQL),
    "term_comparison": (text.term_comparison, text.TERM_COMPARISON_SQL),
    "terms_by_country": (text.terms_by_country, text.TERMS_BY_COUNTRY_SQL),
    "soccer_country_report": (text.soccer_country_report, text.SOCCER_COUNTRY_REPORT_SQL),
    "post_mentions": (text.post_mentions, text.POST_MENTIONS_SQL),
    "all_mentions_counts": (text.all_mentions_counts, text.ALL_MENTIONS_COUNTS_SQL),
    "retweet_source_counts": (text.retweet_source_counts, text.RETWEET_SOURCE_COUNTS_SQL),
    "hashtag_counts_normalized": (text.hashtag_counts_normalized, text.HASHTAG_COUNTS_NORMALIZED_SQL),
    "hashtag_trends_by_day": (text.hashtag_trends_by_day, text.HASHTAG_TRENDS_BY_DAY_SQL),
    "hashtag_cooccurrence": (text.hashtag_cooccurrence, text.HASHTAG_COOCCURRENCE_SQL),
    "posts_matching_rules": (text.posts_matching_rules, text.POSTS_MATCHING_RULES_SQL),
    "rule_match_counts": (text.rule_match_counts, text.RULE_MATCH_COUNTS_SQL),
    "capture_filtered_feed": (text.capture_filtered_feed, text.CAPTURE_FILTERED_FEED_SQL),
    "sample_posts": (text.sample_posts, text.SAMPLE_POSTS_SQL),
    "late_posts": (text.late_posts, text.LATE_POSTS_SQL),
    "hourly_post_volume": (text.hourly_post_volume, text.HOURLY_POST_VOLUME_SQL),
    "dedupe_posts": (text.dedupe_posts, text.DEDUPE_POSTS_SQL),
    "snapshot_metrics": (accounts.snapshot_metrics, accounts.SNAPSHOT_METRICS_SQL),
    "snapshot_metrics_sorted": (accounts.snapshot_metrics_sorted, accounts.SNAPSHOT_METRICS_SORTED_SQL),
    "snapshot_metrics_wide": (accounts.snapshot_metrics_wide, accounts.SNAPSHOT_METRICS_WIDE_SQL),
    "snapshot_array_fields": (accounts.snapshot_array_fields, accounts.SNAPSHOT_ARRAY_FIELDS_SQL),
    "unpivot_accounts": (accounts.unpivot_accounts, accounts.UNPIVOT_ACCOUNTS_SQL),
    "account_leaderboard": (accounts.account_leaderboard, accounts.ACCOUNT_LEADERBOARD_SQL),
    "lookup_accounts": (accounts.lookup_accounts, accounts.LOOKUP_ACCOUNTS_SQL),
    "watchlist_unmatched": (accounts.watchlist_unmatched, accounts.WATCHLIST_UNMATCHED_SQL),
    "account_growth": (accounts.account_growth, accounts.ACCOUNT_GROWTH_SQL),
    "account_username_history": (accounts.account_username_history, accounts.ACCOUNT_USERNAME_HISTORY_SQL),
    "activity_follower_correlation": (accounts.activity_follower_correlation,
                                      accounts.ACTIVITY_FOLLOWER_CORRELATION_SQL),
    "follower_growth_regression": (accounts.follower_growth_regression, accounts.FOLLOWER_GROWTH_REGRESSION_SQL),
    "merge_latest_account_metrics": (accounts.merge_latest_account_metrics,
                                     accounts.MERGE_LATEST_ACCOUNT_METRICS_SQL),
    "top_authors": (accounts.top_authors, accounts.TOP_AUTHORS_SQL),
    "author_activity_vs_growth": (accounts.author_activity_vs_growth, accounts.AUTHOR_ACTIVITY_VS_GROWTH_SQL),
    "land_account_snapshots": (accounts.land_account_snapshots, accounts.LAND_ACCOUNT_SNAPSHOTS_SQL),
    "follower_leaderboard_report": (accounts.follower_leaderboard_report,
                                    accounts.FOLLOWER_LEADERBOARD_REPORT_SQL),
    "quarantined_feed_lines": (feeds.quarantined_feed_lines, feeds.QUARANTINED_FEED_LINES_SQL),
    "feed_file_stats": (feeds.feed_file_stats, feeds.FEED_FILE_STATS_SQL),
    "place_region_counts": (geo.place_region_counts, geo.PLACE_REGION_COUNTS_SQL),
    "author_home_countries": (geo.author_home_countries, geo.AUTHOR_HOME_COUNTRIES_SQL),
    "followers_around_posts": (accounts.followers_around_posts, accounts.FOLLOWERS_AROUND_POSTS_SQL),
    "follower_growth_by_language": (accounts.follower_growth_by_language, accounts.FOLLOWER_GROWTH_BY_LANGUAGE_SQL),
    "handle_reshare_network": (accounts.handle_reshare_network, accounts.HANDLE_RESHARE_NETWORK_SQL),
    "posting_sessions": (accounts.posting_sessions, accounts.POSTING_SESSIONS_SQL),
    "filtered_feed_audit": (feeds.filtered_feed_audit, feeds.FILTERED_FEED_AUDIT_SQL),
    "posts_matching_expressions": (text.posts_matching_expressions, text.POSTS_MATCHING_TOPICS_SQL),
    "sample_posts_by_language": (text.sample_posts_by_language, text.SAMPLE_POSTS_BY_LANGUAGE_SQL),
    "land_feed_files": (feeds.land_feed_files, feeds.LAND_FEED_FILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck(data_dir), sql)

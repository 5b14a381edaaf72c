"""Filter rules of the filtered feeds, matched against post texts.

A rule term is the rule's value with surrounding white space removed, lower-cased;
an empty term never matches. A post matches a rule when one of its rule tokens
(an optional '#' plus Unicode letters, digits or '_' in the lower-cased text) equals
the term, so 'soccer' does not match '#soccer' and '#america' matches '#America!'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import rule_tokens
from feedscope.runtime import collect_bounded

EDGE_SPACE = r"\A[\s\p{Z}]+|[\s\p{Z}]+\z"


def rule_terms(rules: DataFrame) -> DataFrame:
    """rule_id, value, tag and the normalised term of every rule with a non-empty term."""
    term = F.lower(F.regexp_replace(F.col("value"), EDGE_SPACE, ""))
    return rules.select("rule_id", "value", "tag", term.alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    )


def match_rules(posts: DataFrame, rules: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (post row, matching rule): the ``keep`` columns plus rule_id and tag.

    Each distinct token of a row is looked up in the rules, which Spark broadcasts while
    they are small and shuffles otherwise.
    """
    hits = posts.select(*(keep or ["post_id"]), F.explode(F.array_distinct(rule_tokens("data.text"))).alias("term"))
    return hits.join(rule_terms(rules).select("term", "rule_id", "tag"), "term").drop("term")


def posts_matching_rules(posts: DataFrame, rules: DataFrame) -> DataFrame:
    return match_rules(posts, rules, ["post_id"]).select("post_id", "rule_id", "tag")


def rule_match_counts(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct posts per rule, 0 for rules that select none."""
    per_rule = (
        match_rules(posts, rules, ["post_id"])
        .groupBy("rule_id")
        .agg(F.count_distinct("post_id").alias("posts"))
    )
    return (
        rule_terms(rules)
        .select("rule_id", "value", "tag")
        .join(per_rule, "rule_id", "left")
        .select("rule_id", "value", "tag", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
    )


def audit_deliveries(landed: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, the distinct posts of filtered feeds that list it (``delivered``), and
    those whose text really matches it (``confirmed``). Rules that delivered nothing and
    listed rules that are not known have a row too."""
    listed = landed.select("post_id", rule_tokens("text").alias("tokens"), F.explode(F.array_distinct("rule_ids")).alias("rule_id"))
    terms = rule_terms(rules).select("rule_id", "term")
    holds = F.coalesce(F.array_contains("tokens", F.col("term")), F.lit(False))
    # One row per rule and post first, which also thins out a rule that lists most posts.
    posts = listed.join(terms, "rule_id", "left").filter("rule_id is not null").groupBy("rule_id", "post_id").agg(F.bool_or(holds).alias("holds"))
    counts = posts.groupBy("rule_id").agg(F.count("*").alias("delivered"), F.count_if("holds").alias("confirmed"))
    return rules.select("rule_id", "value", "tag").join(counts, "rule_id", "full").select(
        "rule_id", "value", "tag", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("delivered", "confirmed"))
    )


def rule_row_counts(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored rows matching each rule (a running total on a stream)."""
    return match_rules(posts, rules, ["post_id"]).groupBy("rule_id", "tag").agg(
        F.count(F.lit(1)).alias("rows")
    )


def rows_matching_tag(posts: DataFrame, rules: DataFrame, tag: str) -> DataFrame:
    """Stored rows (all columns) that match at least one rule carrying ``tag``;
    repeated rows stay.

    With a bounded rule set this is a filter inside each row (its tokens overlap the
    tag's terms): one scan, no shuffle. Otherwise matching yields row identities and a
    semi join brings back the rows.
    """
    tagged = rule_terms(rules.filter(F.col("tag") == tag))
    term_rows = collect_bounded(tagged.select("term").distinct())
    if term_rows is not None:
        if not term_rows:
            return posts.filter(F.lit(False))
        wanted = F.array(*[F.lit(r["term"]) for r in sorted(term_rows, key=lambda r: r["term"])])
        return posts.filter(F.coalesce(F.arrays_overlap(rule_tokens("data.text"), wanted), F.lit(False)))
    ids = match_rules(posts, rules.filter(F.col("tag") == tag), ["source_file", "line_no", "post_id"]).select(
        "source_file", "line_no", "post_id"
    ).distinct()
    return posts.join(ids, ["source_file", "line_no", "post_id"], "left_semi")

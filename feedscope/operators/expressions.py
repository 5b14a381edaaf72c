"""Filter expressions over the rule tokens of a text, such as ``(soccer OR "world cup") -#ad``.

Parts next to each other must all hold, which binds tighter than ``OR``; ``-`` negates the
part right after it; a phrase in quotes holds where its tokens follow each other. Case only
matters for ``OR``.

However many rules there are, a text meets few of them: each rule is found by words of which
any text that fits must hold one, chosen so that few other rules use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import RULE_TOKEN, WORD_UNICODE, rule_tokens
from feedscope.runtime import broadcast_if_small

ANY_TEXT = ""  # stands for a word that each text holds
# A dash counts right before what it negates.
TOKEN = regex.compile(rf'{RULE_TOKEN}|[()"]|-(?=#?{WORD_UNICODE}|[("])')


def _tokens(expression: str) -> list[str]:
    """Lower-cased words (with their '#'), OR, '(', ')', '-' and '"'; anything else separates."""
    found = TOKEN.findall(expression)
    return [t for token in found for t in ([token] if token in ("OR", *'()-"') else TOKEN.findall(token.lower()))]


def parse(expression: str) -> tuple | None:
    """The expression as nested ("phrase", words), ("not", part), ("and", parts) and
    ("or", parts); None if it has no part. Brackets and quotes left open end with it."""
    tokens = _tokens(expression)[::-1]

    def join(kind: str, parts: list) -> tuple | None:
        parts = [p for p in parts if p]
        return (kind, parts) if len(parts) > 1 else parts[0] if parts else None

    def part() -> tuple | None:
        token = tokens.pop()
        if token == "-":
            inner = part() if tokens and tokens[-1] != ")" else None
            return inner and ("not", inner)
        if token == "(":
            inner = alternatives()
            if tokens:
                tokens.pop()
            return inner
        if token != '"':
            return ("phrase", [token.lower()])
        words = []
        while tokens and (word := tokens.pop()) != '"':
            if word not in "()-":
                words.append(word.lower())
        return ("phrase", words) if words else None

    def alternatives() -> tuple | None:
        found = [[]]
        while tokens and tokens[-1] != ")":
            if tokens[-1] == "OR":
                tokens.pop()
                found.append([])
            else:
                found[-1].append(part())
        return join("or", [join("and", parts) for parts in found])

    found = []
    while tokens:
        found.append(alternatives())
        if tokens:
            tokens.pop()  # a bracket that closes nothing
    return join("and", found)


def _words(node: tuple) -> Iterable[str]:
    return node[1] if node[0] == "phrase" else _words(node[1]) if node[0] == "not" else (w for p in node[1] for w in _words(p))


def _needed(node: tuple, uses: Counter) -> set[str]:
    """Words of which each text that fits holds one; the least used by other rules."""
    if node[0] == "phrase":
        return {min(node[1], key=lambda w: (uses[w], -len(w), w))}
    if node[0] == "not":
        return {ANY_TEXT}
    parts = [_needed(p, uses) for p in node[1]]
    if node[0] == "or":
        return set().union(*parts)
    return min(parts, key=lambda words: (ANY_TEXT in words, sum(uses[w] for w in words)))


def _steps(node: tuple) -> list[tuple[str, str | None]]:
    """The expression in the order in which it is worked out, operators behind their parts."""
    if node[0] == "phrase":
        return [("has", f" {' '.join(node[1])} ")]
    if node[0] == "not":
        return [*_steps(node[1]), ("not", None)]
    first, *rest = (_steps(p) for p in node[1])
    return first + [step for part in rest for step in [*part, (node[0], None)]]


def _holds(text: Column, steps: Column) -> Column:
    """Whether the expression holds for tokens that are joined and enclosed by blanks."""
    def step(done: Column, s: Column) -> Column:
        a, b = F.get(done, F.lit(0)), F.get(done, F.lit(1))
        rest = lambda n: F.slice(done, n + 1, F.size(done))
        return (
            F.when(s["do"] == "has", F.concat(F.array(F.contains(text, s["words"])), done))
            .when(s["do"] == "not", F.concat(F.array(~a), rest(1)))
            .when(s["do"] == "and", F.concat(F.array(a & b), rest(2)))
            .otherwise(F.concat(F.array(a | b), rest(2)))
        )

    return F.get(F.aggregate(steps, F.array().cast("array<boolean>"), step), F.lit(0))


def posts_matching_expressions(posts: DataFrame, rules: Iterable[tuple[int, str]]) -> DataFrame:
    """Distinct (post_id, rule_id) where the expression of a rule holds for a text of a post.
    A null text fits no rule, not even a negated one, and neither does anything fit an
    expression without words."""
    parsed = [(rule_id, node) for rule_id, expression in rules if (node := parse(expression))]
    uses = Counter(w for _, node in parsed for w in set(_words(node)))
    rows = [(word, rule_id, _steps(node)) for rule_id, node in parsed for word in _needed(node, uses)]
    known = posts.sparkSession.createDataFrame(rows, "word string, rule_id bigint, steps array<struct<do:string,words:string>>")

    texts = posts.filter("data.text is not null").select("post_id", rule_tokens("data.text").alias("tokens"))
    words = F.array_distinct("tokens")
    if any(word == ANY_TEXT for word, *_ in rows):
        words = F.array_append(words, F.lit(ANY_TEXT))
    text = F.concat(F.lit(" "), F.array_join("tokens", " "), F.lit(" "))
    likely = texts.select("post_id", text.alias("text"), F.explode(words).alias("word")).join(broadcast_if_small(known), "word")
    return likely.filter(_holds(F.col("text"), F.col("steps"))).select("post_id", "rule_id").distinct()

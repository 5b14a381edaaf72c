"""Tokenizers and the hashtag, mention, retweet and rule-token rules.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so the work
runs in the JVM under whole-stage code generation. Regular expressions are Java
patterns: ``\\w`` and ``\\s`` are ASCII-only there, so the ASCII classes are written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters: space, tab, LF, VT, FF, CR.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
# Line terminators that '.' does not cross in a Java pattern.
LINE_BREAK = r"\n\r\x{85}\x{2028}\x{2029}"
WORD_ASCII = "[A-Za-z0-9_]"
# Unicode letters, decimal digits and '_': the characters of hashtags and rule tokens.
WORD_UNICODE = r"[\p{L}\p{Nd}_]"

HASHTAG = "#" + WORD_UNICODE + "+"
RULE_TOKEN = "#?" + WORD_UNICODE + "+"
HANDLE = "@" + WORD_ASCII + "+"
# The whole-text mention rule: the last handle followed by white space, on a text whose
# parts before the handle and after the white space hold no line break.
# The handle, the white space and the tail are matched possessively: none of them can
# give characters back to a later part, which keeps the scan linear.
WHOLE_TEXT_MENTION = (
    r"\A[^" + LINE_BREAK + r"]*(@" + WORD_ASCII + "++)" + ASCII_SPACE + r"++[^" + LINE_BREAK + r"]*+\z"
)
RETWEET_PREFIX = r"\A" + ASCII_SPACE + r"*RT @(" + WORD_ASCII + r"+):"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Tokens split at runs of ASCII white space; punctuation stays attached.

    Other Unicode spaces (U+3000 included) do not split. Empty tokens from leading or
    trailing white space are dropped; a null text gives a null array.
    """
    return F.filter(F.split(_col(text), ASCII_SPACE + "+"), lambda t: t != F.lit(""))


def space_tokens(text: Column | str) -> Column:
    """Tokens split at each single space U+0020; tabs and newlines stay inside tokens."""
    return F.filter(F.split(_col(text), " "), lambda t: t != F.lit(""))


def raw_hashtags(text: Column | str, exclude: str | None = None) -> Column:
    """White-space tokens that start with '#', optionally without those whose
    lower-cased form contains ``exclude``. The raw token is kept: case and trailing
    punctuation distinguish tags, and a bare '#' counts."""
    def keep(t: Column) -> Column:
        cond = t.startswith("#")
        if exclude:
            cond = cond & ~F.lower(t).contains(exclude.lower())
        return cond

    return F.filter(whitespace_tokens(text), keep)


def hashtags(text: Column | str) -> Column:
    """Normalised hashtags: '#' plus a maximal run of Unicode letters, digits or '_',
    lower-cased. '#America!' and '#AMERICA' both give '#america'."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(HASHTAG), 0), F.lower)


def rule_tokens(text: Column | str) -> Column:
    """Tokens a filter rule is matched against: runs of an optional '#' and Unicode
    letters, digits or '_' in the lower-cased text (no Unicode normalisation)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(RULE_TOKEN), 0)


def whole_text_mention(text: Column | str) -> Column:
    """The single handle the whole-text mention rule yields, or null.

    '@a @b hi' gives '@b'; 'RT @a: hi', 'hi @a' and a handle after a line break give
    nothing; 'me@host ok' gives '@host'.
    """
    return F.nullif(F.regexp_extract(_col(text), WHOLE_TEXT_MENTION, 1), F.lit(""))


def whole_text_mention_list(text: Column | str) -> Column:
    """The whole-text mention as an array of zero or one handle; exploding it filters
    and extracts with a single regex evaluation per row."""
    return F.regexp_extract_all(_col(text), F.lit(WHOLE_TEXT_MENTION), 1)


def mention_handles(text: Column | str) -> Column:
    """Every '@' + ASCII word run in the text, left to right, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(HANDLE), 0)


def retweet_source(text: Column | str) -> Column:
    """Lower-cased handle of a 'RT @handle:' prefix (after leading white space), or null."""
    return F.lower(F.nullif(F.regexp_extract(_col(text), RETWEET_PREFIX, 1), F.lit("")))


def retweet_source_list(text: Column | str) -> Column:
    """The retweet-prefix handle as an array of zero or one element (not lower-cased)."""
    return F.regexp_extract_all(_col(text), F.lit(RETWEET_PREFIX), 1)


def term_occurrences(text: Column | str, term: str) -> Column:
    """How many single-space tokens equal ``term`` exactly (0 for a null text)."""
    return F.coalesce(
        F.array_size(F.filter(space_tokens(text), lambda t: t == F.lit(term))), F.lit(0)
    )

"""Landing raw feed lines as typed posts.

Feed files hold one JSON object per line as the API sent it: blank keep-alive lines,
error objects without ``data``, HTML junk and, in the unpublished ``.tmp`` tail of a
connection, a record cut off mid-line. Every line is parsed once, in the JVM, into a
VARIANT value; typed fields are read from it by path, so key order and extra fields do
not matter and nothing is inferred from a sample.

A line *lands* when it is exactly one JSON object whose ``data.id`` is a string of
decimal digits. Every other non-blank published line goes to the quarantine with a
reason: ``unparseable`` (not one JSON value), ``not_object`` or ``no_post``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.time import base_name, file_time, iso_instant, utc_date
from feedscope.sources.schemas import PLACES

BLANK = r"\A[\s\p{Z}]*\z"
OBJECT_START = r"\A[ \t\n\r]*\{"
LANDED = "landed"
QUARANTINE_REASONS = ("unparseable", "not_object", "no_post")

LANDED_COLUMNS = (
    "source_file", "line_no", "post_id", "author_id", "feed", "captured_at", "capture_date",
    "created_at", "text", "lang", "place_id", "places", "rule_ids",
)


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def parse_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the parsed ``line`` as VARIANT ``_v`` and ``_bad``, true where it is
    not exactly one JSON value.

    The line is wrapped in brackets before parsing: a line holding exactly one JSON
    value parses to a one-element array, while trailing junk or a second value fails
    or leaves a second element. A stray closing bracket could pass so, but not within
    braces as well. The first parse serves all fields.
    """
    line, columns = F.col("line"), lines.columns
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    return lines.select(*columns, wrapped.alias("_w"), braced.isNull().alias("_braced")).select(
        *columns,
        _get(F.col("_w"), "$[0]", "variant").alias("_v"),
        (F.col("_w").isNull() | _get(F.col("_w"), "$[1]", "variant").isNotNull() | F.col("_braced")).alias("_bad"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its ``outcome`` and, for landed lines, the typed post fields."""
    line = F.col("line")
    parsed = parse_lines(lines.select("source_file", "line_no", "line"))
    v = F.col("_v")
    raw_id = F.variant_get(v, "$.data.id", "variant")
    id_is_string = F.schema_of_variant(raw_id) == F.lit("STRING")
    id_text = _get(v, "$.data.id", "string")
    post_id = F.when(id_is_string & id_text.rlike(r"\A[0-9]+\z"), id_text.try_cast("bigint"))
    outcome = (
        F.when(F.coalesce(line.rlike(BLANK), F.lit(True)), "blank")
        .when(F.col("_bad"), "unparseable")
        .when(~line.rlike(OBJECT_START), "not_object")
        .when(post_id.isNull(), "no_post")
        .otherwise(LANDED)
    )
    base = base_name("source_file")
    captured = file_time("source_file")
    rules = _get(v, "$.matching_rules", "array<struct<id:string,tag:string>>")
    return parsed.select(
        "source_file",
        "line_no",
        "line",
        outcome.alias("outcome"),
        post_id.alias("post_id"),
        _get(v, "$.data.author_id", "string").try_cast("bigint").alias("author_id"),
        F.substring_index(base, "-", 1).alias("feed"),
        captured.alias("captured_at"),
        utc_date(captured).alias("capture_date"),
        iso_instant(_get(v, "$.data.created_at", "string")).alias("created_at"),
        _get(v, "$.data.text", "string").alias("text"),
        _get(v, "$.data.lang", "string").alias("lang"),
        _get(v, "$.data.geo.place_id", "string").alias("place_id"),
        _get(v, "$.includes.places", PLACES.simpleString()).alias("places"),
        F.transform(rules, lambda r: r.getField("id").try_cast("bigint")).alias("rule_ids"),
    )


def published(lines: DataFrame) -> DataFrame:
    """Lines of published files; a ``.tmp`` file is the unfinished tail of a connection."""
    return lines.filter(~F.col("source_file").endswith(".tmp"))


def lines_to_store(lines: DataFrame) -> DataFrame:
    """Classified lines of published files without blank ones; only quarantined lines keep
    their raw text."""
    kept = published(lines).filter(~F.col("line").rlike(BLANK))
    return classify_lines(kept).withColumn("line", F.when(F.col("outcome") != LANDED, F.col("line")))


def landed_posts(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == LANDED).select(*LANDED_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome").isin(*QUARANTINE_REASONS)).select(
        "source_file", "line_no", F.col("outcome").alias("reason"), "line"
    )


def feed_file_stats(lines: DataFrame) -> DataFrame:
    """Health of every feed file, published or not: lines, blanks, posts and the rest.

    A line whose ``data.id`` is any string counts as a post, though only numeric ids land.
    """
    c = classify_lines(lines)
    post_id = F.variant_get(F.try_parse_json("line"), "$.data.id", "variant")
    named = (F.col("outcome") == "no_post") & (F.schema_of_variant(post_id) == "STRING")
    is_post = (F.col("outcome") == LANDED) | F.coalesce(named, F.lit(False))
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "blank").alias("blank"),
        F.count_if(is_post).alias("posts"),
        F.count_if((F.col("outcome") != "blank") & ~is_post).alias("other"),
        (~F.col("source_file").endswith(".tmp")).alias("published"),
    )


def inferred_schema(lines: DataFrame) -> str:
    """The merged schema of every parseable line, as one VARIANT schema string.

    ``schema_of_variant_agg`` merges per-partition schemas map-side, so only one small
    string per partition is shuffled and a single string reaches the driver.
    """
    parsed = lines.select(F.try_parse_json("line").alias("v")).filter(F.col("v").isNotNull())
    row = parsed.agg(F.schema_of_variant_agg("v").alias("s")).first()
    return row["s"] if row and row["s"] else "VOID"


def _split_top(s: str) -> list[str]:
    parts, depth, cur, quoted = [], 0, [], False
    for ch in s:
        if ch == "`":
            quoted = not quoted
        elif not quoted and ch in "<(":
            depth += 1
        elif not quoted and ch in ">)":
            depth -= 1
        if ch == "," and depth == 0 and not quoted:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if cur:
        parts.append("".join(cur).strip())
    return parts


def schema_leaves(schema: str, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf (path, type) pairs of a VARIANT schema string such as
    ``OBJECT<data: OBJECT<id: STRING>, tags: ARRAY<STRING>>``. Array elements add ``[]``."""
    schema = schema.strip()
    if schema.startswith("OBJECT<") and schema.endswith(">"):
        out: list[tuple[str, str]] = []
        for field in _split_top(schema[len("OBJECT<"):-1]):
            if field.startswith("`"):
                end = field.index("`", 1)
                while end + 1 < len(field) and field[end + 1] == "`":
                    end = field.index("`", end + 2)
                name, rest = field[1:end].replace("``", "`"), field[end + 1:]
            else:
                name, _, rest = field.partition(":")
                rest = ":" + rest
            typ = rest.split(":", 1)[1].strip()
            out.extend(schema_leaves(typ, f"{prefix}.{name}" if prefix else name))
        return out
    if schema.startswith("ARRAY<") and schema.endswith(">"):
        return schema_leaves(schema[len("ARRAY<"):-1], prefix + "[]")
    return [(prefix or "$", schema)]

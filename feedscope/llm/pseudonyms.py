"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that pass validation are permuted by a keyed Feistel network
over their own characters: a digit becomes a digit, a letter a letter of the same case,
and separators stay. The permutation is one-to-one for each kind and format, so a value has
the same pseudonym in every document, and different values have different ones. All of it
is built from Spark's column functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.feedscope.pseudonymKey"
ROUNDS = 8
_DAYS, _WIDE = 73_049, 4_297  # days of the years 1900 to 2099; 17 times 4297

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}"
PHONE = r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)"
DATE = r"(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?!\d)"
# Groups of digits, 13 digits or more, up to where a value of another kind begins.
DIGITS = rf"(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:(?:-| (?!{PHONE}|{ADDRESS}|{DATE}))\d++(?!\w))*+"
# A dash between digits continues a number, except before an address, which has none.
NUMBER = rf"(?<![_%+]|\d\.)(?:{ADDRESS}|(?<!\d-)(?:{PHONE}|{DATE}|{DIGITS}))"
ANY = rf"(?<![A-Za-z0-9])(?:{EMAIL}|(?=[\d+(]){NUMBER})"
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)  # in the order in which they are tried


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """A keyed permutation of arrays whose element i lies in 0 to sizes[i] - 1.

    In turns, one half of the array is shifted by amounts that a keyed digest of the other
    half gives. As that half is unchanged, each turn can be undone. Takes up to 64 elements.
    """

    def turns(given: Column) -> Column:
        half = given["half"]

        def turn(state: Column, n: Column) -> Column:
            first = n % 2 == 0
            still = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
            digest = F.sha2(F.concat_ws(",", F.lit(key), F.lit(kind), n, still.cast("array<string>")), 512)

            def shifted(digest: Column) -> Column:
                def shift(value: Column, i: Column) -> Column:
                    at = F.when(first, i).otherwise(i - half) * 4 + 1
                    by = F.conv(F.substr(digest, at, F.lit(4)), 16, 10).cast("int")
                    return F.when((i < half) == first, (value + by) % F.get(given["sizes"], i)).otherwise(value)

                return F.transform(state, shift)

            return once(digest, shifted)

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), given["values"], turn)

    half = F.ceil(F.size(values) / 2).cast("int")
    return once(F.struct(values.alias("values"), sizes.alias("sizes"), half.alias("half")), turns)


def _recode(text: Column, classes: Column, key: str, kind: str) -> Column:
    """Permute the characters of ``text``, each within its class."""

    def recode(given: Column) -> Column:
        low = lambda i: F.get(given["classes"], i)["low"]
        codes = F.transform(F.split(given["text"], ""), lambda c, i: F.ascii(c) - low(i))
        sizes = F.transform(given["classes"], lambda c: c["size"])
        return F.array_join(F.transform(permute(codes, sizes, key, kind), lambda v, i: F.char(v + low(i))), "")

    return once(F.struct(text.alias("text"), classes.alias("classes")), recode)


def _class(low: Column | str, size: int) -> Column:
    low = F.lit(ord(low)) if isinstance(low, str) else low
    return F.struct(low.alias("low"), F.lit(size).alias("size"))


def _classes(text: Column) -> Column:
    """For each character, the first of its class and the size of that class."""
    return F.transform(
        F.split(text, ""),
        lambda c: F.when(c.between("0", "9"), _class("0", 10))
        .when(c.between("a", "z"), _class("a", 26))
        .when(c.between("A", "Z"), _class("A", 26))
        .otherwise(_class(F.ascii(c), 1)),
    )


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` plus it valid by the Luhn rule."""
    digits = F.reverse(F.split(payload, "")).cast("array<int>")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10))


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(_recode(name, _classes(name), key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def _write_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its last digits replaced by ``digits``, in order; separators stay."""
    before = F.length(F.regexp_replace(shape, r"\D", "")) - F.length(digits)

    def write(given: Column) -> Column:
        def step(done: Column, c: Column) -> Column:
            n = done["n"] + F.when(c.between("0", "9"), 1).otherwise(0)
            new = F.when((n > done["n"]) & (n > 0), F.substr(given["digits"], n, F.lit(1))).otherwise(c)
            return F.struct(F.concat(done["text"], new).alias("text"), n.alias("n"))

        begin = F.struct(F.lit("").alias("text"), (-given["before"]).alias("n"))
        return F.aggregate(F.split(given["shape"], ""), begin, step, lambda done: done["text"])

    return once(F.struct(shape.alias("shape"), digits.alias("digits"), before.alias("before")), write)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code stays."""
    digits = F.right(F.regexp_replace(value, r"\D", ""), F.lit(10))
    return _write_digits(value, _recode(digits, _classes(digits), key, "phone"))


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permute(octets, F.array_repeat(F.lit(256), 4), key, "address").cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    """Another day of the years 1900 to 2099, written alike; null if there is no such day."""
    first = F.lit("1900-01-01").cast("date")

    def move(day: Column) -> Column:
        pair = F.array(F.floor(day / _WIDE).cast("int"), (day % _WIDE).cast("int"))
        new = permute(pair, F.array(F.lit(_DAYS // _WIDE), F.lit(_WIDE)), key, "date")
        return once(new, lambda n: F.date_add(first, F.get(n, F.lit(0)) * _WIDE + F.get(n, F.lit(1))))

    out = F.lit(None).cast("string")
    for separator, form in (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
        out = F.when(value.contains(separator), F.date_format(once(day, move), form)).otherwise(out)
    return out


def _valid_card(value: Column) -> Column:
    valid = lambda d: check_digit(F.left(d, F.length(d) - 1)) == F.right(d, F.lit(1)).cast("int")
    return (value != "") & once(F.regexp_replace(value, r"\D", ""), valid)


def _card(value: Column, key: str) -> Column:
    """The first digit stays and the last is the check digit."""

    def card(digits: Column) -> Column:
        body = F.substr(digits, F.lit(2), F.length(digits) - 2)
        new = F.concat(F.left(digits, F.lit(1)), _recode(body, _classes(body), key, "card"))
        return _write_digits(value, once(new, lambda n: F.concat(n, check_digit(n).cast("string"))))

    return once(F.regexp_replace(value, r"\D", ""), card)


def _cards(value: Column, key: str) -> Column:
    """Groups of digits with each card among them replaced, and the number of cards.

    A card begins and ends with a group. Other numbers may stand before and behind it, so
    each group is tried as the first, with every length. One of 16 digits, the usual length,
    goes before others that overlap it.
    """

    def at(i: Column, groups: Column) -> Column:
        def first(rest: Column) -> Column:
            tried = [F.regexp_extract(rest, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in CARD_LENGTHS]
            return F.get(F.filter(F.array(*tried), _valid_card), F.lit(0))

        def hit(card: Column) -> Column:
            usual = F.length(F.regexp_replace(card, r"\D", "")) == 16
            stop = i + F.size(F.split(card, "[ -]"))
            return F.struct(i.alias("start"), stop.alias("stop"), card.alias("card"), usual.alias("usual"))

        return once(once(F.array_join(F.slice(groups, i + 1, F.lit(max(CARD_LENGTHS))), ""), first), hit)

    def choose(hits: Column) -> Column:
        inside = lambda h, i: F.slice(hits, i + 2, h["stop"] - i - 1)
        good = F.filter(
            hits, lambda h, i: h["card"].isNotNull() & (h["usual"] | ~F.exists(inside(h, i), lambda x: F.coalesce(x["usual"], F.lit(False))))
        )
        none = F.slice(F.transform(hits, lambda h: F.struct(F.lit(0).alias("after"), h.alias("hit"))), 1, 0)

        def take(done: Column, h: Column) -> Column:
            more = F.concat(done["taken"], F.array(F.struct(done["free"].alias("after"), h.alias("hit"))))
            both = F.struct(h["stop"].alias("free"), more.alias("taken"))
            return F.when(h["start"] >= done["free"], both).otherwise(done)

        return F.aggregate(good, F.struct(F.lit(0).alias("free"), none.alias("taken")), take)

    def write(given: Column) -> Column:
        groups, chosen = given["groups"], given["chosen"]
        between = lambda a, b: F.array_join(F.slice(groups, a + 1, b - a), "")

        def piece(t: Column) -> Column:
            h = t["hit"]
            behind = F.regexp_extract(F.get(groups, h["stop"] - 1), "[ -]$", 0)
            return F.concat(between(t["after"], h["start"]), _card(h["card"], key), behind)

        text = F.concat(F.array_join(F.transform(chosen["taken"], piece), ""), between(chosen["free"], F.size(groups)))
        return F.struct(text.alias("text"), F.size(chosen["taken"]).alias("n"))

    def cards(groups: Column) -> Column:
        chosen = once(F.transform(groups, lambda _, i: at(i, groups)), choose)
        return once(F.struct(groups.alias("groups"), chosen.alias("chosen")), write)

    return once(F.split(value, "(?<=[ -])"), cards)


def pseudonym(value: Column, key: str) -> Column:
    """What is written for one found value (``text``), and how many replacements that makes
    (``n``): none if it doesn't pass validation, and several where cards follow each other."""
    one = lambda new: once(new, lambda x: F.struct(F.coalesce(x, value).alias("text"), x.isNotNull().cast("int").alias("n")))
    return (
        F.when(value.contains("@"), one(_email(value, key)))
        .when(value.rlike(f"^(?:{ADDRESS})$"), one(_address(value, key)))
        .when(value.rlike(f"^(?:{DATE})$"), one(_date(value, key)))
        .when(value.rlike(f"^(?:{PHONE})$"), one(_phone(value, key)))
        .otherwise(_cards(value, key))
    )


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and count the replacements in ``n_replaced``.

    Covered are e-mail addresses (the part before @), ten-digit phone numbers, IPv4
    addresses, days of 1900 to 2099 and payment card numbers with a right check digit.
    What looks alike but isn't valid stays. A null text stays null with no replacements;
    other columns, null or not, are unchanged, except that n_replaced is written anew.
    Empty and very long texts are treated like others, and an empty table stays empty. Who
    knows the ``key`` can undo the pseudonyms.
    """
    text = F.col(f"`{text_col}`")
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))

    def write(given: Column) -> Column:
        pieces = F.zip_with(given["between"], given["found"], lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit(""))))
        count = F.aggregate(given["found"], F.lit(0), lambda n, v: n + v["n"])
        return F.struct(F.array_join(pieces, "").alias("text"), count.cast("long").alias("n"))

    written = once(F.struct(found.alias("found"), F.split(text, ANY, -1).alias("between")), write)
    none = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))
    # Most texts hold neither a digit nor an @ and need no further look.
    result = F.when(text.rlike("[0-9@]"), written).otherwise(none)
    kept = [documents[f"`{c}`"] for c in documents.columns if c.lower() != "n_replaced"]
    marked = documents.select(*kept, result.alias("n_replaced"))
    return marked.withColumns({text_col: F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.n")})


def pseudonymised_documents(spark: SparkSession, table_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced. The key comes from the Spark setting
    ``spark.feedscope.pseudonymKey``; without one, a new key is drawn that nobody learns, and
    pseudonyms are linked within this result only."""
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(spark.read.parquet(f"{table_dir}/documents.parquet"), key)

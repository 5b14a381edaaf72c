"""The language of posts that the feed left undetermined, learned from the other posts.

A naive Bayes model over the words and the non-ASCII characters of a text. Handles, tags and
addresses look alike in all languages and are left out. Features are hashed into a fixed
number of slots, which bounds the model whatever the number of posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.posts import earliest_rows, sample_bucket
from feedscope.runtime import broadcast_if_small, cut_lineage

SLOTS = 1 << 17
SMOOTHING = 0.1
MODEL_MAX_ROWS = 2_000_000  # beyond it the model is shuffled instead of broadcast
HELD_OUT_BELOW = 2000
_NOISE = r"https?://\S*|[@#＃][\p{L}\p{M}\p{Nd}_]+|\S+@\S+"


def _features(text: Column) -> Column:
    """Slots of the distinct words and of the distinct non-ASCII characters of a text."""
    plain = F.lower(F.regexp_replace(text, _NOISE, " "))
    words = F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}]+"), 0)
    characters = F.regexp_extract_all(plain, F.lit(r"[^\p{ASCII}\s]"), 0)
    return F.transform(F.array_distinct(F.concat(words, characters)), lambda f: F.pmod(F.xxhash64(f), F.lit(SLOTS)).cast("int"))


def is_known(lang: Column | str) -> Column:
    lang = F.col(lang) if isinstance(lang, str) else lang
    return F.coalesce(~F.contains(lang, F.lit("und")), F.lit(False))


def language_model(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What speaks for a language: a weight for each (slot, lang) that occurs in the texts of
    ``labelled``, and for each lang its weight before any word and its loss for each word."""
    slots = labelled.select("lang", F.explode(_features(F.col("text"))).alias("slot"))
    counts = cut_lineage(slots.groupBy("slot", "lang").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"))
    languages = labelled.groupBy("lang").agg(F.count("*").alias("posts")).join(sizes, "lang", "left").select(
        "lang", F.log("posts").alias("prior"),
        F.log(SMOOTHING / (F.coalesce("size", F.lit(0)) + SMOOTHING * SLOTS)).alias("loss"),
    )
    return counts.select("slot", "lang", F.log1p(F.col("n") / SMOOTHING).alias("gain")), languages


def predict_languages(posts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``posts`` (post_id, text and more) with ``predicted``: the most likely language among
    those that share a feature with the text, or else the most frequent one. Without
    ``labelled`` posts the result is empty."""
    gains, languages = language_model(labelled)
    languages = cut_lineage(languages)
    usual = languages.groupBy().agg(F.max_by("lang", F.struct("prior", "lang")).alias("usual")).where("usual is not null")
    slots = posts.select("post_id", _features(F.col("text")).alias("slots"))
    slots = slots.select("post_id", F.size("slots").alias("n_slots"), F.explode("slots").alias("slot"))
    found = slots.join(broadcast_if_small(gains, MODEL_MAX_ROWS), "slot").groupBy("post_id", "lang").agg(
        F.sum("gain").alias("gain"), F.first("n_slots").alias("n_slots")
    )
    score = F.col("gain") + F.col("prior") + F.col("n_slots") * F.col("loss")
    best = found.join(broadcast_if_small(languages), "lang").groupBy("post_id").agg(F.max_by("lang", F.struct(score, "lang")).alias("best"))
    return posts.join(best, "post_id", "left").join(F.broadcast(usual)).withColumn("predicted", F.coalesce("best", "usual")).drop("best", "usual")


def fill_unknown_languages(posts: DataFrame) -> DataFrame:
    """A language for each post without a known one. A fifth of the other posts, chosen by
    their id, is held out of learning and predicted as well, to show how good that is."""
    texts = earliest_rows(posts.select("*", F.col("data.text").alias("text"), F.col("data.lang").alias("lang")), ["text", "lang"])
    texts = cut_lineage(texts.where("text is not null").select(
        "post_id", "text", "lang", is_known("lang").alias("known"), (sample_bucket("post_id") < HELD_OUT_BELOW).alias("held_out")
    ))
    asked = texts.where("held_out or not known").select("post_id", (F.col("held_out") & F.col("known")).alias("held_out"), "lang", "text")
    return predict_languages(asked, texts.where("known and not held_out")).select("post_id", "held_out", "lang", "predicted")

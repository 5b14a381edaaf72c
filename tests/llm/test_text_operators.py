"""Text operators against plain versions on small rows that are made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedscope.llm import languages, licenses, mixing, near_copies, passages, search, shards, token_counts
from feedscope.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def _texts(seed: int, n: int = 60) -> list[tuple]:
    """Documents of few different words, with copies, edits, empty, null and repeated rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "x-y", "A"]
    rows = [(k, " ".join(draw.choices(vocabulary, k=draw.choice((0, 1, 3, 30, 80))))) for k in range(n)]
    for k in range(0, n, 3):
        text = rows[draw.randrange(n)][1].split()
        if text:
            text[draw.randrange(len(text))] = "new"
        rows.append((n + k, "\t".join(text)))
    return [*rows, (1000, None), (1001, ""), (1002, " \n "), (None, rows[3][1]), rows[4], rows[4]]


def test_phrases_of_benchmark_items_are_found(spark):
    docs = _texts(1)
    long = next(t for _, t in docs if t and len(t.split()) == 80).split()
    items = [("a", " ".join(long[5:40]).upper()), ("b", "w1"), ("c", "w1 W2"), ("d", None), ("e", "?!"), ("f", "zzz")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))

    def expected(text):
        own, hit, found = split(text), set(), set()
        for name, item in items:
            theirs = split(item)
            size = min(10, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size else ()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(name)
        return len(own), len(hit), sorted(found)

    index = search.build_index(spark.createDataFrame(docs, SCHEMA))
    got = search.benchmark_overlaps(index, spark.createDataFrame(items, "item_id string, text string")).collect()
    count = lambda spans: len({k for s in spans for k in range(s["start"], s["stop"])})
    assert sorted((str(r.doc_id), r.n_words, count(r.spans), r["items"]) for r in got) == sorted(
        (str(i), *expected(t)) for i, t in docs
    )


def test_words_near_each_other_are_found(spark):
    docs = spark.createDataFrame([(1, "a x b y c"), (2, "c b a"), (3, "a x x x x b c"), (4, None)], SCHEMA)
    items = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    got = search.proximity_matches(search.build_index(docs), items, span=5).collect()
    assert sorted((r.doc_id, r.start) for r in got) == [(1, 0), (2, 0)]


@pytest.mark.parametrize("often", [passages.OFTEN, 1])
def test_repeated_passages_go(spark, often):
    docs = [r for r in _texts(2) if r[0] is not None]
    docs = list(dict.fromkeys(docs))
    seen, expected = set(), {}
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[doc_id] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = passages.remove_repeats(spark.createDataFrame(docs, SCHEMA), often=often).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected
    assert any(n for _, n, _ in expected.values())


def test_windows_that_differ_in_the_last_bits_of_their_hash_are_different(monkeypatch):
    whole = passages.words.runs
    low = np.uint64(0xFFFFFFFF)
    monkeypatch.setattr(passages.words, "runs", lambda h, k: whole(h, k) & low if k == passages.WINDOW else whole(h, k))
    shared = " ".join(f"s{k}" for k in range(30))
    texts = [" ".join([*(f"a{d}x{k}" for k in range(30)), shared, *(f"b{d}x{k}" for k in range(30))]) for d in range(20)]
    rows = pa.table({"id": range(20), "twin": pa.array([0] * 20, pa.int32()), "text": texts}).to_batches()
    phrases = pa.Table.from_batches(passages._phrases(passages.WINDOW)(iter(rows)))
    phrases = phrases.sort_by([(c, "ascending") for c in ("anchor", "id", "twin", "start")]).combine_chunks()
    found = pa.Table.from_batches(passages._look_up(iter(phrases.to_batches())))
    assert sum((w & 0xFFFFFFFF).bit_count() for w in found["windows"].to_pylist()) == 19 * 11


def test_windows_of_a_frequent_anchor_are_spread(spark):
    shared = " ".join(f"s{k}" for k in range(30))
    texts = [(d, " ".join([*(f"a{d}x{k}" for k in range(30)), shared])) for d in range(400)]
    rows = spark.createDataFrame(texts, SCHEMA).selectExpr("doc_id as id", "hash(text) as twin", "text").coalesce(1)
    frequent = spark.sparkContext.broadcast(passages._frequent_anchors(rows, passages.WINDOW, 1000))
    assert 0 < len(frequent.value) < 20
    assert len(passages._frequent_anchors(rows, passages.WINDOW, 1, most=30)) <= 30 < len(passages._frequent_anchors(rows, passages.WINDOW, 1))
    phrases = rows.mapInArrow(passages._phrases(passages.WINDOW, frequent), passages.PHRASE_SCHEMA)
    assert phrases.groupBy("anchor").count().agg({"count": "max"}).first()[0] < 100


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_are_grouped(spark, size):
    docs = _texts(3)

    def shingles(text):
        own = (text or "").lower().replace("É".lower(), "É").split()
        return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()

    sets = {i: shingles(t) for i, t in docs if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
    got = near_copies.near_copies(spark.createDataFrame(docs, SCHEMA), shingle=size).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(s), group[i]) for i, s in sets.items()
    }
    assert all(r.kept == (r.doc_id is None or r.component_id == r.doc_id) for r in got)


def test_components_of_a_path_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(5, 5), (3, 2), (2, 3), (3, 2)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(k, 10) for k in range(11, 41)} | {(3, 2)}


def test_license_notices(spark):
    mit = next(t for name, t in licenses.TEMPLATES if len(t) > 500)
    texts = [
        "Some words first. Licensed under the Apache License, Version 2.0. And more, released under the mit license",
        "# " + mit.replace("charge", "cost") + " Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
        "the license of the version under which 2 or 0 apply",
        None,
        "",
    ]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    names = sorted((r.doc_id, r.start, r.license) for r in got)
    assert [(i, name) for i, _, name in names] == [(0, "Apache-2.0"), (0, "MIT"), (1, "MIT"), (1, "CC-BY-NC-4.0"), (1, "CC-BY-NC-4.0")]
    assert names[0][1] == 3 and 0.9 < min(r.coverage for r in got) < 1


def test_licenses_and_versions_are_told_apart():
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version. You should have received a copy of the GNU {} Public License along with this program."""
    bsd = next(t for name, t in licenses.TEMPLATES if name == "BSD-3-Clause")
    texts = {
        gnu.format("General", 2, "General"): "GPL-2.0-or-later",
        gnu.format("General", 3, "General"): "GPL-3.0-or-later",
        gnu.format("Affero General", 3, "Affero General"): "AGPL-3.0-or-later",
        gnu.format("Lesser General", "2.1", "Lesser General"): "LGPL-2.1-or-later",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "licensed under the GNU General Public License v2.0 or later": "GPL-2.0-or-later",
        "licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        bsd.replace("the copyright holder nor", "Some Invented Company Ltd nor"): "BSD-3-Clause",
    }
    texts |= {text: name for name, text in licenses.TEMPLATES}
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.COVERAGE)
    found = scanner.scan(pa.array(["Before it. " + text + " And behind." for text in texts]))
    assert [(doc, name) for doc, name, *_ in found] == list(enumerate(texts.values()))


def test_whole_licenses_are_named():
    whole = {name: text for name, text in licenses.TEMPLATES if text.startswith("{")}
    # Made-up files: licenses behind other words, one after the other, shortened, and only mentioned in long prose.
    prose = " ".join(random.Random(3).choices(whole["GPL-2.0"].split(), k=9000))
    texts = {f"Copyright 2020 Nobody. {text} And more.": [name] for name, text in whole.items()}
    most = whole["GPL-2.0"][: int(0.95 * len(whole["GPL-2.0"]))]
    texts |= {whole["LGPL-3.0"] + whole["GPL-3.0"]: ["GPL-3.0", "LGPL-3.0"], most: ["GPL-2.0"], most + whole["GPL-3.0"]: ["GPL-2.0", "GPL-3.0"]}
    texts[whole["GPL-2.0"][:6000]] = []
    texts[f"GNU GENERAL PUBLIC LICENSE Version 2, June 1991 {prose}"] = []
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.COVERAGE)
    found = scanner.scan(pa.array([t.replace("{", "").replace("}", "") for t in texts]))
    assert [(doc, name) for doc, name, *_ in found] == [(doc, name) for doc, names in enumerate(texts.values()) for name in names]


def test_token_counts_equal_those_of_a_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = {"▁": -2.0, "▁a": -1.0, "a": -1.0, "b": -1.5, "ab": -2.5, "ba": -2.0, "aba": -3.5, "▁ab": -2.5, "é": -3.0}
    tokenizer = Tokenizer(models.Unigram([("<unk>", -4.0), *pieces.items()], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    draw = random.Random(4)
    texts = ["", " ", "  a", "▁a", "zzz", "☃☃a☃"] + ["".join(draw.choices("aaabbbé z☃", k=k)) for k in range(80)]
    rows = spark.createDataFrame([*enumerate(texts), (None, None)], SCHEMA)
    got = token_counts.count_tokens(rows, token_counts.Vocabulary(pieces, -4.0, False)).collect()
    expected = {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in got} == expected | {None: 0}


def test_runs_of_blanks_are_cut_as_by_a_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = {"▁": -2.0, "▁▁": -2.3, "▁▁▁▁": -2.7, "▁a": -1.1, "a": -1.45, "b": -1.5, "ab": -2.55, "▁▁b": -3.1}
    tokenizer = Tokenizer(models.Unigram([("<unk>", -4.0), *pieces.items()], unk_id=0, byte_fallback=False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    draw = random.Random(6)
    texts = ["a   b", "  a", "a  ", "   ", "\n    a"] + ["".join(draw.choices("ab☃    ", k=k)) for k in range(1, 80)]
    counter = token_counts.Counter(token_counts.Vocabulary(pieces, -4.0, False))
    assert [counter.count(t)[0] for t in texts] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    sources = [["a"], ["b"], ["a", "b"], [None], []]
    rows = [(k, draw.choice(sources), draw.choice((None, 0, 5, 20))) for k in range(3000)]
    used, table = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, sources array<string>, size long"), (5, 2, 1))
    used, targets = used.collect(), {r.source: r.target for r in table.collect()}
    assert len(used) == len(rows) and all(0 <= r.copies <= 3 for r in used)
    total = sum(r.size * r.copies for r in used)
    assert total == pytest.approx(sum(targets.values()), rel=0.02)
    assert sum(r.size * r.copies for r in used if r.sources == [None]) == pytest.approx(targets[None], rel=0.02)


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets({"a": 10, "b": 90, None: 100}, (5, 2, 1)) == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}


def test_shards_are_even_and_stable(spark):
    names = shards.shard_names(10)
    before, after = shards.fill_table(names, 10_007), shards.fill_table(names[:-1], 10_007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.05 * 10_007
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, Shard string")
    got = shards.place(rows, rows.id, names).collect()
    assert len(got) == 3 and len({r.shard for r in got if r.id == 1}) == 1 and all(r.shard in names for r in got)


def test_languages_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    got = languages.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in got if r.held_out and r.lang is not None]
    assert len(got) == documents.count() and len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)


def test_rare_languages_are_learned_beside_common_ones(spark):
    rows = [(f"the house of number {'abcdefghij'[k % 10] * (k // 10 + 1)}", "en") for k in range(600)]
    rare = {f"l{k}": f"{c * 3}{c}o {c}u{c}a {c * 2}i" for k, c in enumerate("bcdfgklmpz")}
    rows += [(text, lang) for lang, text in rare.items()] + [("same words", "one")] * 200
    model = languages.fit(spark.createDataFrame(rows, "text string, lang string"), max_documents=50)
    assert model.languages == sorted({"en", "one", *rare})
    texts = spark.createDataFrame(list(enumerate([*rare.values(), "same words"])), SCHEMA)
    got = languages.identify(texts, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [*rare, "one"]


def test_texts_without_letters_have_no_language(spark):
    model = languages.fit(spark.createDataFrame([("the house", "en"), ("das haus", "de"), (None, "fr")], "text string, lang string"))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "das"), (4, "the")], SCHEMA)
    got = languages.identify(rows, model, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en")]


def test_a_text_has_the_same_language_among_any_others(spark):
    # Made-up words stand for two languages.
    labelled = spark.createDataFrame([("ñandú año", "x"), ("nandu ano", "y"), ("ЖЖ", "z")] * 3, "text string, lang string")
    model = languages.fit(labelled)
    texts = ["ñandú", "ano", "Ж", "", None, "12", "año " * 100_000]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = languages.identify(together, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["x", "y", "z", "und", "und", "und", "x"]
    alone = [languages.identify(together.where(f"doc_id = {n}"), model, ["doc_id"]).first() for n in range(3)]
    assert alone == got[:3]
    assert languages.identify(together.limit(0), model, ["doc_id"]).collect() == []

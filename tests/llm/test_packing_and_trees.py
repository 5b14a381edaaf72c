"""Packing, manifests and conversation trees against plain versions, on rows made up here."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedscope.llm import conversation_tree, manifest, packing


def _tokenizer() -> str:
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = {"?": 0, **{f"w{k}": k + 2 for k in range(50)}}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer.to_str()


def test_pieces_hold_all_ids_and_lie_in_sequences_without_gaps(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(50)}" for _ in range(draw.choice([1, 5, 9, 30]))) for _ in range(200)]
    texts += [None, "", " \n\t", "  w1\x0bw2 \r\n", texts[0], "new w1 " * 400]
    rows = [(k if k else None, t, "kept") for k, t in enumerate(texts)] + [(7, texts[7], "kept")]
    pieces = packing.tokenized_pieces(spark.createDataFrame(rows, "doc_id long, text string, Offset string"), _tokenizer(), 16)
    got = packing.pack(pieces, 16).collect()

    found = defaultdict(list)
    for r in got:
        assert r.start == 16 * r.piece and r.length == len(r.ids) // 4
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    word = lambda w: int(w[1:]) + 2 if w[1:].isdigit() else 0
    for doc_id, text, _ in rows[:-1]:
        ids = [word(w) for w in (text or "").split()] + [1]
        want = [(at, ids[at : at + 16]) for at in range(0, len(ids), 16)]
        assert sorted(found[doc_id]) == sorted(want * (2 if doc_id == 7 else 1))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 16


@pytest.mark.parametrize("n", [0, 1, 30, 3000])
def test_packing_comes_near_the_fewest_sequences(n):
    lengths = np.minimum(np.random.Generator(np.random.PCG64(5)).lognormal(6, 1, n).astype(np.int64) + 1, 4096)
    sequences = packing.pack_lengths(lengths)
    assert sorted(i for s in sequences for i in s) == list(range(n))
    assert all(lengths[s].sum() <= 4096 for s in sequences)
    assert len(sequences) <= -(-lengths.sum() // 4096) + 4


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_root(nodes):
    while len(nodes) > 1:
        nodes = [_digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_equals_trees_built_level_by_level(spark):
    langs = [None, "", "en", "én", "z"]
    rows = [(k, langs[min(k % 7, 4)], None if k % 5 == 0 else f"text é {k}") for k in range(60)]
    rows += [(None, "en", "no id"), (3, "z", "the id of another"), rows[8]]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for doc_id, lang, text in rows:
        groups[lang].append((doc_id is not None, doc_id, _digest(value(doc_id), value(lang), value(text))))
    roots = {k: _plain_root([leaf for *_, leaf in sorted(g)]) for k, g in groups.items()}
    root = _plain_root([roots[k] for k in sorted(roots, key=lambda k: (k is not None, (k or "").encode()))])

    for levels in (1, 2, 12):
        found = manifest.manifest(frame, ("doc_id", "lang", "text"), keep=("doc_id", "lang"), levels=levels)
        folded = found.withColumn("folded", manifest.fold(found.leaf, found.steps)).withColumn(
            "other", manifest.fold(manifest.row_digest(found.lang), found.steps)
        ).collect()
        assert len(folded) == len(rows)
        assert all(r.folded == r.root == root and r.subroot == roots[r.lang] and r.other != root for r in folded)
        assert sorted(r.leaf for r in folded) == sorted(leaf for g in groups.values() for *_, leaf in g)
    assert manifest.manifest(frame.limit(0), ("doc_id", "lang", "text")).collect() == []


def test_conversation_tree_equals_plain_sets_of_beginnings(spark):
    draw = random.Random(4)
    talks = {k: [("user", draw.choice(["a b", "c", ""]))] * draw.randrange(3) + [("bot", draw.choice("xy z")) for _ in range(draw.randrange(4))]
             for k in range(80)}
    talks |= {100 + k: [("user", "same words here"), ("bot", "yes")] for k in range(40)}
    rows = [(c, None if n == 0 else n, *turn) for c, turns in talks.items() for n, turn in enumerate(turns)]
    rows = [(c, n, None if role == "user" and not text else role, text or None) for c, n, role, text in rows]
    talks = {c: [((r if r != "user" or t else ""), t) for r, t in turns] for c, turns in talks.items()}
    draw.shuffle(rows)
    rows.append((None, 1, "user", "no conversation"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    members, below = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            below[tuple(turns[:d])] |= {tuple(turns[:e]) for e in range(d, len(turns) + 1)}
    want = set()
    for node, convs in members.items():
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below[node] if b)
        leaves = sum(len(below[b]) == 1 for b in below[node])
        children = sum(len(b) == len(node) + 1 for b in below[node])
        parent = min(members[node[:-1]]) if node else None
        ends = tuple(sorted(c for c in convs if len(talks[c]) == len(node)))
        want.add((min(convs), len(node), parent, len(convs), children, leaves, saved, ends))

    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for block in (1, 3, 16):
        nodes, order = conversation_tree.conversation_tree(frame, ids, block)
        order = order.collect()
        ends = defaultdict(list)
        for r in sorted(order, key=lambda r: r.position):
            ends[r.node].append(r.conv_id)
        place = {r.position: r.conv_id for r in order}
        got = set()
        for r in nodes.collect():
            own = tuple(ends[r.node]) if r.n_ends else ()
            assert r.n_ends == len(own) and r.conv_id == min(place[r.first + k] for k in range(r.n_convs))
            got.add((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, own))
        assert got == want
    assert conversation_tree.conversation_tree(frame.limit(0))[0].collect() == []

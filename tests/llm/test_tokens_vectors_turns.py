"""Tokens, whitened vectors and repaired conversations against plain computations, on made-up rows."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regforge.llm import repair
from regforge.llm.bpe import Codec, decoded, encode, load
from regforge.llm.repair import audit_conversations, repair_conversations
from regforge.llm.whitening import leading_eigenvectors, whiten

# Pieces that a tokenizer splits in different ways depending on their neighbours.
PIECES = [" ", "  ", "\n", "\n\n", "\t", "'s", "'", "!", "a", "aa", "the", " the", "é", "漢", "👍", "1", "22", "<|endoftext|>", "<|", "endo", "\x85", " ", "᠎"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("by_rank", [True, False])
def test_joined_leaves_equal_the_whole_text(vocabulary, by_rank):
    library, rng = Tokenizer.from_file(vocabulary), random.Random(4)
    if not by_rank:
        library.add_special_tokens(["<|made up|>"])
    codec = Codec(library.to_str())
    assert bool(codec.ranked) == by_rank
    for _ in range(2000):
        text = "".join(rng.choices(rng.sample(PIECES, rng.randint(1, 12)), k=rng.choice([5, 50, 300])))
        ids = library.encode(text, add_special_tokens=False).ids
        step = rng.choice([1, 9, 80])
        leaves = list(codec.encode(text[i : i + step] for i in range(0, len(text), step)))
        assert next(codec.encode([text])).tolist() == ids == codec.concatenated(leaves).tolist(), text
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("merges, ids, by_rank", [("ab bc abc", "ab bc abc", True), ("ab bc", "bc ab", False), ("bc ab abc", "bc ab abc", False)])
def test_ranks_stand_for_merges_only_where_they_give_the_same(vocabulary, merges, ids, by_rank):
    """Made-up vocabularies: one in order, one with other ids, and one that can't make "abc" from its letters."""
    with open(vocabulary, encoding="utf-8") as file:
        parts = json.load(file)
    letters = [name for name in parts["model"]["vocab"] if len(name) == 1]
    parts["model"] |= {"vocab": {name: i for i, name in enumerate([*letters, *ids.split()])}, "merges": [f"{m[:-1]} {m[-1]}" for m in merges.split()]}
    parts["added_tokens"] = []
    codec, library = Codec(json.dumps(parts)), Tokenizer.from_str(json.dumps(parts))
    assert bool(codec.ranked) == by_rank
    for text in ("abc", "abcabc ab", "bcabc", "é abc"):
        assert next(codec.encode([text])).tolist() == library.encode(text).ids


def test_white_space_of_any_length_is_encoded(vocabulary):
    library, text = Tokenizer.from_file(vocabulary), " " * 1_100_000 + "a"
    assert next(Codec(library.to_str()).encode([text])).tolist() == library.encode(text).ids


def test_encoded_tables_decode_to_their_texts(spark, vocabulary):
    texts = [None, "", "short", "short", "a" * 5000, "no split " * 900, "é漢" * 2000, "é漢" * 2000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "_key int, text string, ids string")
    shared = load(spark, vocabulary)
    rows = encode(docs, shared, leaf=700).withColumn("back", decoded(F.col("ids"), shared)).collect()
    library = Tokenizer.from_file(vocabulary)
    assert sorted((r["_key"], r["back"]) for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    assert all(r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids for r in rows)
    assert encode(docs.limit(0), shared).count() == 0


def test_eigenvectors_of_a_wide_covariance():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    v = (axes * np.concatenate([[9, 9, 5, 4.99], rng.uniform(0, 4, 196)])) @ axes.T
    values, vectors = leading_eigenvectors(lambda q: v @ q, 200, 4)
    assert np.allclose(values, [9, 9, 5, 4.99], rtol=1e-12) and np.allclose(v @ vectors, vectors * values, atol=1e-9)


def test_whitened_vectors_equal_a_direct_computation(spark):
    x = np.random.default_rng(1).normal(size=(400, 40)) * np.linspace(1, 3, 40)
    x[20:60] = x[20]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("inf")] * 40), (None, [2.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=3).toPandas()
    whole = np.floor(1024 * np.vstack([x, [2.0] + [0.0] * 39])).astype(np.int64)
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 3 * n and got["n"].eq(n).all() and got["identity_error"].max() < 1e-10
    for k in (1, 2, 3):
        part = got[got["component"] == k].sort_values("vec_id")
        want = centred @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-9) and np.isclose(part["explained"].iloc[0], values[-k] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((n * whole - sums) ** 2).sum(axis=1).tolist()


def test_whitening_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect()
    assert len(same) == 6 and all(r["whitened"] is None and r["deviation"] == 0 for r in same)


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest audit by a plain search over the grammar's states."""
    follows = {"": "u", "s": "u", "u": "u", "a": "a"}

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, audit) in list(states.items()):
                to = "a" if follows[state] == "u" else "u"
                states[to] = min(states.get(to, (99999, "")), (cost + 2, audit + "I"))
        return states

    states = with_inserts({"": (0, "")})
    for turn in turns:
        found = []
        for state, (cost, audit) in states.items():
            found.append((state, (cost + 3, audit + "D")))
            if turn != "-":
                cost, to = cost + turn.isupper(), "a" if follows[state] == "u" else "u"
                found.append((to, (cost, audit + "K") if turn.lower() == follows[state] else (cost + 2, audit + "R")))
                if not state and turn in "sS":
                    found.append(("s", (cost, audit + "K")))
        states = with_inserts({state: min(v for s, v in found if s == state) for state, _ in found})
    return min(states[s] for s in ("", "u") if s in states)


@pytest.mark.parametrize("block", [1, 3, 32])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(3000):
        turns = "".join(rng.choices("uasxUASX-", weights=[8, 8, 2, 1, 2, 2, 1, 1, 2], k=rng.randint(0, 12)))
        assert repair.repair(turns) == cheapest(turns), turns


# Made-up chats: a clean one, one with every fault, one with null cells, and a repeated row.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 2, "user", "Two"), (2, 3, "assistant", " \n"), (2, 5, "user", "One."), (2, 6, "assistant", "Yes."),
    (3, None, None, None), (3, None, "assistant", "Hm."),
    (None, 4, "user", "Why?"), (None, 4, "user", "Why?"),
]


def test_conversations_are_audited_and_repaired(spark):
    rows = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    reports = {r["conv_id"]: tuple(r)[1:-1] for r in audit_conversations(rows.repartition(3)).collect()}
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, *cheapest("uU--a")),
        3: (0, 1, 0, 0, 1, *cheapest("-a")),
        None: (0, 0, 1, 0, 1, *cheapest("u-")),
    }
    texts: dict = {}
    for r in repair_conversations(rows).orderBy("conv_id", "place").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    digests = {r["conv_id"]: r["repaired_sha256"] for r in audit_conversations(rows).collect()}
    assert texts[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello."]
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in texts.items()}
    assert audit_conversations(rows.limit(0)).count() == repair_conversations(rows.limit(0)).count() == 0

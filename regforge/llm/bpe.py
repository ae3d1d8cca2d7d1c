"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A long text is cut into leaves, which tasks encode in parallel. Then neighbours
are joined in pairs, up to the whole text. Around each join a window of tokens
is encoded again, and it grows until its first and last token are those that the
two sides have there. As an encoding is right if every two neighbouring tokens
encode their own text, the joined one is then the same as that of the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regforge.llm.names import spare
from regforge.sources.tables import table_path

#: Bytes of a text above which it is cut, and characters of a leaf.
LEAF = 1 << 15
#: Tokens on each side of a join that are encoded again at first. They hold any special token across it.
WINDOW = 32
#: Encoded words that a task keeps, and characters of texts that it encodes at a time.
CACHED, CHUNK = 50_000, 1 << 17
#: Characters that a tokenizer may count as white space although Python doesn't.
_SPACES = "\u180e\u200b\ufeff"
#: How a byte-level tokenizer splits a text into words.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: printable bytes are themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranked(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same tokenizer in a form that encodes several times as fast, or None if it has none.

    That form knows no merges and joins the two neighbours that make the token
    of the lowest id. The result is the same if the merges are in the order of
    the ids and make every token from its own letters.
    """
    parts = json.loads(tokenizer.to_str())
    model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
    odd_model = model["type"] != "BPE" or any(model[k] for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    odd_split = parts["normalizer"] or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]
    odd_added = len(added) > 1 or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))
    if odd_model or odd_split or odd_added:
        return None
    special, letters = {t["content"]: t["id"] for t in added}, _letters()
    names = {name: i for name, i in model["vocab"].items() if name not in special}
    made = [names.get("".join(merge), -1) for merge in model["merges"]]
    in_order = all(a < b for a, b in zip([-1, *made], made))
    if not in_order or not letters.keys() <= names.keys() or any([t.id for t in tokenizer.model.tokenize(name)] != [i] for name, i in names.items()):
        return None
    ranks = {bytes([letters[c] for c in name]): i for name, i in names.items()}
    return tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Codec:
    """A byte-level tokenizer. One that can't be ``ranked`` has a memory of the words that it has encoded."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = _letters()
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = {i: name for name, i in self.tokenizer.get_vocab().items()}
        self.texts = [added[i] if i in added else bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.sizes = np.array([len(t) for t in self.texts])
        self.known: dict[str, bytes] = {}
        self.ranked = ranked(self.tokenizer)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        return map(self._whole, texts) if self.ranked else self._by_words(texts)

    def _whole(self, text: str) -> np.ndarray:
        # The ranked form runs out of stack in about a million characters of white space.
        if self.ranked and len(text) <= LEAF:
            return self.ranked.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        return next(self._ids([text]))

    def _by_words(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, word by word, some texts at a time.

        A word starts at a space between two other characters, where every text
        is split. Words recur, so most are looked up.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(_words(text))
            size += len(text)
            if size > CHUNK:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > CACHED:
            self.known.clear()
        new = {word for words in texts for word in words}.difference(self.known)
        # Words that begin with a space and don't end with one are split the same way in a row.
        rows = [w for w in new if w[:1] == " " and not _is_space(w[-1])]
        alone = list(new.difference(rows))
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))
        for ids in self._ids(["".join(rows)] if rows else []):
            bytes_before = np.cumsum(self.sizes[ids])
            ends = np.searchsorted(bytes_before, np.cumsum([len(w.encode()) for w in rows])) + 1
            data = ids.tobytes()
            self.known.update(zip(rows, (data[a:b] for a, b in zip([0, *(4 * ends).tolist()], (4 * ends).tolist()))))
        for words in texts:
            yield np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.int32)

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(found.ids, dtype=np.int32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join([self.texts[i] for i in ids]).decode("utf-8", "replace")

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two texts in a row, from those of each."""
        width = WINDOW
        while True:
            first, last = left[-width:], right[:width]
            rest = len(left) - len(first), len(right) - len(last)
            width *= 2
            try:
                window = b"".join([self.texts[i] for i in (*first, *last)]).decode()
            except UnicodeDecodeError:
                # It begins or ends within a character.
                continue
            found = self._whole(window)
            # How white space is split depends on what follows, so the window doesn't end with it.
            ends = not rest[1] or found[-1] == last[-1] and not _is_space(window[-1])
            if ends and (not rest[0] or found[0] == first[0]):
                return np.concatenate([left[: rest[0]], found, right[len(last) :]])

    def concatenated(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a text from those of its leaves in order."""
        while len(parts) > 1:
            parts = [self.joined(*pair) if len(pair) == 2 else pair[0] for pair in (parts[i : i + 2] for i in range(0, len(parts), 2))]
        return parts[0]


def _is_space(char: str) -> bool:
    return char.isspace() or char in _SPACES


def _words(text: str) -> list[str]:
    words: list[str] = []
    open_end = True
    for part in text.split(" "):
        # A split next to more white space depends on what follows, so such parts stay together.
        if open_end or not part or _is_space(part[0]):
            words[-1:] = [f"{words[-1]} {part}"] if words else [part]
        else:
            words.append(" " + part)
        open_end = not part or _is_space(part[-1])
    return words


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def _numbers(ids: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def load(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file, which has some megabytes, for all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: Broadcast, text: str = "text", ids: str = "ids", leaf: int = LEAF) -> DataFrame:
    """Add the token ids of every whole text as ``ids``; a column of that name is replaced.

    Null and empty texts have no ids, and an empty table stays empty. Repeated
    rows stay. Texts of more than ``leaf`` bytes are cut into leaves; equal ones
    are encoded once.
    """

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        return _lists(list(_codec(tokenizer.value).encode(text.as_py() or "" for text in texts)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(*(column.to_pylist() for column in batch.columns)):
                leaves = [value[i : i + leaf] for i in range(0, len(value), leaf)]
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(leaves)), pa.array(range(len(leaves)), pa.int32()), pa.array(leaves)], names=["key", "place", "leaf"])

    def concatenate(rows: pa.Table) -> pa.Table:
        parts = list(_numbers(rows.sort_by("place")["ids"].combine_chunks()))
        return pa.table([rows["key"][:1], _lists([_codec(tokenizer.value).concatenated(parts)])], names=["key", "ids"])

    rows = docs.drop(ids)
    key = spare(rows, "_key")
    long = F.coalesce(F.octet_length(text) > leaf, F.lit(False))
    cuts = rows.where(long).select(F.sha2(text, 256).alias("key"), text).mapInArrow(cut, "key string, place int, leaf string")
    # Leaves are dealt out by key and place, so those of one text are encoded in parallel.
    leaves = cuts.dropDuplicates(["key", "place"]).select("key", "place", whole("leaf").alias("ids"))
    joined = leaves.groupBy("key").applyInArrow(concatenate, "key string, ids array<int>").toDF(key, ids)
    return rows.where(~long).withColumn(ids, whole(text)).unionByName(
        rows.where(long).withColumn(key, F.sha2(text, 256)).join(joined, key).drop(key)
    )


def decoded(ids: Column, tokenizer: Broadcast) -> Column:
    """The text of each list of token ids, special tokens included; empty for null."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        codec = _codec(tokenizer.value)
        return pa.array([codec.decode(x.as_py() or ()) for x in lists], pa.string())

    return text(ids)


def packed_and_decoded(ids: Column, tokenizer: Broadcast) -> Column:
    """Of each list of ids, ``packed`` (little-endian integers of 32 bits in a row) and ``text``.

    Applied to fresh ids, it runs in the task that encodes them, and they don't leave its Python worker.
    """

    @F.arrow_udf("packed binary, text string")
    def both(lists: pa.Array) -> pa.Array:
        codec = _codec(tokenizer.value)
        packed = pa.array((x.astype("<u4").tobytes() for x in _numbers(lists)), pa.binary())
        texts = pa.array((codec.decode(x.tolist()) for x in _numbers(lists)), pa.string())
        return pa.StructArray.from_arrays([packed, texts], names=["packed", "text"])

    return both(ids)


def token_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they decode to.

    ``tokenizer`` is a file with a byte-level vocabulary; by default that of
    50,000 merges in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    shared = load(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = encode(spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text"), shared)
    both = docs.select("doc_id", packed_and_decoded(F.col("ids"), shared).alias("both"))
    return both.select(
        "doc_id",
        F.floor(F.octet_length("both.packed") / 4).alias("n_tokens"),
        F.sha2("both.packed", 256).alias("ids_sha256"),
        F.sha2(F.col("both.text").cast("binary"), 256).alias("decoded_sha256"),
    )

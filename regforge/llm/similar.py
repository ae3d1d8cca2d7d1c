"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets with a Jaccard similarity of at least ``t`` share a token among the
first ``n - ceil(t * n) + 1`` of each, in any order of tokens that is the same
for all sets. Candidates must do so in several orders at once. All orders put
common shingles last, so that a passage which many documents share makes no
candidates, and scramble equally common ones differently.

Documents in a group need not all be compared with each other. First each set
is compared with the most typical set under each of its tokens. Then only sets
that are still in different groups are compared, which finds every link that
could join two groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.llm.components import components
from regforge.llm.counts import count_slots, slots
from regforge.llm.words import mix, shingles, word_chunks
from regforge.operators.relate import by_keys
from regforge.sources.tables import stored, table_path

#: Shingles are counted in a table of 2**BITS slots to tell common ones from rare ones.
BITS = 22
#: Number of token orders under which candidates must share a prefix token.
ORDERS = 3


def prefix_length(n: int, percent: int) -> int:
    """How many first tokens of a set of ``n`` must be looked at."""
    return n - -(-percent * n // 100) + 1


def ranked(tokens: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """The tokens in a global order: by how common they are, then scrambled."""
    rank = common[slots(tokens, BITS)].astype(np.uint64) << np.uint64(56)
    return tokens[np.argsort(rank | (mix(tokens + np.uint64(order)) >> np.uint64(8)))]


def commonness(docs: DataFrame, words: int, text: str) -> np.ndarray:
    """A class for each slot of the shingle table: the log of its count over the mean."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (shingles(chunk, words)[1] for chunk in word_chunks(batches, text))

    counts = count_slots(docs.select(text), hashes, BITS)
    return np.log2(1 + counts / (counts.mean() + 4)).astype(np.uint8)


def shingle_sets(batches: Iterable[pa.RecordBatch], words: int, text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for chunk in word_chunks(batches, text):
        firsts, found = shingles(chunk, words)
        yield chunk.rows, [np.unique(found[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]


def signatures(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a hash of their set and its prefix in the first order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, words, "text"):
            sizes = [len(x) for x in sets]
            whole = np.array([np.bitwise_xor.reduce(mix(x)) if len(x) else 0 for x in sets], dtype=np.uint64)
            # Half of each hash is enough to find candidates; they are compared in full.
            prefixes = [(ranked(x, shared.value, 0)[: prefix_length(len(x), percent)] >> np.uint64(32)).astype(np.uint32).view(np.int32) if len(x) else [] for x in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(whole.view(np.int64)), pa.array(prefixes, pa.list_(pa.int32()))],
                names=["doc_id", "n", "content", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, content long, prefix array<int>")


def verify(pairs: DataFrame, docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that share a prefix token in every order and are similar enough."""

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, words, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([_packed(x) for x in sets], pa.binary())], names=["doc_id", "tokens"])

    pairs = pairs.transform(stored)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = by_keys(docs.select("doc_id", "text"), ends, "left_semi").mapInArrow(tokens, "doc_id long, tokens binary").transform(stored)
    shared = pairs.sparkSession.sparkContext.broadcast(common)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = _unpacked(left), _unpacked(right)
                keep.append(_similar(x, y, shared.value, percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("left")), "a")
    joined = joined.join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _packed(tokens: np.ndarray) -> bytes:
    """The upper five bytes of each token: enough to tell any two sets' tokens apart."""
    return np.ascontiguousarray(tokens.astype(">u8")[:, None].view(np.uint8)[:, :5]).tobytes()


def _unpacked(tokens: pa.Scalar) -> np.ndarray:
    upper = np.frombuffer(tokens.as_buffer(), dtype=np.uint8).reshape(-1, 5)
    whole = np.zeros((len(upper), 8), dtype=np.uint8)
    whole[:, :5] = upper
    return whole.view(">u8")[:, 0].astype(np.uint64)


def _similar(x: np.ndarray, y: np.ndarray, common: np.ndarray, percent: int) -> bool:
    for order in range(1, ORDERS):
        first, second = (ranked(side, common, order)[: prefix_length(len(side), percent)] for side in (x, y))
        if not np.isin(first, second).any():
            return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _may_match(n: Column, place: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether two sets that first meet at these places can still be similar enough."""
    return (100 + percent) * F.least(n - place, m - other) >= percent * (n + m)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of shingles of ``words`` words have a
    Jaccard similarity of at least ``percent`` / 100; a component is all that
    links reach, named by its smallest id. A shorter text is one shingle. Null
    and empty texts have none and are alone. Ids are integers, null ones are
    left out; rows that share an id are documents in the same component as far
    as any of them is.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    common = commonness(docs, words, "text")
    signed = signatures(docs, common, words, percent).transform(stored)
    # Equal sets are one node, which is named by its smallest document.
    nodes = signed.where("n > 0").groupBy("content", "n").agg(F.min("doc_id").alias("node"), F.first("prefix").alias("prefix"))
    posted = nodes.select("node", "n", F.posexplode("prefix").alias("place", "token"))
    shared = posted.groupBy("token").agg(F.min(F.struct("place", "node", "n")).alias("top"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    posted = posted.join(shared, "token").select("token", "node", "n", "place", "top").transform(stored)

    typical = posted.where("node <> top.node").where(_may_match(F.col("n"), F.col("place"), F.col("top.n"), F.col("top.place"), percent))
    pairs = typical.select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct()
    links = verify(pairs, docs, common, words, percent).transform(stored)

    grouped = components(links)
    placed = posted.join(grouped, "node", "left").select("token", "node", "n", "place", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    placed = placed.join(split, "token").transform(stored)
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "component")])
    apart = placed.join(other, "token").where("node < other_node and component <> other_component")
    apart = apart.where(_may_match(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place"), percent))
    rest = apart.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    links = links.union(verify(rest, docs, common, words, percent))

    # A document links to its node, so that rows with one id and several texts join their groups.
    named = signed.where("n > 0").join(nodes.select("content", "n", "node"), ["content", "n"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    members = components(links.union(named.where("a <> b")))
    return signed.join(members, signed["doc_id"] == members["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return near_duplicates(docs, words=4, percent=85)

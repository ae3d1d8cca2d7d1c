"""Line dedup with a log-template tree.

Lines that many documents share, such as licence notes, share a template even
where a number, a name or a date differs. The tree has a fixed depth: lines
are split by their number of tokens and then by their leading tokens. In each
leaf, and among its lines that share a quarter of their tokens, the most common
token of each place forms a template. Templates that recur across documents are
dropped from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.llm.names import spare
from regforge.operators.relate import by_keys
from regforge.sources.tables import stored, table_path

#: The tree splits lines by so many leading tokens.
DEPTH = 3


def masked(text: Column) -> Column:
    """The text with every run of digits as one 0, as numbers are variable fields."""
    return F.regexp_replace(text, "[0-9]+", "0")


def leaf(line: Column) -> Column:
    """The leaf of a masked line: its number of tokens and its leading ones."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.substring_index(line, " ", DEPTH))


def _parts(line: Column, leaf: Column) -> Column:
    """The groups of lines that a line can share a template with: its leaf, and there each quarter of its tokens."""
    tokens = F.split(line, " ")
    size = F.size(tokens)
    bounds = [F.floor(size * i / 4).cast("int") for i in range(5)]
    quarters = [F.xxhash64(leaf, F.lit(i), F.slice(tokens, bounds[i] + 1, bounds[i + 1] - bounds[i])) for i in range(4)]
    # Fewer than eight tokens have quarters of a single one, which says little.
    return F.when(size >= 8, F.array(leaf, *quarters)).otherwise(F.array(leaf))


def _lines(text: str) -> Column:
    """The distinct masked lines of a text that hold anything."""
    return F.filter(F.array_distinct(F.split(masked(F.col(text)), "\n")), lambda line: F.trim(line) != "")


def _each(rows: DataFrame, lists: Column | str, *keep: str) -> DataFrame:
    """A row for each ``item`` of the lists.

    The outer form is used because Spark tests the inner one's lists in a filter
    first, which works them out again.
    """
    return rows.select(*keep, F.explode_outer(lists).alias("item")).where("item is not null")


def outlines(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Per document a hash of its text and, of each line, hash, leaf and length. Stored, as all else begins here."""
    line = F.transform(_lines(text), lambda x: F.struct(F.xxhash64(x).alias("line"), leaf(x).alias("leaf"), F.length(x).alias("n")))
    rows = docs.where(F.col(text).isNotNull())
    return rows.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("body"), line.alias("lines")).transform(stored)


def recurring_lines(docs: DataFrame, outlined: DataFrame, min_docs: int, similarity: float, id_col: str, text: str) -> DataFrame:
    """Hashes (``line``) of the masked lines whose ``template`` at least ``min_docs`` different texts have."""
    # The lines of a copied document don't recur by themselves, so one document of each text counts.
    named = outlined.where("id is not null")
    copied = named.groupBy("body").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = named.select("id", "body").join(copied, "body").where("id > first").select(F.col("id").alias(id_col)).transform(stored)
    leaves = (
        _each(by_keys(outlined.withColumnRenamed("id", id_col), copies, "left_anti"), F.array_distinct("lines.leaf"))
        .groupBy(F.col("item").alias("leaf"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_docs)
        .select("leaf")
    )
    lines = (
        _each(by_keys(docs.select(id_col, text), copies, "left_anti"), _lines(text))
        .select(F.col("item").alias("text"), leaf(F.col("item")).alias("leaf"))
        .join(leaves, "leaf")
        .groupBy("leaf", "text")
        .agg(F.count(F.lit(1)).alias("docs"))
        .transform(stored)
    )
    parted = _each(lines, _parts(F.col("text"), F.col("leaf")), "text", "docs").withColumnRenamed("item", "part")
    often = parted.groupBy("part").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs).select("part")
    parted = parted.join(often, "part").select("part", "text", "docs").transform(stored)
    common = (
        parted.select("part", "docs", F.posexplode(F.split("text", " ")).alias("place", "token"))
        .groupBy("part", "place", "token")
        .agg(F.sum("docs").alias("docs"))
        .groupBy("part", "place")
        .agg(F.max(F.struct("docs", "token")).alias("top"))
    )
    template = common.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "top.token"))), lambda x: x["token"]).alias("template"))
    tokens = F.split("text", " ")
    same = F.aggregate(F.zip_with(tokens, "template", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    followed = parted.join(template, "part").where(same >= similarity * F.size(tokens)).select("part", F.xxhash64("text").alias("line"), "docs").transform(stored)
    recurring = followed.groupBy("part").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs).select("part")
    # A line that recurs as it stands needs no template, even if it follows none.
    alone = lines.where(F.col("docs") >= min_docs).select(F.xxhash64("text").alias("line"), F.xxhash64("text").alias("template"))
    return followed.join(recurring, "part").select("line", F.col("part").alias("template")).union(alone).distinct()


def notices(outlined: DataFrame, recurring: DataFrame, min_docs: int, fresh: float) -> DataFrame:
    """``id`` and ``lost``, the hashes of its lines that are notices.

    All lines of a document that is copied with edits recur, though they are its
    content. So a template is a notice if ``min_docs`` different texts have it of
    which at least the share ``fresh`` recurs nowhere else.
    """
    held = _each(outlined.withColumn("all", F.aggregate("lines.n", F.lit(0), lambda a, b: a + b)), F.col("lines"), "id", "body", "all")
    hits = held.select("id", "body", "all", "item.line", "item.n").join(recurring.select("line").distinct(), "line").transform(stored)
    share = hits.groupBy("body").agg((F.sum("n") / F.count_distinct("id") / F.max("all")).alias("share"))
    witnesses = share.where(F.col("share") <= 1 - fresh).select("body")
    seen = hits.select("body", "line").distinct().join(witnesses, "body").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    told = recurring.join(seen, "line").groupBy("template").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
    lines = recurring.join(told.select("template"), "template").select("line").distinct()
    return hits.join(lines, "line").groupBy("id").agg(F.collect_set("line").alias("lost"))


def drop_recurring(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    min_docs: int = 10,
    similarity: float = 0.7,
    fresh: float = 0.2,
) -> DataFrame:
    """Drop the lines with recurring templates; add ``n_dropped``, how many a document lost.

    A line follows a template if they agree in the share ``similarity`` of the
    places. Equal documents count as one, and those of which less than the share
    ``fresh`` is their own don't count, as they are copies with edits. They lose
    the lines that others show to be notices, as every document does.

    Null and empty texts stay, and so does an empty table. Rows with the same id
    lose the same lines. A column called ``n_dropped`` is replaced.
    """
    outlined = outlines(docs, id_col, text)
    lost = notices(outlined, recurring_lines(docs, outlined, min_docs, similarity, id_col, text), min_docs, fresh)
    key, gone = spare(docs, "_id"), spare(docs, "_lost")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(gone, F.xxhash64(masked(line))))
    joined = docs.drop("n_dropped").join(lost.toDF(key, gone), F.col(id_col).eqNullSafe(F.col(key)), "left")
    left = spare(joined, "_kept")
    return (
        joined.withColumn(left, F.when(F.col(gone).isNotNull(), kept))
        .withColumn("n_dropped", F.when(F.col(left).isNull(), 0).otherwise(F.size(lines) - F.size(left)))
        .withColumn(text, F.when(F.col(left).isNull(), F.col(text)).otherwise(F.array_join(left, "\n")))
        .drop(key, gone, left)
    )


def documents_without_recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return drop_recurring(docs).select("doc_id", "text", "n_dropped")

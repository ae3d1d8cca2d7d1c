"""Delimited text sources and the register sink.

Registers are published as headed TSV files. The publishers' downloads
are CSV with doubled quotes, and linked-data extracts are TSV whose RDF
literals keep their quotes, so quoting is switched off for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regforge.functions.text import clean_cell, col

# How missing values are spelt in escaped files.
MISSING = "NA"
# Characters that would break a line, and the letters that stand for them after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r", "\0": "0"}


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    quoted: bool = True,
    clean: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read a headed CSV or TSV with every column as a string.

    No type inference: approval numbers such as ``007`` must stay text.
    With ``clean`` cells are trimmed of spaces and tabs and ``''``/``NA``
    become null. ``quoted=False`` reads quotes as data.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    df = reader.csv(path)
    if clean:
        df = df.select(*[clean_cell(col(c)).alias(c) for c in df.columns])
    return df


def write_register(
    df: DataFrame,
    path: str,
    null_token: str = "",
    single_file: bool = False,
) -> DataFrame:
    """Write a register as headed TSV and return ``df`` so a pipeline continues.

    ``null_token`` spells missing values (``""`` or ``"NA"``). Non-string
    columns are cast to text first, so an untyped null column still writes.
    Values that hold a tab, a quote or a line break are quoted, so read the
    register with quoting on. ``single_file`` coalesces to one part; use it only for code lists.
    """
    out = df.select(*[col(c).cast("string").alias(c) for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df


def _escaped(value: Column) -> Column:
    text = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return F.when(value.isNull(), MISSING).when(value == MISSING, "\\" + MISSING).otherwise(text)


def _restored(field: Column) -> Column:
    def between_backslashes(text: Column) -> Column:
        for char, letter in ESCAPES.items():
            text = F.replace(text, F.lit("\\" + letter), F.lit(char))
        return F.replace(text, F.lit("\\"), F.lit(""))

    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), between_backslashes), "\\")
    # Spark's reader gives null for an empty field.
    return F.when(field.isNull(), "").when(field != MISSING, text)


def write_escaped(df: DataFrame, path: str) -> None:
    """Write headed TSV that gives back every text exactly.

    Missing values are ``NA``. Nothing is quoted: a backslash stands before the
    letter of a tab or line break, before another backslash, and before the
    text ``NA``. That is the text format that databases load in bulk. A table
    of one column can't hold empty texts, as readers skip blank lines.
    """
    out = df.select(*[_escaped(col(c).cast("string")).alias(c) for c in df.columns])
    out.write.option("header", True).option("sep", "\t").option("quote", "").option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_escaped(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_escaped`` wrote, with the types of ``schema``."""
    names = ", ".join(f"`{f.name}` string" for f in schema)
    raw = spark.read.schema(names).option("header", True).option("sep", "\t").option("quote", "").option("nullValue", "\0").csv(path)
    return raw.select(*[_restored(col(f.name)).cast(f.dataType).alias(f.name) for f in schema])

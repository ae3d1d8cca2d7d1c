"""URL filter: rules for known hosts, a character language model for the rest.

Addresses that a rule accepts or rejects train two Markov models of characters.
Every other address is judged by how much likelier the accepting model makes
it, per character. The order of the models varies: each character is predicted
from the longest context of up to ``ORDER`` characters in which it was seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.llm.names import spare
from regforge.sources.tables import stored, table_path

#: (verdict, host, path). A rule holds for the host and its subdomains, below the path; the longest one wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Characters of context at most.
ORDER = 4
#: Added to each character's count in each context, out of about CHARACTERS different ones.
PRIOR, CHARACTERS = 0.5, 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def by_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, name, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(below)
        rule, verdict = F.when(fits, name + below).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _letters(text: Column) -> Column:
    """Each character with the ``ORDER`` ones before it."""
    padded = F.concat(F.lit("\n" * ORDER), text)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def letter_weights(letters: DataFrame) -> DataFrame:
    """``weight`` of each ``letter`` in its context: the log of the accepting over the rejecting model.

    ``letters`` has how often each one, with its context, was ``accepted`` and ``rejected``.
    """
    suffixes = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.substring("letter", ORDER + 2 - n, n)))
    seen = letters.where("accepted + rejected > 0").select(suffixes.alias("run"), "accepted", "rejected")
    seen = seen.groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    # There are as many rows to a context as different characters follow it.
    context = Window.partitionBy(F.expr("left(run, length(run) - 1)"), F.length("run"))

    def share(count: str) -> Column:
        return (F.col(count) + PRIOR) / (F.sum(count).over(context) + PRIOR * CHARACTERS)

    runs = seen.select("run", F.log(share("accepted") / share("rejected")).alias("weight"))
    return letters.select("letter", suffixes.alias("run")).join(runs, "run").groupBy("letter").agg(F.max_by("weight", F.length("run")).alias("weight"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block); such columns are replaced.

    Scores above the cut are allowed. The cut lies between the mean scores of
    accepted and rejected addresses, nearer to the one with less spread.
    Null addresses and those without ``://`` have an empty host and path, no
    rule, and score 0, as have all if the rules don't tell both kinds. An empty
    table gives no rows.
    """
    rule, verdict = by_rule(rules)
    parts = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    judged = parts.withColumns({"rule": rule, "verdict": verdict}).drop("score")
    key = F.xxhash64("host", "path")
    name = spare(judged, "_text")
    texts = judged.groupBy("host", "path", "verdict").agg(F.count(F.lit(1)).alias("n"))
    letters = texts.select(key.alias("_text"), "verdict", "n", F.explode(_letters(F.concat("host", "path"))).alias("letter"))

    def times(said: str) -> Column:
        return F.sum(F.when(F.col("verdict") == said, F.col("n")).otherwise(0))

    counted = letters.groupBy("letter").agg(times("allow").alias("accepted"), times("block").alias("rejected")).transform(stored)
    scores = letters.join(letter_weights(counted), "letter", "left").groupBy("_text", "verdict", "n").agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("score")).transform(stored)

    known = {r["verdict"]: r for r in scores.where("verdict is not null").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    cut = 0.0
    if len(known) == 2:
        good, bad = known["allow"], known["block"]
        cut = (good["mean"] * (bad["spread"] + 1e-9) + bad["mean"] * (good["spread"] + 1e-9)) / (good["spread"] + bad["spread"] + 2e-9)
    score = F.coalesce("score", F.lit(0.0))
    return (
        judged.withColumn(name, key)
        .join(scores.select(F.col("_text").alias(name), "score"), name, "left")
        .withColumn("verdict", F.coalesce("verdict", F.when(score >= cut, "allow").otherwise("block")))
        .withColumn("score", score)
        .drop(name)
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")

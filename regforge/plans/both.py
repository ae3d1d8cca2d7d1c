"""Jobs that compare or combine the meat audits with the food approvals.

``ApprovalNumber`` of the audits and ``AppNo`` of the approvals name the same
approvals. Where facts of both downloads are compared, they are put in one
relation and aggregated, so neither side is joined to the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.functions.text import clean_cell, col, split_on, squash_unicode_space
from regforge.operators.relate import join_null_safe
from regforge.plans.food import APP, FOOD, facilities_long_of
from regforge.plans.meat import APPROVAL, MEAT, TYPE_CODES
from regforge.sources.tables import read_table, stored, tasks_for


def audit_approval_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per approval number and type code, whether it was audited and whether it is approved."""
    meat, food = read_table(spark, base, MEAT), read_table(spark, base, FOOD)
    pieces = split_on(clean_cell(col("Activity")), " ")
    known = F.array_intersect(pieces, F.array(*[F.lit(c) for c in TYPE_CODES]))
    audited = meat.select(clean_cell(col(APPROVAL)).alias("approval_number"), F.explode(known).alias("code"), F.lit(True).alias("audited"))
    facilities = facilities_long_of(food).where(F.col("facility").isin(*TYPE_CODES))
    approved = facilities.select(F.col(APP).alias("approval_number"), F.col("facility").alias("code"), F.lit(False).alias("audited"))
    rows = audited.unionByName(approved).where(F.col("approval_number").isNotNull())
    return rows.groupBy("approval_number", "code").agg(
        F.bool_or("audited").alias("audited"), F.bool_or(~F.col("audited")).alias("approved")
    )


def company_key(name: Column) -> Column:
    """The form in which spellings of one company are equal: case, white space and ``limited`` or ``ltd`` don't count."""
    plain = F.btrim(squash_unicode_space(F.lower(name)))
    return F.regexp_replace(plain, r"(^| )limited\z", "$1ltd")


def company_register(spark: SparkSession, base: str) -> DataFrame:
    """One entry per business that trades in either download, named as most of its approvals spell it.

    Spellings are first gathered per company and approval number, so a company
    with very many approvals is spread over all tasks until only its spellings
    and their counts are left. Keys carry no meaning; the register is stored,
    which keeps them however often the result is read.
    """
    sources = ((MEAT, APPROVAL), (FOOD, APP))
    meat, food = (
        read_table(spark, base, table).select(clean_cell(col("TradingName")).alias("name"), clean_cell(col(number)).alias("number"))
        for table, number in sources
    )
    names = meat.unionByName(food).distinct().withColumn("_key", company_key(F.col("name"))).where(F.col("_key") != "")
    approvals = names.groupBy("_key", "number").agg(F.collect_set("name").alias("_names"))
    spelt = approvals.select("_key", "number", F.posexplode("_names").alias("_pos", "name"))
    spellings = spelt.groupBy("_key", "name").agg(
        F.count("number").alias("_n"), F.count_if(F.col("number").isNotNull() & (F.col("_pos") == 0)).alias("_approvals")
    )
    companies = spellings.groupBy("_key").agg(
        F.min(F.struct(-F.col("_n"), F.col("name")))["name"].alias("name"), F.sum("_approvals").alias("n_approvals")
    )
    none = F.lit(None).cast("date")
    return stored(
        companies.select(
            F.monotonically_increasing_id().alias("company"), "name", "n_approvals", none.alias("start_date"), none.alias("end_date")
        )
    )


def _only_authority(food: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The authority of each key combination whose approvals name exactly one."""
    groups = food.groupBy(*keys).agg(F.min("authority").alias(name), F.max("authority").alias("_other"))
    return groups.where(F.col(name) == F.col("_other")).drop("_other")


def establishment_local_authorities(spark: SparkSession, base: str) -> DataFrame:
    """The local authority of each audited establishment, by its approval number or else by its place.

    A number that was reused under several authorities is settled by its place.
    Both lookups have one row per key, so they never multiply the audits. Numbers
    are nearly unique, so rows are dealt out by them before they are grouped;
    places are few and are grouped where they are read.
    """
    place = ["Town", "County"]
    cells = [clean_cell(col(c)).alias(c) for c in place]
    meat, food = read_table(spark, base, MEAT), read_table(spark, base, FOOD)
    tasks = max(tasks_for(meat), tasks_for(food))
    audits = meat.select(clean_cell(col(APPROVAL)).alias(APPROVAL), *cells).where(F.col(APPROVAL).isNotNull())
    audited = audits.repartition(tasks, APPROVAL).distinct()
    food = food.select(clean_cell(col(APP)).alias(APPROVAL), *cells, clean_cell(col("GeographicLocalAuthority")).alias("authority"))
    food = food.where(F.col("authority").isNotNull())
    numbers = food.where(F.col(APPROVAL).isNotNull()).select(APPROVAL, "authority").repartition(tasks, APPROVAL)
    by_number = _only_authority(numbers, [APPROVAL], "_by_number")
    by_place = _only_authority(food.where(F.col("Town").isNotNull()).select(*place, "authority").distinct(), place, "_by_place")
    found = join_null_safe(audited.join(by_number, APPROVAL, "left"), by_place, place, "left")
    basis = F.when(F.col("_by_number").isNotNull(), "number").when(F.col("_by_place").isNotNull(), "place")
    return found.select(APPROVAL, *place, F.coalesce("_by_number", "_by_place").alias("local_authority"), basis.alias("basis"))

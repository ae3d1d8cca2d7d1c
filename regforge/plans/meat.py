"""Jobs over the approved meat establishment audit download.

Each row is one published audit record: an approval number, trader and
location, a space-separated ``Activity`` list of type codes, twenty
``Yes``/``No`` operation flags, audit dates and an outcome. Downloads are
appended, so an establishment appears many times.

The jobs build the type, operation and outcome registers, the
establishment fact register that refers to them, and audits of the
download. The names of types and operations come from the code list that is
published beside it (``audit_codes``). The largest table of the project is this
one, so every job is one scan followed by map-side-combined aggregates.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.functions.dates import parse_day_first
from regforge.functions.text import CELL_PAD, NULL_TOKENS, clean_cell, col, split_on
from regforge.operators.ids import assign_ids
from regforge.operators.profile import distinct_estimates, top_values
from regforge.operators.relate import count_by, join_null_safe, names_by_count
from regforge.operators.reshape import columns_between, melt
from regforge.sources.tables import read_table, tasks_for, write_side_table

MEAT = "meat_audits"
APPROVAL = "ApprovalNumber"
# First and last of the twenty adjacent operation flag columns.
FLAG_RANGE = ("RSL", "Egg")
# Flag value that marks an operation as approved, and one that denies it.
YES, NO = "Yes", "No"
# Columns holding day-first dates.
DATE_COLUMNS = ("AuditDate", "NextAuditDueDate")
# Column holding the publication time of each row.
RELEASED = "ReleasedAt"
# Trader looked up when none is named.
DEFAULT_TRADER = "Varnhold Quist Meat Group Ltd"

# Code list published beside the audits, and its fields of type and operation codes.
CODES = "audit_codes"
TYPE_FIELD, OPERATION_FIELD = "Activity", "Operation"
# The establishment type codes that audits and food approvals share.
TYPE_CODES = ("CP", "CS", "SH")
TYPE_FIRST_ID, OPERATION_FIRST_ID = 1, 11
# Entries of a group's list that one row of work holds when the list goes to each of them.
LIST_PART = 1000


def _meat(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MEAT)


def flag_columns(meat: DataFrame) -> list[str]:
    return columns_between(meat, *FLAG_RANGE)


def text_columns(meat: DataFrame) -> list[str]:
    types = dict(meat.dtypes)
    return [c for c in meat.columns if types[c] == "string"]


def _dates(df: DataFrame) -> DataFrame:
    return df.withColumn("start-date", F.lit(None).cast("date")).withColumn("end-date", F.lit(None).cast("date"))


# --------------------------------------------------------------------------
# Profiles and audits
# --------------------------------------------------------------------------


def trader_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row counts by trader, trader and town, approval, activity text and country.

    Every row is expanded into its five groupings and counted once; the
    grouping name tells a column left out from a column that is null.
    """
    m = _meat(spark, base)
    keys = ["TradingName", "Town", APPROVAL, "Activity", "Country"]
    c = {k: clean_cell(col(k)) for k in keys}
    null = F.lit(None).cast("string")
    sets = {
        "trader": ["TradingName"],
        "trader_town": ["TradingName", "Town"],
        "approval": [APPROVAL],
        "activity": ["Activity"],
        "country": ["Country"],
    }
    rows = m.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("grouping"), *[(c[k] if k in members else null).alias(k) for k in keys])
                    for name, members in sets.items()
                ]
            )
        )
    )
    return count_by(rows, ["grouping", *keys])


def trader_lookup(spark: SparkSession, base: str, trader: str = DEFAULT_TRADER) -> DataFrame:
    """Every audit row of one trader, as cleaned text."""
    cols = [APPROVAL, "Activity", "Town", "County", "Country", "AuditDate", "Outcome"]
    m = _meat(spark, base)
    return m.where(clean_cell(col("TradingName")) == trader).select(*[clean_cell(col(k)).alias(k) for k in cols])


def outcome_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """The spellings behind each outcome, with row counts."""
    spelling = clean_cell(col("Outcome"))
    counts = count_by(_meat(spark, base).select(spelling.alias("spelling")).where(F.col("spelling").isNotNull()), ["spelling"])
    return counts.select(F.lower("spelling").alias("outcome"), "spelling", "n")


def flag_value_domain(spark: SparkSession, base: str) -> DataFrame:
    """Counts of flag values other than Yes and No, nulls included."""
    m = _meat(spark, base)

    def odd(v):
        return F.coalesce(~v.isin(YES, NO), F.lit(True))

    cells = melt(m, [], flag_columns(m), "flag", "value", value=clean_cell, keep=odd)
    return count_by(cells, ["flag", "value"])


def any_operation(meat: DataFrame):
    """Whether any operation flag of the row is Yes (never null).

    A plain OR of comparisons with one null guard outside, which code
    generation compiles into a short method; a higher-order ``exists`` over
    an array of the flags would be interpreted row by row. A cleaned cell
    equals ``Yes`` exactly when its trimmed text does, so the comparison
    skips the null-token check.
    """
    hits = [F.btrim(col(f), F.lit(CELL_PAD)) == YES for f in flag_columns(meat)]
    return F.coalesce(reduce(operator.or_, hits), F.lit(False))


def establishments_without_operations(spark: SparkSession, base: str) -> DataFrame:
    """Approval numbers none of whose rows flags any operation Yes."""
    m = _meat(spark, base)
    per = m.groupBy(clean_cell(col(APPROVAL)).alias(APPROVAL)).agg(
        F.count(F.lit(1)).alias("n"), F.max(any_operation(m)).alias("_yes")
    )
    return per.where(~F.col("_yes")).select(APPROVAL, "n")


def approval_number_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Approval numbers held by more than one trading name."""
    m = _meat(spark, base).select(
        clean_cell(col(APPROVAL)).alias(APPROVAL), clean_cell(col("TradingName")).alias("TradingName")
    )
    pairs = m.where(F.col(APPROVAL).isNotNull() & F.col("TradingName").isNotNull()).distinct()
    per = pairs.groupBy(APPROVAL).agg(
        F.count(F.lit(1)).alias("n_traders"), F.array_sort(F.collect_list("TradingName")).alias("traders")
    )
    return per.where(F.col("n_traders") >= 2)


def column_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-null values of every column, in one pass."""
    m = _meat(spark, base)
    types = dict(m.dtypes)
    cells = m.select(*[(clean_cell(col(c)) if types[c] == "string" else col(c)).alias(c) for c in m.columns])
    return distinct_estimates(cells, m.columns)


def column_top_values(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent values of each text column."""
    m = _meat(spark, base)
    names = text_columns(m)
    cells = m.select(*[clean_cell(col(c)).alias(c) for c in names])
    return top_values(cells, names, 5)


def operations_per_approval(spark: SparkSession, base: str) -> DataFrame:
    """Operations not marked No per row, with the whole list of its approval and activity.

    The flags are counted per group, and the list repeats each name as often as
    it was counted, in column order. A group's rows are the entries of its list.
    Most groups have few rows, so rows are brought together before they are
    counted, with their flags as the bits of one number. Long lists are dealt out
    in parts before they are written to every row.
    """
    m = _meat(spark, base)
    keys = [clean_cell(col(k)).alias(k) for k in (APPROVAL, "Activity")]
    flags = flag_columns(m)
    bits = reduce(operator.add, [F.when(~F.btrim(col(f), F.lit(CELL_PAD)).isin(NO, *NULL_TOKENS), 1 << i).otherwise(0) for i, f in enumerate(flags)])
    rows = m.select(*keys, bits.alias("_kept")).repartition(tasks_for(m), APPROVAL, "Activity")
    kept = {f: F.col("_kept").bitwiseAND(1 << i) != 0 for i, f in enumerate(flags)}
    groups = rows.groupBy(APPROVAL, "Activity").agg(names_by_count(kept).alias("operations"), F.bit_or("_kept").alias("_any"))
    starts = F.explode(F.sequence(F.lit(1), F.size("operations"), F.lit(LIST_PART)))
    parts = groups.where(F.col("_any") != 0).drop("_any").withColumn("_from", starts).hint("rebalance")
    return parts.select(APPROVAL, "Activity", F.explode(F.slice("operations", F.col("_from"), LIST_PART)).alias("operation"), "operations")


def audit_due_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each audit's due date for the next one, beside the date of the next audit.

    The next audit can be any later one of the approval number, also one without
    a usable due date. Rows are first reduced to the audit days of each number,
    so the window sorts days, however often a number was published.
    """
    rows = _meat(spark, base).select(
        clean_cell(col(APPROVAL)).alias(APPROVAL),
        parse_day_first(clean_cell(col("AuditDate"))).alias("audit_date"),
        parse_day_first(clean_cell(col("NextAuditDueDate"))).alias("due_date"),
    )
    days = rows.where(F.col(APPROVAL).isNotNull() & F.col("audit_date").isNotNull()).groupBy(APPROVAL, "audit_date")
    following = F.lead("audit_date").over(Window.partitionBy(APPROVAL).orderBy("audit_date"))
    audits = days.agg(F.collect_set("due_date").alias("_due")).withColumn("next_audit_date", following)
    return audits.select(APPROVAL, "audit_date", F.explode("_due").alias("due_date"), "next_audit_date").withColumn(
        "days_late", F.date_diff("next_audit_date", "due_date")
    )


def audit_date_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows whose audit date or next due date is present but unreadable.

    The quarantined rows are written as their own table (a new folder under
    ``out``, by default the session's checkpoint folder) and returned from it.
    """
    m = _meat(spark, base)

    def unreadable(v):
        return v.isNotNull() & parse_day_first(v).isNull()

    bad = melt(
        m, [clean_cell(col(APPROVAL)).alias(APPROVAL)], list(DATE_COLUMNS), "column_name", "value",
        value=clean_cell, keep=unreadable,
    )
    return spark.read.parquet(write_side_table(bad, out, "audit_date_quarantine"))


def unknown_activity_codes(spark: SparkSession, base: str) -> DataFrame:
    """Activity codes that name no establishment type, with occurrence counts."""
    act = clean_cell(col("Activity"))
    m = _meat(spark, base).select(act.alias("_a")).where(F.col("_a").isNotNull())
    codes = m.select(F.explode(split_on(F.col("_a"), " ")).alias("code"))
    return count_by(codes.where(~F.col("code").isin(*TYPE_CODES)), ["code"])


# --------------------------------------------------------------------------
# Registers
# --------------------------------------------------------------------------


def codes_of(codes: DataFrame, field: str) -> DataFrame:
    """``(code, name)`` of one field of the published code list."""
    return codes.where(col("Field") == field).select(col("Code").alias("code"), F.btrim(col("Name"), F.lit(CELL_PAD)).alias("name"))


def type_register_of(meat: DataFrame, codes: DataFrame) -> DataFrame:
    """Published type codes that some audit has, with ids from 1 in code order.

    The window numbers rows of the code list, which is a small published table.
    """
    pieces = meat.select(clean_cell(col("Activity")).alias("_a")).distinct().select(F.explode(split_on(F.col("_a"), " ")).alias("code"))
    seen = codes_of(codes, TYPE_FIELD).join(pieces.distinct(), "code", "left_semi")
    number = F.row_number().over(Window.orderBy("code")) + (TYPE_FIRST_ID - 1)
    return seen.select("code", number.cast("long").alias("meat_establishment_type"), "name")


def operation_register_of(meat: DataFrame, codes: DataFrame) -> DataFrame:
    """The flag columns with ids from 11 in table order and their published names, null where the list lacks one."""
    rows = [(flag, OPERATION_FIRST_ID + i) for i, flag in enumerate(flag_columns(meat))]
    flags = meat.sparkSession.createDataFrame(rows, "code string, meat_establishment_operation long")
    return flags.join(codes_of(codes, OPERATION_FIELD), "code", "left")


def _as_register(codes: DataFrame) -> DataFrame:
    none = F.lit(None).cast("date")
    return codes.drop("code").withColumns({"start_date": none, "end_date": none})


def type_register(spark: SparkSession, base: str) -> DataFrame:
    """The register of establishment types that the audits hold."""
    return _as_register(type_register_of(_meat(spark, base), read_table(spark, base, CODES)))


def operation_register(spark: SparkSession, base: str) -> DataFrame:
    """The register of operations, one for each flag column of the audits, whatever their rows hold."""
    return _as_register(operation_register_of(_meat(spark, base), read_table(spark, base, CODES)))


def outcome_register_of(meat: DataFrame) -> DataFrame:
    """Lower-cased distinct outcomes, ids from 1 in sorted order, a null outcome last."""
    names = meat.select(F.lower(clean_cell(col("Outcome"))).alias("name")).distinct()
    ids = assign_ids(names, [F.asc_nulls_last("name")], 1, "meat-establishment-outcome")
    return _dates(ids.select("meat-establishment-outcome", "name"))


def outcome_register(spark: SparkSession, base: str) -> DataFrame:
    """The outcome register built from the audit download."""
    return outcome_register_of(_meat(spark, base))


ESTABLISHMENT_COLUMNS = (
    "approved-meat-establishment", "company", "meat-establishment-type",
    "meat-establishment-operation", "meat-establishment-outcome", "local-authority",
    "meat-establishment-audit-date", "meat-establishment-audit-frequency",
    "meat-establishment-next-audit-due-date", "start-date", "end-date",
)


def flagged(meat: DataFrame) -> Column:
    """The operations flagged Yes as the bits of one number, in column order."""
    hits = [F.btrim(col(f), F.lit(CELL_PAD)) == YES for f in flag_columns(meat)]
    return reduce(operator.add, [F.when(hit, 1 << i).otherwise(0) for i, hit in enumerate(hits)])


def audits_of(meat: DataFrame, *extra: str) -> DataFrame:
    """The audits' cells that register entries are made of, with the operations as bits and any ``extra`` columns."""
    return meat.select(
        clean_cell(col(APPROVAL)).alias("approved-meat-establishment"),
        clean_cell(col("TradingName")).alias("company"),
        clean_cell(col("County")).alias("local-authority"),
        clean_cell(col("Activity")).alias("_activity"),
        parse_day_first(clean_cell(col("AuditDate"))).alias("meat-establishment-audit-date"),
        clean_cell(col("AuditFrequency")).alias("meat-establishment-audit-frequency"),
        F.lower(clean_cell(col("Outcome"))).alias("_outcome"),
        parse_day_first(clean_cell(col("NextAuditDueDate"))).alias("meat-establishment-next-audit-due-date"),
        flagged(meat).alias("_flags"),
        *[col(c) for c in extra],
    )


def entries_of(audits: DataFrame, flags: list[str], types: DataFrame, operations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct register entries of ``audits_of`` rows, whose bits stand for ``flags``, with register keys.

    Rows that differ in their operations only are one group, whose operations
    are gathered as bits. They become rows after that, so what is shuffled is an
    audit and not each of its operations. Types and operations come from the
    published code list and the table's columns, some dozen rows, so they are
    broadcast. The outcome register comes from the data; adaptive execution
    broadcasts it when its measured size allows. Audits that are already dealt
    out by establishment stay where they are.
    """
    types = types.select(F.col("code").alias("_code"), F.col("meat_establishment_type").alias("meat-establishment-type"))
    coded = audits.withColumn("_code", F.explode_outer(split_on(F.col("_activity"), " "))).join(F.broadcast(types), "_code", "left")
    keys = [c for c in coded.columns if c not in ("_code", "_activity", "_flags")]
    entries = coded.groupBy(*[col(k) for k in keys]).agg(F.bit_or("_flags").alias("_flags"))
    entries = join_null_safe(
        entries, outcomes.select(F.col("name").alias("_outcome"), "meat-establishment-outcome"), ["_outcome"], "left"
    )
    names = [F.when(F.col("_flags").bitwiseAND(1 << i) != 0, f) for i, f in enumerate(flags)]
    each = entries.withColumn("_operation", F.explode(F.array(*names))).where(F.col("_operation").isNotNull())
    operations = operations.select(
        F.col("code").alias("_operation"), F.col("meat_establishment_operation").alias("meat-establishment-operation")
    )
    return each.join(F.broadcast(operations), "_operation", "left").drop("_operation", "_outcome", "_flags")


def register_entries_of(
    meat: DataFrame, types: DataFrame, operations: DataFrame, outcomes: DataFrame, *extra: str
) -> DataFrame:
    """Distinct register entries of the audits, with register keys and any ``extra`` columns."""
    entries = entries_of(audits_of(meat, *extra), flag_columns(meat), types, operations, outcomes)
    return _dates(entries).select(*ESTABLISHMENT_COLUMNS, *extra)


def establishment_register_of(
    meat: DataFrame,
    types: DataFrame,
    operations: DataFrame,
    outcomes: DataFrame,
    blank: tuple[str, ...] = ("local-authority",),
) -> DataFrame:
    """The establishment fact register: one row per establishment, type and operation.

    Rows are deduplicated before ``blank`` columns are emptied, so rows that
    differ only in a blanked column stay apart. An establishment with no
    operation flagged Yes has no row.
    """
    out = register_entries_of(meat, types, operations, outcomes)
    for c in blank:
        out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def establishment_register(spark: SparkSession, base: str) -> DataFrame:
    """The establishment register built from the audit download."""
    meat, codes = _meat(spark, base), read_table(spark, base, CODES)
    return establishment_register_of(
        meat, type_register_of(meat, codes), operation_register_of(meat, codes), outcome_register_of(meat)
    )


def county_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct local authorities (counties) of establishments in the register."""
    m = _meat(spark, base)
    rows = m.where(any_operation(m)).select(clean_cell(col("County")).alias("local-authority"))
    return rows.distinct()

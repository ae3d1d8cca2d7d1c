"""Jobs over the approved food establishments download.

The download is wide: one row per approval, fourteen section columns whose
cells list coded facilities, a comma-space activity summary, a species
list, and flag columns. These jobs melt it into long relations
(``facilities_long``, ``activities_long``, ``species_long``), audit those
relations, and build the species and category registers.

Every melt and split is narrow. Audits group or join on ``AppNo``; the
joins are null-safe (a missing approval number is one value), and
adaptive execution picks broadcast or sort-merge from measured sizes and
splits skewed keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.functions.sections import (
    facility_of,
    is_section_header,
    part_of,
    section_of,
)
from regforge.functions.text import (
    UNICODE_SPACE,
    before_marker,
    clean_cell,
    col,
    composite_key,
    split_on,
    squash_unicode_space,
    trim_unicode,
)
from regforge.operators.ids import assign_ids
from regforge.operators.profile import column_domains as profile_domains
from regforge.operators.profile import empty_columns as profile_empty
from regforge.operators.profile import value_counts
from regforge.operators.relate import collect_ordered, count_by, join_null_safe, names_by_count
from regforge.operators.reshape import columns_between, melt, nest_rows
from regforge.sources.delimited import read_delimited, read_escaped, write_escaped, write_register
from regforge.sources.tables import POSITION, read_table, scratch_root, stored, tasks_for, write_side_table

FOOD = "food_approvals"
APP = "AppNo"
# Separator of listed items in section, activity and species cells.
LIST_SEP = ", "
# Columns describing who and where an approval is; not profiled.
IDENTITY_COLUMNS = (
    "AppNo", "TradingName", "Address1", "Address2", "Address3", "Town", "County",
    "Postcode", "GeographicLocalAuthority", "X", "Y",
)
# First and last of the adjacent species flag columns.
SPECIES_FLAGS = ("Bovine", "WildGameBirds")
# Facility code of a slaughterhouse, the only facility that takes species.
SLAUGHTERHOUSE = "SH"
# Activity name of a slaughterhouse in the activity summary.
SLAUGHTERHOUSE_ACTIVITY = "Slaughterhouse"
# Prefix of the Part A section columns, and Part A's roll-up column.
PART_A_PREFIX = "PartASection"
PART_A_ROLLUP = "PartAAllSections"
# Approvals that the download lists but that belong in no published list.
UNPUBLISHED = ("DH 003", "MD 018")
# Columns of an address, in writing order.
ADDRESS_COLUMNS = ("Address1", "Address2", "Address3", "Town", "County")
# First id of the species register.
SPECIES_FIRST_ID = 11


def _empty() -> Column:
    return F.array().cast("array<string>")


# --------------------------------------------------------------------------
# Long relations
# --------------------------------------------------------------------------


def section_headers_of(columns: list[str]) -> list[str]:
    return [c for c in columns if is_section_header(c)]


def facility_items(food: DataFrame) -> DataFrame:
    """Every listed item of every section cell, with where it came from.

    Columns: AppNo, part, section, facility, and for ordering ``_header``,
    ``_cell``, ``_pos`` (piece position) and the item text ``_piece``. The source
    row position is kept if the table was read with it.
    """
    headers = section_headers_of(food.columns)
    position = [POSITION] if POSITION in food.columns else []
    cells = melt(
        food,
        [clean_cell(col(APP)).alias(APP), *[F.col(c) for c in position]],
        headers,
        "_header",
        "_cell",
        value=clean_cell,
        extra={"part": lambda h: part_of(F.lit(h)), "section": lambda h: section_of(F.lit(h))},
        keep=lambda v: v.isNotNull(),
    )
    items = cells.select(
        APP, *position, "_header", "part", "section", "_cell",
        F.posexplode(split_on(F.col("_cell"), LIST_SEP)).alias("_pos", "_piece"),
    )
    return items.withColumn("facility", facility_of(F.col("_piece")))


def facilities_long_of(food: DataFrame) -> DataFrame:
    """``(AppNo, part, section, facility)``: one row per listed section item."""
    return facility_items(food).select(APP, "part", "section", "facility")


def _split_list(food: DataFrame, column: str, positions: bool) -> DataFrame:
    cols = [clean_cell(col(APP)).alias(APP), clean_cell(col(column)).alias("_cell")]
    if positions:
        cols.append(F.col(POSITION))
    cells = food.select(*cols).where(F.col("_cell").isNotNull())
    keep = [APP] + ([POSITION] if positions else [])
    items = cells.select(*keep, F.posexplode(split_on(F.col("_cell"), LIST_SEP)).alias("_pos", "_piece"))
    out = items.withColumn(column, trim_unicode(F.col("_piece")))
    return out.select(*keep, "_pos", column) if positions else out.select(APP, column)


def activities_long_of(food: DataFrame) -> DataFrame:
    """``(AppNo, AllActivities)``: one row per listed activity, qualifier kept."""
    return _split_list(food, "AllActivities", positions=False)


def species_long_of(food: DataFrame, positions: bool = False) -> DataFrame:
    """``(AppNo, Species)``: one row per listed species.

    With ``positions`` (the table read with ``position=True``) the source
    row position ``_ord`` and piece position ``_pos`` are kept.
    """
    return _split_list(food, "Species", positions=positions)


def species_from_flags_of(food: DataFrame) -> DataFrame:
    """``(AppNo, species)``: one row per non-null species flag cell."""
    flags = columns_between(food, *SPECIES_FLAGS)
    cells = melt(food, [clean_cell(col(APP)).alias(APP)], flags, "species", "_v", value=clean_cell, keep=lambda v: v.isNotNull())
    return cells.select(APP, "species")


def _food(spark: SparkSession, base: str, position: bool = False) -> DataFrame:
    return read_table(spark, base, FOOD, position=position)


def facilities_long(spark: SparkSession, base: str) -> DataFrame:
    """Melt the section columns: one row per approval, section and listed item."""
    return facilities_long_of(_food(spark, base))


def activities_long(spark: SparkSession, base: str) -> DataFrame:
    """Split the activity summary: one row per listed activity."""
    return activities_long_of(_food(spark, base))


def species_long(spark: SparkSession, base: str) -> DataFrame:
    """Split the species list: one row per listed species."""
    return species_long_of(_food(spark, base))


def species_from_flags(spark: SparkSession, base: str) -> DataFrame:
    """Species read from the per-species flag columns."""
    return species_from_flags_of(_food(spark, base))


def section_headers(spark: SparkSession, base: str) -> DataFrame:
    """Decode each section column header into its part letter and section id.

    Reads only the schema of the download; the decoding is the same column
    expression the melt uses.
    """
    food = _food(spark, base)
    headers = spark.createDataFrame([(h,) for h in section_headers_of(food.columns)], "header string")
    return headers.select("header", part_of(F.col("header")).alias("part"), section_of(F.col("header")).alias("section"))


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def column_domains(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned values of each descriptive column, null included."""
    food = _food(spark, base)
    profiled = [c for c in food.columns if c not in IDENTITY_COLUMNS]
    cells = food.select(*[clean_cell(col(c)).alias(c) for c in profiled])
    return profile_domains(cells, profiled)


def empty_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the download whose cleaned cells are all null."""
    food = _food(spark, base)
    cells = food.select(*[clean_cell(col(c)).alias(c) for c in food.columns])
    return profile_empty(cells, food.columns)


def column_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Value counts of part, section and facility, each with a null bucket."""
    fl = facilities_long_of(_food(spark, base))
    return value_counts(fl, ["part", "section", "facility"], null_bucket=True)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Approval numbers on more than one row of the download."""
    food = _food(spark, base).select(clean_cell(col(APP)).alias(APP))
    return count_by(food, [APP]).where(F.col("n") > 1)


def relation_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the long relations by facility, section, activity and species."""
    food = _food(spark, base)
    null = F.lit(None).cast("string")
    fl = facilities_long_of(food).select(
        F.inline(
            F.array(
                F.struct(F.lit("facility").alias("relation"), F.col("facility").alias("value1"), null.alias("value2")),
                F.struct(F.lit("section").alias("relation"), F.col("part").alias("value1"), F.col("section").alias("value2")),
            )
        )
    )
    acts = activities_long_of(food).select(F.lit("activity").alias("relation"), F.col("AllActivities").alias("value1"), null.alias("value2"))
    spec = species_long_of(food).select(F.lit("species").alias("relation"), F.col("Species").alias("value1"), null.alias("value2"))
    return count_by(fl.unionByName(acts).unionByName(spec), ["relation", "value1", "value2"])


# --------------------------------------------------------------------------
# Activity summary audits
# --------------------------------------------------------------------------


def activity_multi_category(spark: SparkSession, base: str) -> DataFrame:
    """How many categories each approval holds a slaughterhouse activity in."""
    acts = activities_long_of(_food(spark, base))
    stripped = before_marker(F.col("AllActivities"), " (")
    slaughter = acts.where(stripped == SLAUGHTERHOUSE_ACTIVITY).select(APP, "AllActivities").distinct()
    return count_by(
        slaughter.select(APP, before_marker(F.col("AllActivities"), " (").alias("AllActivities")),
        [APP, "AllActivities"],
    )


def summary_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per facility code, does the activity summary agree with the section columns?

    Facility names come from section items written ``CODE (Name)``; the
    summary lists ``Name (Section)``. Both sides are counted as distinct
    (approval, item) pairs and full-joined on the code.
    """
    food = _food(spark, base)
    items = facility_items(food)
    f, p = F.col("facility"), F.col("_piece")
    head = F.concat(f, F.lit(" ("))
    lookup = (
        items.where(f.isNotNull() & F.startswith(p, head) & F.endswith(p, F.lit(")")))
        .select(
            f.alias("code"),
            F.substr(p, F.length(f) + 3, F.length(p) - F.length(f) - 3).alias("name"),
        )
        .distinct()
    )
    detail = count_by(
        items.where(f.isNotNull()).select(APP, "section", "facility").distinct(), ["facility"], "n_detail"
    )
    acts = activities_long_of(food).select(
        APP, "AllActivities", before_marker(F.col("AllActivities"), " (").alias("name")
    )
    # An activity has one name, so counts by name add up, and few rows meet the lookup.
    named = count_by(acts.distinct(), ["name"]).join(lookup, "name")
    summary = named.groupBy(F.col("code").alias("facility")).agg(F.sum("n").alias("n_summary"))
    both = summary.join(detail, "facility", "full")
    return both.select(
        "facility",
        F.coalesce("n_summary", F.lit(0)).cast("long").alias("n_summary"),
        F.coalesce("n_detail", F.lit(0)).cast("long").alias("n_detail"),
    ).withColumn("agrees", F.col("n_summary") == F.col("n_detail"))


# --------------------------------------------------------------------------
# Species and facility audits
# --------------------------------------------------------------------------


def single_species_approvals_of(food: DataFrame) -> DataFrame:
    counts = species_long_of(food).groupBy(APP).agg(
        F.count(F.lit(1)).alias("_n"), F.min("Species").alias("Species")
    )
    return counts.where(F.col("_n") == 1).select(APP, "Species")


def single_species_approvals(spark: SparkSession, base: str) -> DataFrame:
    """Approvals with exactly one species row, and that species."""
    return single_species_approvals_of(_food(spark, base))


def _slaughterhouse_pairs(food: DataFrame) -> DataFrame:
    sh = facilities_long_of(food).where(F.col("facility") == SLAUGHTERHOUSE)
    return join_null_safe(sh, single_species_approvals_of(food), [APP], "inner")


def species_section_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Sections in which single-species slaughterhouses slaughter each species."""
    return count_by(_slaughterhouse_pairs(_food(spark, base)), ["Species", "section"])


def species_section_rows(spark: SparkSession, base: str) -> DataFrame:
    """Evidence rows of species that single-species slaughterhouses put in several sections."""
    pairs = _slaughterhouse_pairs(_food(spark, base))
    spread = (
        pairs.groupBy("Species").agg(F.count_distinct("section").alias("_k")).where(F.col("_k") >= 2).select("Species")
    )
    return join_null_safe(pairs, spread, ["Species"], "left_semi").select(APP, "part", "section", "facility", "Species")


def orphan_approvals(spark: SparkSession, base: str) -> DataFrame:
    """Approval numbers with facilities but no species, and the reverse."""
    food = _food(spark, base)
    fac = facilities_long_of(food).select(APP).distinct()
    spe = species_long_of(food).select(APP).distinct()
    no_species = join_null_safe(fac, spe, [APP], "left_anti").select(F.lit("no_species").alias("side"), APP)
    no_facility = join_null_safe(spe, fac, [APP], "left_anti").select(F.lit("no_facility").alias("side"), APP)
    return no_species.unionByName(no_facility)


def species_source_differences(spark: SparkSession, base: str) -> DataFrame:
    """Species that an approval lists but doesn't flag, or flags but doesn't list.

    Names are compared in lower case and without white space. One aggregate over
    the rows of both sources tells where each species occurs.
    """
    food = _food(spark, base)
    listed = species_long_of(food).select(APP, F.col("Species").alias("species"), F.lit("list_only").alias("side"))
    flagged = species_from_flags_of(food).select(APP, "species", F.lit("flag_only").alias("side"))
    name = F.regexp_replace(F.lower("species"), UNICODE_SPACE, "")
    rows = listed.unionByName(flagged).withColumn("species", name).where(F.col("species") != "")
    found = rows.groupBy(APP, "species").agg(F.min("side").alias("side"), F.max("side").alias("_other"))
    return found.where(F.col("side") == F.col("_other")).drop("_other")


def facility_species_counts_of(food: DataFrame) -> DataFrame:
    """Per (facility, section): facility rows without species, and facility-species pairs.

    The pairs are counted without forming them: species rows are counted
    per approval first and the facility rows sum those counts.
    """
    per_app = species_long_of(food).groupBy(APP).agg(F.count(F.lit(1)).alias("_s"))
    joined = join_null_safe(facilities_long_of(food), per_app, [APP], "left")
    return joined.groupBy("facility", "section").agg(
        F.sum(F.when(F.col("_s").isNull(), 1).otherwise(0)).cast("long").alias("n_without"),
        F.sum(F.coalesce(F.col("_s"), F.lit(0))).cast("long").alias("n_with"),
    )


def facility_species_counts(spark: SparkSession, base: str) -> DataFrame:
    """Facility rows without species and facility-species pairs, per facility and section."""
    return facility_species_counts_of(_food(spark, base))


def facility_exclusivity(spark: SparkSession, base: str) -> DataFrame:
    """Facility and section pairs never seen with species, and those always seen with them."""
    counts = facility_species_counts_of(_food(spark, base))
    never = counts.where(F.col("n_with") == 0).select(F.lit("never").alias("side"), "facility", "section", F.col("n_without").alias("n"))
    always = counts.where(F.col("n_without") == 0).select(F.lit("always").alias("side"), "facility", "section", F.col("n_with").alias("n"))
    return never.unionByName(always)


def slaughterhouse_without_species(spark: SparkSession, base: str) -> DataFrame:
    """Slaughterhouse rows whose approval lists no species at all."""
    food = _food(spark, base)
    sh = facilities_long_of(food).where(F.col("facility") == SLAUGHTERHOUSE)
    spe = species_long_of(food).select(APP).distinct()
    return join_null_safe(sh, spe, [APP], "left_anti").withColumn("Species", F.lit(None).cast("string"))


def species_without_slaughterhouse(spark: SparkSession, base: str) -> DataFrame:
    """Facilities of approvals with species flags, no slaughterhouse and one kind of facility.

    One aggregate per approval decides "one distinct facility, null
    counting as one" from min, max and null counts, which merge map-side.
    """
    food = _food(spark, base)
    f = F.col("facility")
    per_app = facilities_long_of(food).groupBy(APP).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(f).alias("_filled"),
        F.count_if(f.isNull()).alias("_nulls"),
        F.min(f).alias("_lo"),
        F.max(f).alias("_hi"),
        F.count_if(f == SLAUGHTERHOUSE).alias("_sh"),
    )
    one_kind = (F.col("_filled") == 0) | ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")))
    chosen = per_app.where(one_kind & (F.col("_sh") == 0))
    flagged = species_from_flags_of(food).select(APP).distinct()
    chosen = join_null_safe(chosen, flagged, [APP], "left_semi")
    return chosen.groupBy(F.col("_lo").alias("facility")).agg(F.sum("_rows").cast("long").alias("n"))


def slaughterhouse_sections(spark: SparkSession, base: str) -> DataFrame:
    """Sections in which the slaughterhouse code occurs, with row counts."""
    fl = facilities_long_of(_food(spark, base)).where(F.col("facility") == SLAUGHTERHOUSE)
    return count_by(fl, ["section"])


def rollup_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose Part A roll-up does not list exactly the Part A section items.

    Compares the two item lists as multisets (sorted arrays) within each
    row; no shuffle.
    """
    food = _food(spark, base)
    sections = [c for c in food.columns if c.startswith(PART_A_PREFIX)]
    items = F.flatten(F.array(*[F.coalesce(split_on(clean_cell(col(c)), LIST_SEP), _empty()) for c in sections]))
    rollup = F.coalesce(split_on(clean_cell(col(PART_A_ROLLUP)), LIST_SEP), _empty())
    rows = food.select(clean_cell(col(APP)).alias(APP), items.alias("_s"), rollup.alias("_r"))
    return rows.where(F.array_sort("_s") != F.array_sort("_r")).select(
        APP, F.size("_r").cast("long").alias("n_rollup"), F.size("_s").cast("long").alias("n_sections")
    )


def species_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Species spellings that differ only in case or spacing."""
    sl = species_long_of(_food(spark, base))
    canon = F.lower(squash_unicode_space(F.col("Species")))
    counts = sl.groupBy(canon.alias("canonical"), F.col("Species").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return counts.withColumn("_k", spellings).where(F.col("_k") >= 2).select("canonical", "spelling", "n")


def species_pair_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """How many approvals list each pair of different species together.

    Approvals are first reduced to their distinct species sets, and sets
    that recur are counted once with a weight, so pairs are formed per
    distinct set rather than per approval.
    """
    sl = species_long_of(_food(spark, base)).select(APP, "Species").distinct()
    sets = sl.groupBy(APP).agg(F.array_sort(F.collect_list("Species")).alias("s"))
    weighted = sets.where(F.size("s") >= 2).groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    idx = F.sequence(F.lit(1), F.size("s"))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i),
                lambda j: F.struct(F.element_at("s", i).alias("species_a"), F.element_at("s", j).alias("species_b")),
            ),
        )
    )
    exploded = weighted.select("w", F.inline(pairs))
    return exploded.groupBy("species_a", "species_b").agg(F.sum("w").cast("long").alias("n"))


# --------------------------------------------------------------------------
# Nested and listed forms
# --------------------------------------------------------------------------


def facility_lists_of(food: DataFrame) -> DataFrame:
    """Each approval's facilities in one list.

    They follow header name, cell text, source row and piece position, so the
    pieces of one cell stay together. ``food`` is read with its row positions.
    """
    order = [F.col(c) for c in ("_header", "_cell", POSITION, "_pos")]
    return collect_ordered(facility_items(food), [APP], F.col("facility"), order, "facility")


def approval_lists(spark: SparkSession, base: str) -> DataFrame:
    """Approvals having both species and facilities, with both lists.

    Species follow the download (row, then position in the cell).
    """
    food = _food(spark, base, position=True)
    species = collect_ordered(
        species_long_of(food, positions=True), [APP], F.col("Species"), [F.col(POSITION), F.col("_pos")], "species"
    )
    return join_null_safe(species, facility_lists_of(food), [APP], "inner").select(APP, "species", "facility")


def flag_species_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each approval's flagged species and facilities, and whether it has only one of the two.

    Species stand in column order, as often as rows flag them; they are counted,
    not collected.
    """
    food = _food(spark, base, position=True)
    flagged = {name: clean_cell(col(name)).isNotNull() for name in columns_between(food, *SPECIES_FLAGS)}
    species = food.groupBy(clean_cell(col(APP)).alias(APP)).agg(names_by_count(flagged).alias("species"))
    both = join_null_safe(species.where(F.size("species") > 0), facility_lists_of(food), [APP], "full")
    side = F.when(F.col("facility").isNull(), "only_species").when(F.col("species").isNull(), "only_facility").otherwise("both")
    return both.select(APP, side.alias("side"), "species", "facility")


def approval_nested(spark: SparkSession, base: str) -> DataFrame:
    """Each approval's facility rows packed into one nested sub-table, with its size."""
    fl = facilities_long_of(_food(spark, base))
    return nest_rows(fl, [APP], "facilities", size_col="n_rows")


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------


def food_row_problems(food: DataFrame) -> DataFrame:
    """Source rows that the register jobs cannot use cleanly, with their reasons.

    Decided within each row from its own cells; no join.
    """
    headers = section_headers_of(food.columns)
    pieces = F.flatten(F.array(*[F.coalesce(split_on(clean_cell(col(h)), LIST_SEP), _empty()) for h in headers]))
    facs = F.transform(pieces, facility_of)
    app = clean_cell(col(APP))
    species = clean_cell(col("Species"))
    reasons = F.array(
        F.when(app.isNull(), F.lit("missing_appno")),
        F.when(F.exists(facs, lambda x: x.isNull()), F.lit("unparsed_facility")),
        F.when(F.exists(facs, lambda x: F.coalesce(x == SLAUGHTERHOUSE, F.lit(False))) & species.isNull(), F.lit("slaughterhouse_without_species")),
        F.when(species.isNotNull() & (F.size(pieces) == 0), F.lit("species_without_facility")),
    )
    tagged = food.select(*[col(c) for c in food.columns], F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
    return tagged.where(F.size("reasons") > 0)


def food_source_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate the download; quarantine unusable rows and count them by reason.

    The quarantined source rows, with their reasons, are written as their
    own table (a new folder under ``out``, by default the session's
    checkpoint folder). The counts are read back from that table.
    """
    path = write_side_table(food_row_problems(_food(spark, base)), out, "food_source_quarantine")
    kept = spark.read.parquet(path)
    reasons = kept.select(clean_cell(col(APP)).alias(APP), F.explode("reasons").alias("reason"))
    return count_by(reasons, [APP, "reason"])


# --------------------------------------------------------------------------
# Registers
# --------------------------------------------------------------------------


def _dates(df: DataFrame) -> DataFrame:
    return df.withColumn("start-date", F.lit(None).cast("date")).withColumn("end-date", F.lit(None).cast("date"))


def _first_seen(species_items: DataFrame) -> DataFrame:
    """Each species ``name`` with the place where it is listed first.

    The first row for each file and place in the list is a number, which is kept
    per group; the smallest struct would need all items sorted.
    """
    file, row = F.col(POSITION)["file"], F.col(POSITION)["row"]
    rows = species_items.groupBy(F.col("Species").alias("name"), file.alias("_file"), "_pos").agg(F.min(row).alias("_row"))
    return rows.groupBy("name").agg(F.min(F.struct("_file", "_row", "_pos")).alias("_first"))


def species_register_of(species_items: DataFrame, first_id: int = SPECIES_FIRST_ID) -> DataFrame:
    """Distinct species numbered in first-seen order from ``first_id``.

    ``species_items`` is ``species_long_of(food, positions=True)``.
    """
    first = _first_seen(species_items)
    ids = assign_ids(first, [F.col("_first")], first_id, "food-species")
    return _dates(ids.select("food-species", "name"))


def species_register(spark: SparkSession, base: str) -> DataFrame:
    """The species register: distinct species, ids from 11 in first-seen order."""
    return species_register_of(species_long_of(_food(spark, base, position=True), positions=True))


def _approved(facilities: DataFrame, species: DataFrame, keep: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Distinct ``keep``, section, facility and Species combinations that are approved.

    Species matter only for slaughterhouses; a slaughterhouse without
    species and a row without a facility are left out. Both sides are
    deduplicated before the join, and only slaughterhouse rows meet the species.
    Rows are dealt out by approval number to so many ``tasks`` first, and then
    grouped and joined where they are.
    """
    f = F.col("facility")
    # A cleaned number is never empty, so that text can stand for a missing one.
    facilities, species = (rows.withColumn(APP, F.coalesce(APP, F.lit(""))) for rows in (facilities, species))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, APP) if tasks else rows.repartition(APP)

    plain = facilities.where(f.isNotNull() & (f != SLAUGHTERHOUSE)).select(*keep, "section", "facility")
    plain = (dealt(plain) if APP in keep else plain).distinct().withColumn("Species", F.lit(None).cast("string"))
    sh = dealt(facilities.where(f == SLAUGHTERHOUSE).select(APP, "section")).distinct()
    sp = dealt(species.select(APP, "Species")).distinct()
    slaughter = sh.join(sp, APP).select(*keep, "section", F.lit(SLAUGHTERHOUSE).alias("facility"), "Species").distinct()
    approved = plain.unionByName(slaughter)
    return approved.withColumn(APP, F.nullif(APP, F.lit(""))) if APP in keep else approved


def _with_category(approved: DataFrame, register: DataFrame) -> DataFrame:
    """Swap species for their register keys and add the composite key ``food-category``."""
    ids = register.select(F.col("name").alias("Species"), "food-species")
    keyed = join_null_safe(approved, ids, ["Species"], "left")
    return keyed.withColumn("food-category", composite_key(F.col("section"), F.col("facility"), F.col("food-species")))


def category_register_of(facilities: DataFrame, species: DataFrame, register: DataFrame, tasks: int | None = None) -> DataFrame:
    """Approved (section, facility, species) combinations with a composite key, sorted by it."""
    return _with_category(_approved(facilities, species, tasks=tasks), register).select(
        "food-category",
        F.col("section").alias("food-section"),
        F.col("facility").alias("food-activity"),
        F.col("food-species").cast("long"),
    ).orderBy("food-category")


def category_register(spark: SparkSession, base: str) -> DataFrame:
    """The category register: section, facility and species combinations, keyed and sorted."""
    food = _food(spark, base, position=True)
    register = species_register_of(species_long_of(food, positions=True))
    return category_register_of(facilities_long_of(food), species_long_of(food), register, tasks_for(food))


def publish_category_register(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the category register as headed TSV and return it as its readers see it, all text.

    It goes to a new folder under ``out``, by default the session's
    checkpoint folder.
    """
    path = f"{(out or scratch_root(spark)).rstrip('/')}/category_register/{uuid.uuid4().hex}"
    write_register(category_register(spark, base), path)
    return read_delimited(spark, path, sep="\t")


def publish_food_registers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the species and category registers as TSV, and return the published categories with species names.

    The files go to a new folder under ``out``, by default the session's
    checkpoint folder. The result is what they hold, so it shows a reader's view.
    """
    food = _food(spark, base, position=True)
    species = species_register_of(species_long_of(food, positions=True))
    categories = category_register_of(facilities_long_of(food), species_long_of(food), species, tasks_for(food))
    folder = f"{(out or scratch_root(spark)).rstrip('/')}/food_registers/{uuid.uuid4().hex}"
    for register, name in ((species.orderBy("food-species"), "species"), (categories, "category")):
        write_escaped(register, f"{folder}/{name}")
    names = read_escaped(spark, f"{folder}/species", species.schema).select("food-species", "name")
    published = read_escaped(spark, f"{folder}/category", categories.schema).join(names, "food-species", "left")
    return published.select(*[col(c).alias(c.replace("-", "_")) for c in (*categories.columns, "name")])


def food_approval_register(spark: SparkSession, base: str) -> DataFrame:
    """Which approval number covers which register category, each entry under its own key.

    The source doesn't tell which species belongs to which section of a
    slaughterhouse, so each of its sections takes all its species. Keys carry no
    meaning, so rows are numbered where they are; the table is stored, which
    keeps the keys however often the result is read.
    """
    food = _food(spark, base, position=True)
    register = species_register_of(species_long_of(food, positions=True))
    approved = _approved(facilities_long_of(food), species_long_of(food), (APP,), tasks_for(food))
    entries = _with_category(approved, register).select(col(APP).alias("approval_number"), col("food-category").alias("food_category"))
    return stored(entries.select(F.monotonically_increasing_id().alias("food_approval"), "*"))


def row_facilities(food: DataFrame) -> Column:
    """The distinct ``section:facility`` items of a row's section cells, in byte order; an empty list if none."""
    items = []
    for header in section_headers_of(food.columns):
        pieces = F.coalesce(split_on(clean_cell(col(header)), LIST_SEP), _empty())
        section = F.concat(section_of(F.lit(header)), F.lit(":"))
        items.append(F.transform(pieces, lambda piece: F.concat(section, facility_of(piece))))
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*items)))))


def public_food_establishments(spark: SparkSession, base: str) -> DataFrame:
    """Approved establishments with address and activities, for publication.

    A number with any withheld address gives no address on any of its rows, as
    another row could tell it. Anything but a clear ``no`` counts as withheld.
    Only numbers with a withheld row are looked up, and a row without a number is
    judged by itself.
    """
    food = _food(spark, base)
    withheld = F.coalesce(F.lower(clean_cell(col("AddressWitheld"))) != "no", F.lit(False))
    address = F.nullif(F.concat_ws(", ", *[clean_cell(col(c)) for c in ADDRESS_COLUMNS]), F.lit(""))
    rows = food.select(
        *[clean_cell(col(c)).alias(c) for c in (APP, "TradingName")],
        address.alias("address"),
        *[clean_cell(col(c)).alias(c) for c in ("Postcode", "X", "Y")],
        clean_cell(col("GeographicLocalAuthority")).alias("local_authority"),
        row_facilities(food).alias("activities"),
        withheld.alias("_withheld"),
    ).where(F.coalesce(~F.col(APP).isin(*UNPUBLISHED), F.lit(True)))
    numbers = food.where(withheld).select(clean_cell(col(APP)).alias(APP)).distinct().withColumn("_listed", F.lit(True))
    hidden = F.col("_withheld") | F.col("_listed").isNotNull()
    private = {c: F.when(~hidden, F.col(c)) for c in ("address", "Postcode", "X", "Y")}
    return rows.join(numbers, APP, "left").withColumns(private).drop("_withheld", "_listed").distinct()


def refresh_species_register(previous: DataFrame, species_items: DataFrame) -> DataFrame:
    """Refresh a published species register from a new download.

    Names already published keep their ids and dates. New names are
    appended in first-seen order after the largest published id. Nothing is
    renumbered or removed.
    """
    key = "food-species"
    known = previous.select(key, "name", "start-date", "end-date")
    first = _first_seen(species_items)
    fresh = join_null_safe(first, known.select("name"), ["name"], "left_anti")
    top = known.agg(F.max(key).alias("_top")).first()["_top"]
    added = assign_ids(fresh, [F.col("_first")], (top or SPECIES_FIRST_ID - 1) + 1, key)
    return known.unionByName(_dates(added.select(key, "name")))


def flag_species_register_of(food: DataFrame) -> DataFrame:
    """The species register as it was before the ``Species`` list was read.

    It numbers the flag columns that some row uses, in first-seen order.
    """
    flags = columns_between(food, *SPECIES_FLAGS)
    index = {f: i for i, f in enumerate(flags)}
    cells = melt(
        food, [F.col(POSITION)], flags, "Species", "_v", value=clean_cell,
        extra={"_pos": lambda f: F.lit(index[f])}, keep=lambda v: v.isNotNull(),
    )
    return species_register_of(cells)


def species_register_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The register first published from the species flags, refreshed from the ``Species`` lists.

    Species known by their flag keep their ids, and the lists' other names follow.
    """
    food = _food(spark, base, position=True)
    return refresh_species_register(flag_species_register_of(food), species_long_of(food, positions=True))


# --------------------------------------------------------------------------
# Presence matrix
# --------------------------------------------------------------------------

MARK = "x"


def facility_species_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Which species occur with which facility and section: one marked row each.

    The species are data, so they are rows, not columns. A null species marks
    facilities of approvals that list none, and null facilities and sections
    mark species of approvals without facilities.
    """
    food = _food(spark, base)
    fac = facilities_long_of(food).select(APP, "facility", "section").distinct()
    spe = species_long_of(food).select(APP, "Species").distinct()
    return join_null_safe(fac, spe, [APP], "full").select("facility", "section", "Species", F.lit(MARK).alias("mark")).distinct()


def facility_species_flag_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Facility and section against the species flag columns, ``x`` where they occur together.

    The columns are those of the download, whatever its rows hold.
    ``no_species`` marks facilities of some approval that flags no species.
    """
    food = _food(spark, base)
    fac = facilities_long_of(food).select(APP, "facility", "section").distinct()
    flagged = species_from_flags_of(food).distinct()
    both = join_null_safe(fac, flagged.withColumn("_flagged", F.lit(True)), [APP], "full")
    marks = [F.max(F.when(F.col("species") == name, MARK)).alias(name) for name in columns_between(food, *SPECIES_FLAGS)]
    none = F.max(F.when(F.col("_flagged").isNull(), MARK)).alias("no_species")
    return both.groupBy("facility", "section").agg(*marks, none)

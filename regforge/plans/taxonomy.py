"""Jobs over the food type taxonomy and the allergen concept list.

``food_concepts`` is a linked-data export, one row per concept, whose
cells hold IRIs, language-tagged literals and prefixed names.
``concept_links`` lists, per hierarchy, each concept code with its parent
code. ``allergen_concepts`` is a two-level allergen scheme.

Concept codes are the end of the concept IRI. Parent tables read the
links once: they gather each concept's parents in one list per hierarchy,
join these to the concepts and expand them. Reachability and cycle jobs iterate joins with
checkpointed levels (``regforge.operators.graph``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.functions.linked_data import (
    decode_item,
    decode_items,
    first_iri,
    iri_code,
    iri_suffix_code,
    split_items,
    strip_brackets,
)
from regforge.functions.text import clean_cell, col
from regforge.operators.graph import ancestors, cycle_members, distances_to
from regforge.operators.ids import assign_ids
from regforge.operators.profile import column_has_null as profile_has_null
from regforge.operators.profile import value_counts
from regforge.operators.relate import count_by, counted_keys
from regforge.sources.tables import read_table, saved

CONCEPTS = "food_concepts"
LINKS = "concept_links"
ALLERGENS = "allergen_concepts"
# The six hierarchies of the food type taxonomy, in reporting order.
HIERARCHIES = ("biomo", "ingred", "expo", "pest", "racsource", "report")
# Descriptive attributes counted by concept_attribute_counts.
ATTRIBUTES = (
    "foodtype_term_type", "foodtype_last_version", "foodtype_state", "foodtype_valid_from",
    "skos_notation", "skos_in_scheme", "rdf_type", "skos_pref_label",
)
# First id of the allergen register.
ALLERGEN_FIRST_ID = 11


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def concept_codes_of(concepts: DataFrame) -> DataFrame:
    """Distinct concept codes ``(notation)`` taken from the concept IRIs."""
    code = iri_code(clean_cell(col("iri")))
    return concepts.select(code.alias("notation")).where(F.col("notation").isNotNull()).distinct()


def _link_cells(links: DataFrame) -> DataFrame:
    return links.select(*[clean_cell(col(c)).alias(c) for c in ("hierarchy", "notation", "parent_notation")])


def links_of(links: DataFrame) -> DataFrame:
    """Distinct cleaned links ``(hierarchy, notation, parent_notation)``."""
    return _link_cells(links).distinct()


def parent_links_of(links: DataFrame) -> DataFrame:
    """Distinct cleaned links that name a parent."""
    return links_of(links).where(F.col("parent_notation").isNotNull())


def hierarchy_parents_of(concepts: DataFrame, links: DataFrame, required: bool = True) -> DataFrame:
    """Each concept with one parent per hierarchy; several parents fan out.

    ``required`` keeps only concepts with a parent in every hierarchy;
    otherwise a missing parent is null.
    """
    parent = F.col("parent_notation")
    lists = [F.collect_set(F.when(F.col("hierarchy") == h, parent)).alias(h) for h in HIERARCHIES]
    parents = _link_cells(links).where(F.col("notation").isNotNull() & parent.isNotNull()).groupBy("notation").agg(*lists)
    out = concept_codes_of(concepts).join(parents, "notation", "inner" if required else "left")
    for h in HIERARCHIES:
        each = F.explode(h) if required else F.explode_outer(h)
        out = out.withColumn(f"{h}_notation", each).drop(h)
    return out


def _parent_counts(concepts: DataFrame, links: DataFrame) -> DataFrame:
    """Per concept code, the number of distinct parents in each hierarchy (0 if none)."""
    parents = parent_links_of(links)
    counts = parents.groupBy("notation").agg(*[F.count_if(F.col("hierarchy") == h).alias(h) for h in HIERARCHIES])
    out = concept_codes_of(concepts).join(counts, "notation", "left")
    return out.fillna(0, subset=list(HIERARCHIES))


def hierarchy_parents(spark: SparkSession, base: str) -> DataFrame:
    """Concepts placed in all six hierarchies, with their parents."""
    return hierarchy_parents_of(_read(spark, base, CONCEPTS), _read(spark, base, LINKS), required=True)


def hierarchy_parents_optional(spark: SparkSession, base: str) -> DataFrame:
    """Every concept with its parents in the six hierarchies, null where it has none."""
    return hierarchy_parents_of(_read(spark, base, CONCEPTS), _read(spark, base, LINKS), required=False)


def single_parent_check(spark: SparkSession, base: str) -> DataFrame:
    """Concepts with more than one parent in some hierarchy.

    Counts the rows the concept would have in ``hierarchy_parents`` (the
    product of its parent counts) without forming the fan-out.
    """
    counts = _parent_counts(_read(spark, base, CONCEPTS), _read(spark, base, LINKS))
    placed = counts.where(reduce(lambda a, b: a & b, [F.col(h) > 0 for h in HIERARCHIES]))
    n = reduce(lambda a, b: a * b, [F.col(h).cast("long") for h in HIERARCHIES])
    return placed.select("notation", n.alias("n")).where(F.col("n") > 1)


def parent_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Concepts whose biomo parent differs from their ingred parent."""
    rows = hierarchy_parents_of(_read(spark, base, CONCEPTS), _read(spark, base, LINKS), required=True)
    return rows.where(F.col("biomo_notation") != F.col("ingred_notation"))


def missing_parents(spark: SparkSession, base: str) -> DataFrame:
    """For each hierarchy, the concepts without a parent in it."""
    parents = parent_links_of(_read(spark, base, LINKS))
    present = parents.groupBy("notation").agg(F.collect_set("hierarchy").alias("_h"))
    codes = concept_codes_of(_read(spark, base, CONCEPTS)).join(present, "notation", "left")
    absent = F.array_except(F.array(*[F.lit(h) for h in HIERARCHIES]), F.coalesce("_h", F.array().cast("array<string>")))
    return codes.select(F.explode(absent).alias("hierarchy"), "notation")


def hierarchy_children_of(concepts: DataFrame, links: DataFrame, hierarchy: str) -> DataFrame:
    codes = concept_codes_of(concepts)
    h = parent_links_of(links).where(F.col("hierarchy") == hierarchy)
    h = h.join(codes, "notation", "left_semi")
    h = h.join(codes.select(F.col("notation").alias("parent_notation")), "parent_notation", "left_semi")
    return h.select(F.col("parent_notation").alias("notation"), F.col("notation").alias("child_notation"))


def hierarchy_children(spark: SparkSession, base: str, hierarchy: str = "biomo") -> DataFrame:
    """Each concept with its direct children in one hierarchy."""
    return hierarchy_children_of(_read(spark, base, CONCEPTS), _read(spark, base, LINKS), hierarchy)


def hierarchy_node_sets(spark: SparkSession, base: str) -> DataFrame:
    """Concepts that are children in biomo, beside concepts placed in all hierarchies."""
    concepts, links = _read(spark, base, CONCEPTS), _read(spark, base, LINKS)
    children = hierarchy_children_of(concepts, links, "biomo").select(
        F.lit("children").alias("side"), F.col("child_notation").alias("notation")
    ).distinct()
    counts = _parent_counts(concepts, links)
    placed = counts.where(reduce(lambda a, b: a & b, [F.col(h) > 0 for h in HIERARCHIES])).select(
        F.lit("placed").alias("side"), "notation"
    )
    return children.unionByName(placed)


def hierarchy_membership(spark: SparkSession, base: str) -> DataFrame:
    """Whether each concept has a parent in biomo, in ingred, and in ingred only."""
    counts = _parent_counts(_read(spark, base, CONCEPTS), _read(spark, base, LINKS))
    in_b, in_i = F.col("biomo") > 0, F.col("ingred") > 0
    return counts.select("notation", in_b.alias("in_biomo"), in_i.alias("in_ingred"), (in_i & ~in_b).alias("only_ingred"))


def hierarchy_ancestors(spark: SparkSession, base: str) -> DataFrame:
    """Every concept's ancestors per hierarchy, with the fewest links to each."""
    parents = parent_links_of(_read(spark, base, LINKS)).where(F.col("notation").isNotNull())
    return ancestors(parents, ["hierarchy"], "notation", "parent_notation")


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Links whose child or parent code names no concept."""
    codes = concept_codes_of(_read(spark, base, CONCEPTS))
    links = links_of(_read(spark, base, LINKS))
    child = links.join(codes, "notation", "left_anti").select(F.lit("child").alias("side"), "hierarchy", "notation", "parent_notation")
    parent = (
        links.where(F.col("parent_notation").isNotNull())
        .join(codes.select(F.col("notation").alias("parent_notation")), "parent_notation", "left_anti")
        .select(F.lit("parent").alias("side"), "hierarchy", "notation", "parent_notation")
    )
    return child.unionByName(parent)


# --------------------------------------------------------------------------
# Concept profiles
# --------------------------------------------------------------------------


def notation_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Concepts whose notation differs from the code at the end of their IRI."""
    c = _read(spark, base, CONCEPTS).select(
        clean_cell(col("iri")).alias("iri"), clean_cell(col("skos_notation")).alias("skos_notation")
    )
    return c.select("iri", iri_suffix_code(F.col("iri")).alias("id"), "skos_notation").where(
        F.col("skos_notation") != F.col("id")
    )


def concept_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Concepts counted by the text after the last colon of their type cell."""
    c = _read(spark, base, CONCEPTS)
    return count_by(c.select(F.substring_index(clean_cell(col("rdf_type")), ":", -1).alias("type")), ["type"])


def concept_attribute_counts(spark: SparkSession, base: str) -> DataFrame:
    """Value counts of eight descriptive attributes in one result."""
    c = _read(spark, base, CONCEPTS)
    cells = c.select(*[clean_cell(col(a)).alias(a) for a in ATTRIBUTES])
    return value_counts(cells, ATTRIBUTES)


def column_has_null(spark: SparkSession, base: str) -> DataFrame:
    """Whether each column of the concept export holds a missing value."""
    c = _read(spark, base, CONCEPTS)
    return profile_has_null(c.select(*[clean_cell(col(n)).alias(n) for n in c.columns]), c.columns)


def concept_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Concept IRIs on more than one row of the export."""
    c = _read(spark, base, CONCEPTS).select(clean_cell(col("iri")).alias("iri"))
    return count_by(c, ["iri"]).where(F.col("n") > 1)


# --------------------------------------------------------------------------
# Linked-data decoding and concept schemes
# --------------------------------------------------------------------------


def _triples(table: DataFrame, source: str, predicates: list[str]) -> DataFrame:
    """``(source, subject, predicate, kind, value, lang)`` for every item of a row's cells, once for each cell."""
    cells = F.array(
        *[F.struct(F.lit(p).alias("predicate"), F.array_distinct(split_items(clean_cell(col(p)))).alias("items")) for p in predicates]
    )
    per_cell = table.select(_concept().alias("subject"), F.inline(cells))
    items = per_cell.select("subject", "predicate", F.explode("items").alias("item"))
    return items.select(F.lit(source).alias("source"), "subject", "predicate", decode_item(F.col("item")).alias("_i")).select(
        "source", "subject", "predicate", "_i.kind", "_i.value", "_i.lang"
    )


def concept_triples_of(table: DataFrame, source: str) -> DataFrame:
    """The distinct ``(source, subject, predicate, kind, value, lang)`` of all decoded cell items.

    Rows can only have a triple in common if they have the same subject. An
    export has most concepts on one row, so only the triples of the others are
    shuffled. Subjects are compared by hash, and two that share one by chance
    are treated like one on several rows.
    """
    predicates = [c for c in table.columns if c != "iri"]
    rows = table.withColumn("_subject", F.xxhash64(_concept()))
    repeated = counted_keys(count_by(rows, ["_subject"]).where(F.col("n") > 1).select("_subject"))
    alone, others = (_triples(rows.join(repeated, "_subject", how), source, predicates) for how in ("left_anti", "left_semi"))
    return alone.unionByName(others.distinct())


def concept_triples(spark: SparkSession, base: str) -> DataFrame:
    """Both concept exports in long form, one row per decoded cell item."""
    parts = [concept_triples_of(_read(spark, base, t), t) for t in (ALLERGENS, CONCEPTS)]
    return parts[0].unionByName(parts[1])


def _item_pairs(table: DataFrame, column: str) -> DataFrame:
    """``(concept, other)`` for each item of ``column``; IRIs without brackets."""
    subject = strip_brackets(clean_cell(col("iri")))
    items = F.explode(decode_items(clean_cell(col(column))))
    return table.select(subject.alias("concept"), items.alias("_i")).select("concept", F.col("_i.value").alias("other"))


def broader_narrower_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Allergen broader links and narrower lists that do not confirm each other."""
    a = _read(spark, base, ALLERGENS)
    narrower = _item_pairs(a, "skos_narrower").distinct()
    broader = _item_pairs(a, "skos_broader").distinct()

    def unconfirmed(pairs: DataFrame, other_side: DataFrame, side: str) -> DataFrame:
        back = other_side.select(F.col("concept").alias("other"), F.col("other").alias("concept"))
        return pairs.join(back, ["concept", "other"], "left_anti").select(F.lit(side).alias("side"), "concept", "other")

    return unconfirmed(narrower, broader, "narrower_unconfirmed").unionByName(
        unconfirmed(broader, narrower, "broader_unlisted")
    )


def broader_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Concepts whose chain of broader links returns to themselves."""
    c = _read(spark, base, CONCEPTS).select(
        clean_cell(col("iri")).alias("iri"), first_iri(clean_cell(col("skos_broader"))).alias("parent")
    )
    concepts = c.select("iri").distinct()
    edges = c.where(F.col("parent").isNotNull()).distinct()
    edges = edges.join(concepts.select(F.col("iri").alias("parent")), "parent", "left_semi")
    return cycle_members(edges, "iri", "parent")


def _iri_pairs(table: DataFrame, column: str) -> DataFrame:
    """``(concept, other)`` for each IRI item of ``column``, all without brackets."""
    iris = F.filter(decode_items(clean_cell(col(column))), lambda i: i["kind"] == "iri")
    return table.select(_concept().alias("concept"), F.explode(iris).alias("_i")).select("concept", F.col("_i.value").alias("other"))


def _concept():
    return strip_brackets(clean_cell(col("iri")))


def food_type_allergens_of(concepts: DataFrame, allergens: DataFrame) -> DataFrame:
    """The allergens of each food type: those that name it or a broader one, with the fewest links between.

    A named food type can be missing from the export, and the types below it count all the same.
    """
    named = _iri_pairs(allergens, "def_related_food_types").select(F.col("other").alias("food_type"), F.col("concept").alias("allergen"))
    broader = _iri_pairs(concepts, "skos_broader").select(F.col("concept").alias("food_type"), F.col("other").alias("broader"))
    found = distances_to(broader, named, "food_type", "broader", "allergen")
    return found.join(concepts.select(_concept().alias("food_type")).distinct(), "food_type", "left_semi")


def food_type_allergens(spark: SparkSession, base: str) -> DataFrame:
    """The allergens that concern each food type, directly or through a broader one."""
    return food_type_allergens_of(_read(spark, base, CONCEPTS), _read(spark, base, ALLERGENS))


def food_type_register_of(concepts: DataFrame) -> DataFrame:
    """Food types with code, English name, parent and first day of validity.

    The parent is looked up among the distinct concepts, so repeated rows don't
    multiply it, and one that the export lacks is null.
    """
    labels = F.filter(decode_items(clean_cell(col("skos_pref_label"))), lambda i: i["lang"] == "en")
    valid_from = clean_cell(col("foodtype_valid_from"))
    types = concepts.select(
        clean_cell(col("iri")).alias("iri"),
        F.try_element_at(labels, F.lit(1))["value"].alias("name"),
        first_iri(clean_cell(col("skos_broader"))).alias("_broader"),
        F.when(valid_from.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), valid_from.try_cast("date")).alias("start_date"),
    ).dropDuplicates(["iri"])
    parents = concepts.select(clean_cell(col("iri")).alias("_broader")).distinct()
    placed = types.join(parents.withColumn("food_type_group", iri_code(F.col("_broader"))), "_broader", "left")
    return placed.select(iri_code(F.col("iri")).alias("food_type"), "name", "food_type_group", "start_date", F.lit(None).cast("date").alias("end_date"))


def food_type_register(spark: SparkSession, base: str) -> DataFrame:
    """The register of food types from the taxonomy export."""
    return food_type_register_of(_read(spark, base, CONCEPTS))


def allergen_register_of(allergens: DataFrame) -> DataFrame:
    """Allergens numbered from 11 in pre-order, siblings by label; groups referenced by id.

    A concept's parent is the first broader IRI that names a concept. The
    walk is computed as each concept's path of (label, IRI) from its root,
    built one level per join; sorting by path gives the pre-order. Concepts
    that never reach a root (a broader cycle) are numbered as roots.
    """
    label = F.filter(decode_items(clean_cell(col("skos_pref_label"))), lambda i: i["kind"] == "literal")
    c = allergens.select(
        strip_brackets(clean_cell(col("iri"))).alias("iri"),
        F.try_element_at(label, F.lit(1))["value"].alias("name"),
        strip_brackets(first_iri(clean_cell(col("skos_broader")))).alias("parent"),
    ).dropDuplicates(["iri"])
    known = c.select(F.col("iri").alias("parent"))
    c = c.join(known.withColumn("_k", F.lit(True)), "parent", "left").withColumn(
        "parent", F.when(F.col("_k"), F.col("parent"))
    ).drop("_k").transform(saved)
    step = F.struct(F.col("name").alias("label"), F.col("iri").alias("iri"))
    level = c.where(F.col("parent").isNull()).select("iri", F.array(step).alias("path"))
    paths = [level]
    while True:
        nxt = (
            c.alias("c")
            .join(level.alias("l"), F.col("c.parent") == F.col("l.iri"))
            .select(F.col("c.iri"), F.concat(F.col("l.path"), F.array(F.struct(F.col("c.name").alias("label"), F.col("c.iri").alias("iri")))).alias("path"))
            .transform(saved)
        )
        if nxt.isEmpty():
            break
        paths.append(nxt)
        level = nxt
    placed = reduce(DataFrame.unionByName, paths)
    stray = c.join(placed, "iri", "left_anti").select("iri", F.array(step).alias("path"))
    ordered = c.join(placed.unionByName(stray), "iri")
    ids = assign_ids(ordered, [F.col("path")], ALLERGEN_FIRST_ID, "allergen")
    groups = ids.select(F.col("iri").alias("parent"), F.col("allergen").alias("allergen-group"))
    out = ids.join(groups, "parent", "left")
    return out.select(
        "allergen", "name", "allergen-group",
        F.lit(None).cast("date").alias("start-date"), F.lit(None).cast("date").alias("end-date"),
    )


def allergen_register(spark: SparkSession, base: str) -> DataFrame:
    """The allergen register: hierarchical code list with group references."""
    return allergen_register_of(_read(spark, base, ALLERGENS))

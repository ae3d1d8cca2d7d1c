"""Reference SQL for the taxonomy and allergen jobs, written for DuckDB.

Each constant states what one job in ``regforge.plans.taxonomy`` returns,
over views named ``food_concepts``, ``concept_links`` and
``allergen_concepts``. Graph jobs are recursive CTEs that enumerate
simple paths, where the Spark jobs iterate breadth-first or by pointer
doubling.
"""

from __future__ import annotations

from regforge.plans.food_sql import clean

HIERARCHIES = ("biomo", "ingred", "expo", "pest", "racsource", "report")
ATTRIBUTES = (
    "foodtype_term_type", "foodtype_last_version", "foodtype_state", "foodtype_valid_from",
    "skos_notation", "skos_in_scheme", "rdf_type", "skos_pref_label",
)
# Patterns as SQL string bodies: a quote inside is doubled.
ITEM = r"(?s)''.*?''@[A-Za-z0-9-]+(\||$)|[^|]+"
IRI = r"(?s)^<(.*)>$"
LITERAL = r"(?s)^''(.*)''@([A-Za-z0-9-]+)$"
NAME = r"^[^\s:]+:\S+$"


def code(x: str) -> str:
    return f"regexp_replace(string_split({x}, '/')[-1], '>$', '')"


def items(x: str) -> str:
    return f"list_transform(regexp_extract_all({x}, '{ITEM}'), lambda i: regexp_replace(i, '\\|$', ''))"


def kind(i: str) -> str:
    return (
        f"CASE WHEN regexp_matches({i}, '{IRI}') THEN 'iri' WHEN regexp_matches({i}, '{LITERAL}') THEN 'literal' "
        f"WHEN regexp_matches({i}, '{NAME}') THEN 'name' ELSE 'text' END"
    )


def strip(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{IRI}') THEN regexp_extract({x}, '{IRI}', 1) ELSE {x} END"


def first_iri(x: str) -> str:
    return f"list_filter({items(x)}, lambda i: regexp_matches(i, '{IRI}'))[1]"


CODES_CTE = f"""codes AS (
  SELECT DISTINCT {code(clean('iri'))} AS notation FROM food_concepts WHERE {clean('iri')} IS NOT NULL)"""
LINKS_CTE = f"""links AS (
  SELECT DISTINCT {clean('hierarchy')} AS hierarchy, {clean('notation')} AS notation,
                  {clean('parent_notation')} AS parent_notation FROM concept_links),
plinks AS (SELECT * FROM links WHERE parent_notation IS NOT NULL)"""


def _parents(join: str) -> str:
    cols = ", ".join(f"{h[0:3]}_.parent_notation AS {h}_notation" for h in HIERARCHIES)
    joins = "\n".join(
        f"  {join} plinks {h[0:3]}_ ON {h[0:3]}_.hierarchy = '{h}' AND {h[0:3]}_.notation = c.notation"
        for h in HIERARCHIES
    )
    return f"SELECT c.notation, {cols}\n  FROM codes c\n{joins}"


HP_CTE = f"hp AS ({_parents('JOIN')})"
HPO_CTE = f"hpo AS ({_parents('LEFT JOIN')})"
CHILDREN_CTE = """children AS (
  SELECT DISTINCT parent_notation AS notation, notation AS child_notation FROM plinks
  WHERE hierarchy = 'biomo' AND notation IN (SELECT notation FROM codes)
    AND parent_notation IN (SELECT notation FROM codes))"""

HIERARCHY_PARENTS = f"WITH {CODES_CTE}, {LINKS_CTE}, {HP_CTE}\nSELECT * FROM hp"
HIERARCHY_PARENTS_OPTIONAL = f"WITH {CODES_CTE}, {LINKS_CTE}, {HPO_CTE}\nSELECT * FROM hpo"
SINGLE_PARENT_CHECK = f"""WITH {CODES_CTE}, {LINKS_CTE}, {HP_CTE}
SELECT notation, count(*)::BIGINT AS n FROM hp GROUP BY notation HAVING count(*) > 1"""
PARENT_DISAGREEMENT = f"""WITH {CODES_CTE}, {LINKS_CTE}, {HP_CTE}
SELECT * FROM hp WHERE biomo_notation <> ingred_notation"""
MISSING_PARENTS = f"WITH {CODES_CTE}, {LINKS_CTE}, {HPO_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{h}' AS hierarchy, notation FROM hpo WHERE {h}_notation IS NULL" for h in HIERARCHIES
)
HIERARCHY_CHILDREN = f"WITH {CODES_CTE}, {LINKS_CTE}, {CHILDREN_CTE}\nSELECT * FROM children"
HIERARCHY_NODE_SETS = f"""WITH {CODES_CTE}, {LINKS_CTE}, {HP_CTE}, {CHILDREN_CTE}
SELECT DISTINCT 'children' AS side, child_notation AS notation FROM children
UNION ALL
SELECT DISTINCT 'placed', notation FROM hp"""
HIERARCHY_MEMBERSHIP = f"""WITH {CODES_CTE}, {LINKS_CTE}, {HPO_CTE}
SELECT notation, in_biomo, in_ingred, in_ingred AND NOT in_biomo AS only_ingred FROM (
  SELECT notation, bool_or(biomo_notation IS NOT NULL) AS in_biomo, bool_or(ingred_notation IS NOT NULL) AS in_ingred
  FROM hpo GROUP BY notation)"""
HIERARCHY_ANCESTORS = f"""WITH RECURSIVE {LINKS_CTE},
e AS (SELECT hierarchy, notation, parent_notation FROM plinks WHERE notation IS NOT NULL),
r(hierarchy, notation, ancestor, distance, seen) AS (
  SELECT hierarchy, notation, parent_notation, 1, [parent_notation] FROM e
  UNION ALL
  SELECT r.hierarchy, r.notation, e.parent_notation, r.distance + 1, list_append(r.seen, e.parent_notation)
  FROM r JOIN e ON r.hierarchy = e.hierarchy AND r.ancestor = e.notation
  WHERE r.ancestor <> r.notation AND NOT list_contains(r.seen, e.parent_notation))
SELECT hierarchy, notation, ancestor, min(distance)::INT AS distance FROM r GROUP BY ALL"""
DANGLING_LINKS = f"""WITH {CODES_CTE}, {LINKS_CTE}
SELECT 'child' AS side, hierarchy, notation, parent_notation FROM links l
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.notation = l.notation)
UNION ALL
SELECT 'parent', hierarchy, notation, parent_notation FROM links l
WHERE parent_notation IS NOT NULL AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.notation = l.parent_notation)"""

NOTATION_MISMATCH = f"""
SELECT iri, substr(iri, length(iri) - 5, 5) AS id, skos_notation FROM (
  SELECT {clean('iri')} AS iri, {clean('skos_notation')} AS skos_notation FROM food_concepts)
WHERE skos_notation <> substr(iri, length(iri) - 5, 5)"""
CONCEPT_TYPE_COUNTS = f"""
SELECT string_split({clean('rdf_type')}, ':')[-1] AS type, count(*)::BIGINT AS n FROM food_concepts GROUP BY 1"""
CONCEPT_ATTRIBUTE_COUNTS = f"""
SELECT column_name, {clean("nullif(value, chr(0))")} AS value, count(*)::BIGINT AS n
FROM (UNPIVOT (SELECT coalesce(COLUMNS([{", ".join(repr(a) for a in ATTRIBUTES)}]), chr(0)) FROM food_concepts)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY ALL"""
COLUMN_HAS_NULL = f"""
SELECT column_name, bool_or({clean("nullif(value, chr(0))")} IS NULL) AS has_null
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), chr(0)) FROM food_concepts) ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name"""
CONCEPT_DUPLICATES = f"""
SELECT {clean('iri')} AS iri, count(*)::BIGINT AS n FROM food_concepts GROUP BY 1 HAVING count(*) > 1"""


def _triples(table: str) -> str:
    return f"""SELECT '{table}' AS source, {strip('s')} AS subject, predicate, item FROM (
    SELECT s, predicate, unnest({items('v')}) AS item FROM (
      SELECT {clean('iri')} AS s, predicate, {clean('v')} AS v
      FROM (UNPIVOT {table} ON COLUMNS(* EXCLUDE (iri)) INTO NAME predicate VALUE v))
    WHERE v IS NOT NULL)"""


CONCEPT_TRIPLES = f"""WITH t AS ({_triples('allergen_concepts')} UNION ALL {_triples('food_concepts')})
SELECT DISTINCT source, subject, predicate, {kind('item')} AS kind,
  CASE {kind('item')} WHEN 'iri' THEN regexp_extract(item, '{IRI}', 1)
       WHEN 'literal' THEN regexp_extract(item, '{LITERAL}', 1) ELSE item END AS value,
  CASE WHEN {kind('item')} = 'literal' THEN regexp_extract(item, '{LITERAL}', 2) END AS lang
FROM t WHERE item <> ''"""


def _pairs(column: str) -> str:
    value = (
        f"CASE WHEN regexp_matches(i, '{IRI}') THEN regexp_extract(i, '{IRI}', 1) "
        f"WHEN regexp_matches(i, '{LITERAL}') THEN regexp_extract(i, '{LITERAL}', 1) ELSE i END"
    )
    return f"""SELECT DISTINCT concept, {value} AS other FROM (
    SELECT {strip(clean('iri'))} AS concept, unnest({items(clean(column))}) AS i FROM allergen_concepts)"""


BROADER_NARROWER_CONSISTENCY = f"""WITH n AS ({_pairs('skos_narrower')}), b AS ({_pairs('skos_broader')})
SELECT 'narrower_unconfirmed' AS side, concept, other FROM n
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.concept = n.other AND b.other = n.concept)
UNION ALL
SELECT 'broader_unlisted', concept, other FROM b
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.concept = b.other AND n.other = b.concept)"""

BROADER_CYCLES = f"""WITH RECURSIVE
c AS (SELECT DISTINCT {clean('iri')} AS iri FROM food_concepts),
p AS (SELECT DISTINCT {clean('iri')} AS iri, {first_iri(clean('skos_broader'))} AS parent FROM food_concepts),
e AS (SELECT p.iri, p.parent FROM p JOIN c ON p.parent = c.iri),
w(start, cur, k) AS (
  SELECT iri, parent, 1 FROM e
  UNION ALL
  SELECT w.start, e.parent, w.k + 1 FROM w JOIN e ON w.cur = e.iri
  WHERE w.cur <> w.start AND w.k <= (SELECT count(*) FROM c))
SELECT DISTINCT start AS iri FROM w WHERE cur = start"""

ALLERGEN_REGISTER = f"""WITH RECURSIVE
a AS (
  SELECT iri, any_value(name) AS name, any_value(parent) AS parent FROM (
    SELECT {strip(clean('iri'))} AS iri,
           list_filter(list_transform({items(clean('skos_pref_label'))},
                                      lambda i: CASE WHEN regexp_matches(i, '{LITERAL}')
                                                     THEN regexp_extract(i, '{LITERAL}', 1) END),
                       lambda x: x IS NOT NULL)[1] AS name,
           {strip(first_iri(clean('skos_broader')))} AS parent
    FROM allergen_concepts)
  GROUP BY iri),
b AS (SELECT a.iri, a.name, CASE WHEN k.iri IS NOT NULL THEN a.parent END AS parent
      FROM a LEFT JOIN (SELECT iri FROM a) k ON a.parent = k.iri),
paths(iri, path) AS (
  SELECT iri, [{{'label': name, 'iri': iri}}] FROM b WHERE parent IS NULL
  UNION ALL
  SELECT b.iri, list_append(paths.path, {{'label': b.name, 'iri': b.iri}}) FROM paths JOIN b ON b.parent = paths.iri),
allp AS (
  SELECT * FROM paths
  UNION ALL SELECT iri, [{{'label': name, 'iri': iri}}] FROM b WHERE iri NOT IN (SELECT iri FROM paths)),
ids AS (SELECT b.iri, b.name, b.parent, row_number() OVER (ORDER BY allp.path) + 10 AS id
        FROM b JOIN allp ON b.iri = allp.iri)
SELECT x.id::BIGINT AS allergen, x.name, g.id::BIGINT AS "allergen-group",
       NULL::DATE AS "start-date", NULL::DATE AS "end-date"
FROM ids x LEFT JOIN ids g ON x.parent = g.iri"""



def _iris(table: str, column: str) -> str:
    return f"""SELECT DISTINCT concept, regexp_extract(i, '{IRI}', 1) AS other FROM (
    SELECT {strip(clean('iri'))} AS concept, unnest({items(clean(column))}) AS i FROM {table})
  WHERE regexp_matches(i, '{IRI}')"""


# More links than any chain of the taxonomy has; it ends the recursion on cycles.
LONGEST_CHAIN = 60

FOOD_TYPE_ALLERGENS = f"""WITH RECURSIVE
links AS ({_iris('food_concepts', 'skos_broader')}),
named AS ({_iris('allergen_concepts', 'def_related_food_types')}),
w(food_type, allergen, distance) AS (
  SELECT other, concept, 0 FROM named
  UNION
  SELECT links.concept, w.allergen, w.distance + 1 FROM w JOIN links ON links.other = w.food_type
  WHERE w.distance < {LONGEST_CHAIN})
SELECT food_type, allergen, min(distance)::INT AS distance FROM w
WHERE food_type IN (SELECT {strip(clean('iri'))} FROM food_concepts)
GROUP BY food_type, allergen"""

FOOD_TYPE_REGISTER = f"""WITH c AS (
  SELECT DISTINCT {clean('iri')} AS iri, {clean('skos_pref_label')} AS label, {first_iri(clean('skos_broader'))} AS parent,
         {clean('foodtype_valid_from')} AS since
  FROM food_concepts)
SELECT {code('c.iri')} AS food_type,
       regexp_extract(list_filter({items('label')}, lambda i: regexp_matches(i, '(?s)^''.*''@en$'))[1],
                      '(?s)^''(.*)''@en$', 1) AS name,
       CASE WHEN parent IN (SELECT iri FROM c) THEN {code('parent')} END AS food_type_group,
       CASE WHEN regexp_full_match(since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(since AS DATE) END AS start_date,
       NULL::DATE AS end_date
FROM c"""

# Job name -> reference SQL.
QUERIES = {
    "hierarchy_parents": HIERARCHY_PARENTS,
    "hierarchy_parents_optional": HIERARCHY_PARENTS_OPTIONAL,
    "single_parent_check": SINGLE_PARENT_CHECK,
    "parent_disagreement": PARENT_DISAGREEMENT,
    "missing_parents": MISSING_PARENTS,
    "hierarchy_children": HIERARCHY_CHILDREN,
    "hierarchy_node_sets": HIERARCHY_NODE_SETS,
    "hierarchy_membership": HIERARCHY_MEMBERSHIP,
    "hierarchy_ancestors": HIERARCHY_ANCESTORS,
    "dangling_links": DANGLING_LINKS,
    "notation_mismatch": NOTATION_MISMATCH,
    "concept_type_counts": CONCEPT_TYPE_COUNTS,
    "concept_attribute_counts": CONCEPT_ATTRIBUTE_COUNTS,
    "column_has_null": COLUMN_HAS_NULL,
    "concept_duplicates": CONCEPT_DUPLICATES,
    "concept_triples": CONCEPT_TRIPLES,
    "broader_narrower_consistency": BROADER_NARROWER_CONSISTENCY,
    "broader_cycles": BROADER_CYCLES,
    "allergen_register": ALLERGEN_REGISTER,
    "food_type_allergens": FOOD_TYPE_ALLERGENS,
    "food_type_register": FOOD_TYPE_REGISTER,
}

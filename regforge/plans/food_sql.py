"""Reference SQL for the food approval jobs, written for DuckDB.

Each constant states what one job in ``regforge.plans.food`` returns, over
a view named ``food_approvals``. The statements favour plainness over
speed (pairs are joined explicitly, nothing is pre-aggregated) so that
they check the Spark jobs' shortcuts. DuckDB has no regex lookahead, so
patterns capture a group instead.
"""

from __future__ import annotations

# Section columns of the download, in table order.
SECTION_COLUMNS = (
    "PartASection0General", "PartASectionIUngulates", "PartASectionIIPoultry",
    "PartASectionIIIFarmedGame", "PartASectionIVWildGame", "PartASectionVMincedMeat",
    "PartASectionVIMeatProducts", "PartASectionVIIMolluscs", "PartASectionVIIIFishery",
    "PartASectionIXMilk", "PartASectionXEggs", "PartASectionXIVGelatine",
    "PartASectionXVIHoney", "PartBSectionISprouts",
)
# Species flag columns, Bovine to WildGameBirds, in table order.
SPECIES_FLAG_COLUMNS = (
    "Bovine", "Ovine", "Caprine", "Porcine", "Equine", "DomesticFowl", "Turkey",
    "Duck", "FarmedDeer", "Rabbit", "WildBoar", "Ratite", "FarmedGameBirds", "WildGameBirds",
)

WS = r"[\s\pZ\x{85}\x{0B}]"


def clean(x: str) -> str:
    return f"nullif(nullif(trim({x}, ' ' || chr(9)), ''), 'NA')"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def strip_qualifier(x: str) -> str:
    return f"CASE WHEN strpos({x}, ' (') > 0 THEN left({x}, strpos({x}, ' (') - 1) ELSE {x} END"


def facility(x: str) -> str:
    return f"nullif(regexp_extract({x}, '([\\pL\\pN]+) ', 1), '')"


def _split_cte(name: str, column: str) -> str:
    return f"""{name} AS (
  SELECT AppNo, {utrim('piece')} AS {column}
  FROM (SELECT AppNo, unnest(string_split(cell, ', ')) AS piece
        FROM (SELECT {clean('AppNo')} AS AppNo, {clean(column)} AS cell FROM food_approvals)
        WHERE cell IS NOT NULL))"""


FACILITIES_CTE = f"""fa_src AS (SELECT {clean('AppNo')} AS AppNo, COLUMNS('(?i)^part') FROM food_approvals),
fa_cells AS (
  SELECT AppNo, header, {clean('cell')} AS cell
  FROM (UNPIVOT fa_src ON COLUMNS(* EXCLUDE (AppNo)) INTO NAME header VALUE cell)
  WHERE header NOT IN ('PartAAllSections', 'PartBAllSections')),
fa_items AS (
  SELECT AppNo, header, unnest(string_split(cell, ', ')) AS piece FROM fa_cells WHERE cell IS NOT NULL),
facilities_long AS (
  SELECT AppNo, substr(header, 5, 1) AS part,
         substr(header, 5, 1) || '-' ||
           coalesce(nullif(regexp_extract(substr(header, 13), '([0-9A-Z]+)[A-Z]', 1), ''), 'NA') AS section,
         {facility('piece')} AS facility,
         piece
  FROM fa_items)"""
ACTIVITIES_CTE = _split_cte("activities_long", "AllActivities")
SPECIES_CTE = _split_cte("species_long", "Species")
FLAGS_CTE = f"""species_from_flags AS (
  SELECT AppNo, species FROM (
    UNPIVOT (SELECT {clean('AppNo')} AS AppNo, {', '.join(SPECIES_FLAG_COLUMNS)} FROM food_approvals)
    ON {', '.join(SPECIES_FLAG_COLUMNS)} INTO NAME species VALUE v)
  WHERE {clean('v')} IS NOT NULL)"""
SINGLE_CTE = """single AS (
  SELECT AppNo, min(Species) AS Species FROM species_long GROUP BY AppNo HAVING count(*) = 1)"""
PAIRS_CTE = """pairs AS (
  SELECT f.AppNo, f.part, f.section, f.facility, s.Species
  FROM facilities_long f JOIN single s ON f.AppNo IS NOT DISTINCT FROM s.AppNo
  WHERE f.facility = 'SH')"""
COUNTS_CTE = """fsc AS (
  SELECT f.facility, f.section,
         count(*) FILTER (WHERE s.hit IS NULL)::BIGINT AS n_without,
         count(s.hit)::BIGINT AS n_with
  FROM facilities_long f
  LEFT JOIN (SELECT AppNo, 1 AS hit FROM species_long) s ON f.AppNo IS NOT DISTINCT FROM s.AppNo
  GROUP BY f.facility, f.section)"""

FACILITIES_LONG = f"WITH {FACILITIES_CTE}\nSELECT AppNo, part, section, facility FROM facilities_long"
ACTIVITIES_LONG = f"WITH {ACTIVITIES_CTE}\nSELECT AppNo, AllActivities FROM activities_long"
SPECIES_LONG = f"WITH {SPECIES_CTE}\nSELECT AppNo, Species FROM species_long"
SPECIES_FROM_FLAGS = f"WITH {FLAGS_CTE}\nSELECT AppNo, species FROM species_from_flags"

SECTION_HEADERS = """
SELECT column_name AS header, substr(column_name, 5, 1) AS part,
       substr(column_name, 5, 1) || '-' ||
         coalesce(nullif(regexp_extract(substr(column_name, 13), '([0-9A-Z]+)[A-Z]', 1), ''), 'NA') AS section
FROM information_schema.columns
WHERE table_name = 'food_approvals' AND lower(left(column_name, 4)) = 'part'
  AND column_name NOT IN ('PartAAllSections', 'PartBAllSections')"""

COLUMN_DOMAINS = f"""
SELECT DISTINCT column_name, {clean("nullif(value, chr(0))")} AS value
FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (AppNo, TradingName, Address1, Address2, Address3,
                                                  Town, County, Postcode, GeographicLocalAuthority, X, Y)),
                               chr(0)) FROM food_approvals)
      ON COLUMNS(*) INTO NAME column_name VALUE value)"""

EMPTY_COLUMNS = f"""
SELECT column_name
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), chr(0)) FROM food_approvals)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name HAVING count({clean("nullif(value, chr(0))")}) = 0"""

COLUMN_FREQUENCIES = f"""WITH {FACILITIES_CTE}
SELECT column_name, value, sum(w)::BIGINT AS n FROM (
  SELECT column_name, nullif(value, chr(0)) AS value, 1 AS w
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(['part', 'section', 'facility']), chr(0)) FROM facilities_long)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT * FROM (VALUES ('part', NULL::VARCHAR, 0), ('section', NULL, 0), ('facility', NULL, 0))
    AS z(column_name, value, w))
GROUP BY column_name, value"""

DUPLICATE_KEYS = f"""
SELECT {clean('AppNo')} AS AppNo, count(*)::BIGINT AS n FROM food_approvals
GROUP BY 1 HAVING count(*) > 1"""

RELATION_FREQUENCIES = f"""WITH {FACILITIES_CTE}, {ACTIVITIES_CTE}, {SPECIES_CTE}
SELECT relation, value1, value2, count(*)::BIGINT AS n FROM (
  SELECT 'facility' AS relation, facility AS value1, NULL::VARCHAR AS value2 FROM facilities_long
  UNION ALL SELECT 'section', part, section FROM facilities_long
  UNION ALL SELECT 'activity', AllActivities, NULL FROM activities_long
  UNION ALL SELECT 'species', Species, NULL FROM species_long)
GROUP BY ALL"""

ACTIVITY_MULTI_CATEGORY = f"""WITH {ACTIVITIES_CTE}
SELECT AppNo, s AS AllActivities, count(*)::BIGINT AS n
FROM (SELECT DISTINCT AppNo, AllActivities, {strip_qualifier('AllActivities')} AS s FROM activities_long)
WHERE s = 'Slaughterhouse'
GROUP BY AppNo, s"""

SUMMARY_RECONCILIATION = f"""WITH {FACILITIES_CTE}, {ACTIVITIES_CTE},
lookup AS (
  SELECT DISTINCT facility AS code,
         substr(piece, length(facility) + 3, length(piece) - length(facility) - 3) AS name
  FROM facilities_long
  WHERE facility IS NOT NULL AND starts_with(piece, facility || ' (') AND suffix(piece, ')')),
detail AS (
  SELECT facility, count(*) AS n_detail
  FROM (SELECT DISTINCT AppNo, section, facility FROM facilities_long WHERE facility IS NOT NULL)
  GROUP BY facility),
summary AS (
  SELECT code AS facility, count(*) AS n_summary
  FROM (SELECT DISTINCT l.code, a.AppNo, a.AllActivities
        FROM activities_long a JOIN lookup l ON {strip_qualifier('a.AllActivities')} = l.name)
  GROUP BY code)
SELECT coalesce(s.facility, d.facility) AS facility,
       coalesce(n_summary, 0)::BIGINT AS n_summary,
       coalesce(n_detail, 0)::BIGINT AS n_detail,
       coalesce(n_summary, 0) = coalesce(n_detail, 0) AS agrees
FROM summary s FULL JOIN detail d ON s.facility = d.facility"""

SINGLE_SPECIES_APPROVALS = f"WITH {SPECIES_CTE}, {SINGLE_CTE}\nSELECT AppNo, Species FROM single"

SPECIES_SECTION_EVIDENCE = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE}, {SINGLE_CTE}, {PAIRS_CTE}
SELECT Species, section, count(*)::BIGINT AS n FROM pairs GROUP BY Species, section"""

SPECIES_SECTION_ROWS = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE}, {SINGLE_CTE}, {PAIRS_CTE}
SELECT AppNo, part, section, facility, Species FROM pairs
WHERE Species IN (SELECT Species FROM pairs GROUP BY Species HAVING count(DISTINCT section) >= 2)"""

ORPHAN_APPROVALS = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE},
fa AS (SELECT DISTINCT AppNo FROM facilities_long),
sa AS (SELECT DISTINCT AppNo FROM species_long)
SELECT 'no_species' AS side, AppNo FROM fa
WHERE NOT EXISTS (SELECT 1 FROM sa WHERE sa.AppNo IS NOT DISTINCT FROM fa.AppNo)
UNION ALL
SELECT 'no_facility', AppNo FROM sa
WHERE NOT EXISTS (SELECT 1 FROM fa WHERE fa.AppNo IS NOT DISTINCT FROM sa.AppNo)"""

FACILITY_SPECIES_COUNTS = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE}, {COUNTS_CTE}
SELECT facility, section, n_without, n_with FROM fsc"""

FACILITY_EXCLUSIVITY = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE}, {COUNTS_CTE}
SELECT 'never' AS side, facility, section, n_without AS n FROM fsc WHERE n_with = 0
UNION ALL
SELECT 'always', facility, section, n_with FROM fsc WHERE n_without = 0"""

SLAUGHTERHOUSE_WITHOUT_SPECIES = f"""WITH {FACILITIES_CTE}, {SPECIES_CTE}
SELECT AppNo, part, section, facility, NULL::VARCHAR AS Species FROM facilities_long f
WHERE facility = 'SH'
  AND NOT EXISTS (SELECT 1 FROM species_long s WHERE s.AppNo IS NOT DISTINCT FROM f.AppNo)"""

SPECIES_WITHOUT_SLAUGHTERHOUSE = f"""WITH {FACILITIES_CTE}, {FLAGS_CTE},
apps AS (
  SELECT AppNo FROM facilities_long GROUP BY AppNo
  HAVING count(DISTINCT facility) + max(CASE WHEN facility IS NULL THEN 1 ELSE 0 END) = 1
     AND count(*) FILTER (WHERE facility = 'SH') = 0),
chosen AS (
  SELECT AppNo FROM apps
  WHERE EXISTS (SELECT 1 FROM species_from_flags g WHERE g.AppNo IS NOT DISTINCT FROM apps.AppNo))
SELECT f.facility, count(*)::BIGINT AS n
FROM facilities_long f JOIN chosen c ON f.AppNo IS NOT DISTINCT FROM c.AppNo
GROUP BY f.facility"""

SLAUGHTERHOUSE_SECTIONS = f"""WITH {FACILITIES_CTE}
SELECT section, count(*)::BIGINT AS n FROM facilities_long WHERE facility = 'SH' GROUP BY section"""

_PART_A = [c for c in SECTION_COLUMNS if c.startswith("PartASection")]
ROLLUP_RECONCILIATION = f"""
SELECT AppNo, len(r)::BIGINT AS n_rollup, len(s)::BIGINT AS n_sections FROM (
  SELECT {clean('AppNo')} AS AppNo,
         flatten([{', '.join(f"coalesce(string_split({clean(c)}, ', '), []::VARCHAR[])" for c in _PART_A)}]) AS s,
         coalesce(string_split({clean('PartAAllSections')}, ', '), []::VARCHAR[]) AS r
  FROM food_approvals)
WHERE list_sort(s) <> list_sort(r)"""

SPECIES_SPELLING_VARIANTS = f"""WITH {SPECIES_CTE},
c AS (
  SELECT lower(regexp_replace(Species, '{WS}+', ' ', 'g')) AS canonical, Species AS spelling, count(*) AS n
  FROM species_long GROUP BY ALL)
SELECT canonical, spelling, n::BIGINT AS n FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)"""

SPECIES_PAIR_COOCCURRENCE = f"""WITH {SPECIES_CTE},
d AS (SELECT DISTINCT AppNo, Species FROM species_long)
SELECT a.Species AS species_a, b.Species AS species_b, count(*)::BIGINT AS n
FROM d a JOIN d b ON a.AppNo IS NOT DISTINCT FROM b.AppNo AND a.Species < b.Species
GROUP BY ALL"""

_ALL_PIECES = ", ".join(f"coalesce(string_split({clean(c)}, ', '), []::VARCHAR[])" for c in SECTION_COLUMNS)
FOOD_SOURCE_QUARANTINE = f"""WITH rows AS (
  SELECT {clean('AppNo')} AS AppNo, {clean('Species')} AS sp, flatten([{_ALL_PIECES}]) AS pieces
  FROM food_approvals),
f AS (SELECT AppNo, sp, pieces, list_transform(pieces, lambda p: {facility('p')}) AS facs FROM rows),
r AS (
  SELECT AppNo, unnest([
    CASE WHEN AppNo IS NULL THEN 'missing_appno' END,
    CASE WHEN list_bool_or(list_transform(facs, lambda x: x IS NULL)) THEN 'unparsed_facility' END,
    CASE WHEN list_bool_or(list_transform(facs, lambda x: coalesce(x = 'SH', false))) AND sp IS NULL
         THEN 'slaughterhouse_without_species' END,
    CASE WHEN sp IS NOT NULL AND len(pieces) = 0 THEN 'species_without_facility' END]) AS reason
  FROM f)
SELECT AppNo, reason, count(*)::BIGINT AS n FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

SPECIES_SOURCE_DIFFERENCES = f"""WITH {SPECIES_CTE}, {FLAGS_CTE},
n AS (
  SELECT AppNo, Species AS name, 'list_only' AS side FROM species_long
  UNION ALL SELECT AppNo, species, 'flag_only' FROM species_from_flags),
c AS (SELECT DISTINCT AppNo, lower(regexp_replace(name, '{WS}', '', 'g')) AS species, side FROM n)
SELECT AppNo, species, any_value(side) AS side FROM c WHERE species <> '' GROUP BY AppNo, species HAVING count(*) = 1"""

# Source rows with their position, and list items with the place that orders them.
ROWS_CTE = "numbered AS (SELECT row_number() OVER () AS r, * FROM food_approvals)"
SPECIES_ITEMS_CTE = f"""species_items AS (
  SELECT AppNo, r, i, {utrim('cell[i]')} AS Species
  FROM (SELECT AppNo, r, cell, unnest(range(1, len(cell) + 1)) AS i
        FROM (SELECT {clean('AppNo')} AS AppNo, r, string_split({clean('Species')}, ', ') AS cell FROM numbered)))"""
FACILITY_ITEMS_CTE = f"""facility_cells AS (
  SELECT AppNo, r, header, {clean('cell')} AS cell
  FROM (UNPIVOT (SELECT {clean('AppNo')} AS AppNo, r, {', '.join(SECTION_COLUMNS)} FROM numbered)
        ON {', '.join(SECTION_COLUMNS)} INTO NAME header VALUE cell)),
facility_lists AS (
  SELECT AppNo, list(facility ORDER BY header, cell, r, i) AS facility
  FROM (SELECT *, {facility("string_split(cell, ', ')[i]")} AS facility
        FROM (SELECT *, unnest(range(1, len(string_split(cell, ', ')) + 1)) AS i FROM facility_cells WHERE cell IS NOT NULL))
  GROUP BY AppNo)"""

APPROVAL_LISTS = f"""WITH {ROWS_CTE}, {SPECIES_ITEMS_CTE}, {FACILITY_ITEMS_CTE},
s AS (SELECT AppNo, list(Species ORDER BY r, i) AS species FROM species_items GROUP BY AppNo)
SELECT s.AppNo, s.species, f.facility FROM s JOIN facility_lists f ON s.AppNo IS NOT DISTINCT FROM f.AppNo"""

FLAG_SPECIES_LISTS = f"""WITH {ROWS_CTE}, {FLAGS_CTE}, {FACILITY_ITEMS_CTE},
s AS (
  SELECT AppNo, list(species ORDER BY list_position({list(SPECIES_FLAG_COLUMNS)}, species)) AS species, 1 AS hit
  FROM species_from_flags GROUP BY AppNo),
f AS (SELECT *, 1 AS hit FROM facility_lists)
SELECT CASE WHEN s.hit IS NULL THEN f.AppNo ELSE s.AppNo END AS AppNo,
       CASE WHEN f.hit IS NULL THEN 'only_species' WHEN s.hit IS NULL THEN 'only_facility' ELSE 'both' END AS side,
       s.species, f.facility
FROM s FULL JOIN f ON s.AppNo IS NOT DISTINCT FROM f.AppNo"""

# Approved categories of each approval, with their species ids in first-seen order.
CATEGORIES_CTE = f"""{ROWS_CTE}, {SPECIES_ITEMS_CTE}, {FACILITIES_CTE},
ids AS (
  SELECT Species, 10 + row_number() OVER (ORDER BY first) AS id
  FROM (SELECT Species, min({{'r': r, 'i': i}}) AS first FROM species_items GROUP BY Species)),
approved AS (
  SELECT DISTINCT f.AppNo, f.section, f.facility, CASE WHEN f.facility = 'SH' THEN s.Species END AS Species
  FROM facilities_long f LEFT JOIN (SELECT *, 1 AS hit FROM species_items) s ON f.AppNo IS NOT DISTINCT FROM s.AppNo
  WHERE f.facility IS NOT NULL AND (f.facility <> 'SH' OR s.hit = 1)),
categories AS (
  SELECT a.*, ids.id, concat_ws(':', a.section, a.facility, coalesce(ids.id::VARCHAR, 'NA')) AS food_category
  FROM approved a LEFT JOIN ids ON a.Species = ids.Species)"""

PUBLISH_FOOD_REGISTERS = f"""WITH {CATEGORIES_CTE}
SELECT DISTINCT food_category, section AS food_section, facility AS food_activity, id::BIGINT AS food_species,
       Species AS name
FROM categories"""

# The approvals table without its key, whose values carry no meaning.
FOOD_APPROVAL_ENTRIES = f"""WITH {CATEGORIES_CTE}
SELECT DISTINCT AppNo AS approval_number, food_category FROM categories"""

_SECTION = "substr(header, 5, 1) || '-' || coalesce(nullif(regexp_extract(substr(header, 13), '([0-9A-Z]+)[A-Z]', 1), ''), 'NA')"

PUBLIC_FOOD_ESTABLISHMENTS = f"""WITH source AS (SELECT row_number() OVER () AS _row, * FROM food_approvals),
cells AS (
  SELECT _row, header, {clean('cell')} AS cell
  FROM (UNPIVOT (SELECT _row, {', '.join(SECTION_COLUMNS)} FROM source) ON {', '.join(SECTION_COLUMNS)} INTO NAME header VALUE cell)),
pieces AS (SELECT _row, header, unnest(string_split(cell, ', ')) AS piece FROM cells WHERE cell IS NOT NULL),
items AS (SELECT _row, {_SECTION} || ':' || {facility('piece')} AS item FROM pieces),
activities AS (SELECT _row, list_sort(list(DISTINCT item)) AS activities FROM items WHERE item IS NOT NULL GROUP BY _row),
judged AS (
  SELECT *, {clean('AppNo')} AS number, coalesce(lower({clean('AddressWitheld')}) <> 'no', false) AS withheld FROM source),
hidden AS (SELECT *, CASE WHEN number IS NULL THEN withheld ELSE bool_or(withheld) OVER (PARTITION BY number) END AS hide FROM judged)
SELECT DISTINCT number AS AppNo, {clean('TradingName')} AS TradingName,
       CASE WHEN NOT hide THEN nullif(concat_ws(', ', {', '.join(clean(c) for c in ('Address1', 'Address2', 'Address3', 'Town', 'County'))}), '') END AS address,
       CASE WHEN NOT hide THEN {clean('Postcode')} END AS Postcode,
       CASE WHEN NOT hide THEN {clean('X')} END AS X, CASE WHEN NOT hide THEN {clean('Y')} END AS Y,
       {clean('GeographicLocalAuthority')} AS local_authority, coalesce(activities, []) AS activities
FROM hidden LEFT JOIN activities USING (_row)
WHERE number IS NULL OR number NOT IN ('DH 003', 'MD 018')"""

# Job name -> reference SQL.
QUERIES = {
    "facilities_long": FACILITIES_LONG,
    "activities_long": ACTIVITIES_LONG,
    "species_long": SPECIES_LONG,
    "species_from_flags": SPECIES_FROM_FLAGS,
    "section_headers": SECTION_HEADERS,
    "column_domains": COLUMN_DOMAINS,
    "empty_columns": EMPTY_COLUMNS,
    "column_frequencies": COLUMN_FREQUENCIES,
    "duplicate_keys": DUPLICATE_KEYS,
    "relation_frequencies": RELATION_FREQUENCIES,
    "activity_multi_category": ACTIVITY_MULTI_CATEGORY,
    "summary_reconciliation": SUMMARY_RECONCILIATION,
    "single_species_approvals": SINGLE_SPECIES_APPROVALS,
    "species_section_evidence": SPECIES_SECTION_EVIDENCE,
    "species_section_rows": SPECIES_SECTION_ROWS,
    "orphan_approvals": ORPHAN_APPROVALS,
    "facility_species_counts": FACILITY_SPECIES_COUNTS,
    "facility_exclusivity": FACILITY_EXCLUSIVITY,
    "slaughterhouse_without_species": SLAUGHTERHOUSE_WITHOUT_SPECIES,
    "species_without_slaughterhouse": SPECIES_WITHOUT_SLAUGHTERHOUSE,
    "slaughterhouse_sections": SLAUGHTERHOUSE_SECTIONS,
    "rollup_reconciliation": ROLLUP_RECONCILIATION,
    "species_spelling_variants": SPECIES_SPELLING_VARIANTS,
    "species_pair_cooccurrence": SPECIES_PAIR_COOCCURRENCE,
    "food_source_quarantine": FOOD_SOURCE_QUARANTINE,
    "species_source_differences": SPECIES_SOURCE_DIFFERENCES,
    "approval_lists": APPROVAL_LISTS,
    "flag_species_lists": FLAG_SPECIES_LISTS,
    "publish_food_registers": PUBLISH_FOOD_REGISTERS,
    "public_food_establishments": PUBLIC_FOOD_ESTABLISHMENTS,
}

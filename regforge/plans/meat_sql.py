"""Reference SQL for the meat audit jobs, written for DuckDB.

Each constant states what one job in ``regforge.plans.meat`` returns, over
views named ``meat_audits`` and ``audit_codes``.
"""

from __future__ import annotations

from regforge.plans.food_sql import clean

# The twenty operation flag columns, RSL to Egg, in table order.
FLAG_COLUMNS = (
    "RSL", "PSL", "GHE", "RCP", "PCP", "MIN", "PRO", "MSM", "CLS", "WMA",
    "Sheep", "BSETesting", "VC", "WGP", "MPrep", "RTE", "Fish", "Wrap", "Dairy", "Egg",
)
# English month names, January to December.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
DAY_FIRST = r"^([0-9]{1,2})[^\pL\pN]+([0-9]{1,2}|[A-Za-z]+)[^\pL\pN]+([0-9]{4}|[0-9]{2})$"


def parse_day_first(x: str) -> str:
    """A DuckDB expression reading ``x`` as a day-first date, else null."""
    names = ", ".join(f"'{m}'" for m in MONTHS) + ", " + ", ".join(f"'{m[:3]}'" for m in MONTHS)
    d = f"regexp_extract({x}, '{DAY_FIRST}', 1)"
    mo = f"regexp_extract({x}, '{DAY_FIRST}', 2)"
    y = f"regexp_extract({x}, '{DAY_FIRST}', 3)"
    pos = f"coalesce(list_position([{names}], lower({mo})), 0)"
    month = f"CASE WHEN regexp_full_match({mo}, '[0-9]+') THEN {mo}::INT WHEN {pos} > 0 THEN ({pos} - 1) % 12 + 1 END"
    year = f"CASE WHEN length({y}) = 4 THEN {y}::INT WHEN {y}::INT >= 69 THEN {y}::INT + 1900 ELSE {y}::INT + 2000 END"
    iso = f"printf('%04d-%02d-%02d', {year}, {month}, {d}::INT)"
    return f"CASE WHEN regexp_matches({x}, '{DAY_FIRST}') AND ({month}) IS NOT NULL THEN try_strptime({iso}, '%Y-%m-%d')::DATE END"


_FLAGS = ", ".join(FLAG_COLUMNS)
_ANY_YES = "coalesce(" + " OR ".join(f"{clean(f)} = 'Yes'" for f in FLAG_COLUMNS) + ", false)"

TRADER_PROFILE = f"""WITH m AS (
  SELECT {clean('TradingName')} AS TradingName, {clean('Town')} AS Town,
         {clean('ApprovalNumber')} AS ApprovalNumber, {clean('Activity')} AS Activity,
         {clean('Country')} AS Country
  FROM meat_audits)
SELECT 'trader' AS "grouping", TradingName, NULL::VARCHAR AS Town, NULL::VARCHAR AS ApprovalNumber,
       NULL::VARCHAR AS Activity, NULL::VARCHAR AS Country, count(*)::BIGINT AS n FROM m GROUP BY TradingName
UNION ALL SELECT 'trader_town', TradingName, Town, NULL, NULL, NULL, count(*) FROM m GROUP BY TradingName, Town
UNION ALL SELECT 'approval', NULL, NULL, ApprovalNumber, NULL, NULL, count(*) FROM m GROUP BY ApprovalNumber
UNION ALL SELECT 'activity', NULL, NULL, NULL, Activity, NULL, count(*) FROM m GROUP BY Activity
UNION ALL SELECT 'country', NULL, NULL, NULL, NULL, Country, count(*) FROM m GROUP BY Country"""

TRADER_LOOKUP = f"""
SELECT {clean('ApprovalNumber')} AS ApprovalNumber, {clean('Activity')} AS Activity, {clean('Town')} AS Town,
       {clean('County')} AS County, {clean('Country')} AS Country, {clean('AuditDate')} AS AuditDate,
       {clean('Outcome')} AS Outcome
FROM meat_audits WHERE {clean('TradingName')} = 'Varnhold Quist Meat Group Ltd'"""

OUTCOME_SPELLING_VARIANTS = f"""
SELECT lower(spelling) AS outcome, spelling, count(*)::BIGINT AS n
FROM (SELECT {clean('Outcome')} AS spelling FROM meat_audits) WHERE spelling IS NOT NULL
GROUP BY spelling"""

FLAG_VALUE_DOMAIN = f"""
SELECT flag, value, count(*)::BIGINT AS n FROM (
  SELECT flag, {clean("nullif(v, chr(0))")} AS value
  FROM (UNPIVOT (SELECT coalesce(COLUMNS([{", ".join(repr(f) for f in FLAG_COLUMNS)}]), chr(0)) FROM meat_audits)
        ON COLUMNS(*) INTO NAME flag VALUE v))
WHERE value IS NULL OR value NOT IN ('Yes', 'No')
GROUP BY flag, value"""

ESTABLISHMENTS_WITHOUT_OPERATIONS = f"""
SELECT {clean('ApprovalNumber')} AS ApprovalNumber, count(*)::BIGINT AS n FROM meat_audits
GROUP BY 1 HAVING NOT bool_or({_ANY_YES})"""

APPROVAL_NUMBER_REUSE = f"""
SELECT ApprovalNumber, count(*)::BIGINT AS n_traders, list_sort(list(TradingName)) AS traders
FROM (SELECT DISTINCT {clean('ApprovalNumber')} AS ApprovalNumber, {clean('TradingName')} AS TradingName
      FROM meat_audits)
WHERE ApprovalNumber IS NOT NULL AND TradingName IS NOT NULL
GROUP BY ApprovalNumber HAVING count(*) >= 2"""

# Exact counts; the job's estimates must lie within 5% of these.
COLUMN_DISTINCT_EXACT = f"""
SELECT column_name, count(DISTINCT nullif(value, chr(0)))::DOUBLE AS n_distinct
FROM (UNPIVOT (SELECT coalesce({clean('COLUMNS(* EXCLUDE (ReleasedAt))')}, chr(0)),
                      coalesce(ReleasedAt::VARCHAR, chr(0)) AS ReleasedAt FROM meat_audits)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name"""

COLUMN_TOP_VALUES = f"""WITH v AS (
  SELECT column_name, value, count(*) AS n
  FROM (UNPIVOT (SELECT {clean('COLUMNS(* EXCLUDE (ReleasedAt))')} FROM meat_audits)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY ALL)
SELECT column_name, rnk::INT AS rank, value, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rnk FROM v)
WHERE rnk <= 5"""

AUDIT_DATE_QUARANTINE = f"""
SELECT ApprovalNumber, column_name, value FROM (
  UNPIVOT (SELECT {clean('ApprovalNumber')} AS ApprovalNumber, {clean('AuditDate')} AS AuditDate,
                  {clean('NextAuditDueDate')} AS NextAuditDueDate FROM meat_audits)
  ON AuditDate, NextAuditDueDate INTO NAME column_name VALUE value)
WHERE value IS NOT NULL AND ({parse_day_first('value')}) IS NULL"""

UNKNOWN_ACTIVITY_CODES = f"""
SELECT code, count(*)::BIGINT AS n FROM (
  SELECT unnest(string_split(a, ' ')) AS code FROM (SELECT {clean('Activity')} AS a FROM meat_audits)
  WHERE a IS NOT NULL)
WHERE code NOT IN ('CP', 'CS', 'SH')
GROUP BY code"""

OUTCOME_REGISTER = f"""
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST)::BIGINT AS "meat-establishment-outcome", name,
       NULL::DATE AS "start-date", NULL::DATE AS "end-date"
FROM (SELECT DISTINCT lower({clean('Outcome')}) AS name FROM meat_audits)"""

_PIECES = f"SELECT unnest(string_split({clean('Activity')}, ' ')) FROM meat_audits"

TYPE_REGISTER = f"""
SELECT row_number() OVER (ORDER BY Code)::BIGINT AS meat_establishment_type, trim(Name, ' ' || chr(9)) AS name,
       NULL::DATE AS start_date, NULL::DATE AS end_date
FROM audit_codes WHERE Field = 'Activity' AND Code IN ({_PIECES})"""

OPERATION_REGISTER = f"""
SELECT (10 + f.i)::BIGINT AS meat_establishment_operation, trim(c.Name, ' ' || chr(9)) AS name,
       NULL::DATE AS start_date, NULL::DATE AS end_date
FROM (SELECT unnest({list(FLAG_COLUMNS)}) AS code, unnest(range(1, {len(FLAG_COLUMNS) + 1})) AS i) f
LEFT JOIN audit_codes c ON c.Field = 'Operation' AND c.Code = f.code"""

AUDIT_DUE_DATES = f"""WITH m AS (
  SELECT {clean('ApprovalNumber')} AS n, {parse_day_first(clean('AuditDate'))} AS a,
         {parse_day_first(clean('NextAuditDueDate'))} AS d
  FROM meat_audits),
x AS (SELECT DISTINCT n, a, d, (SELECT min(o.a) FROM m o WHERE o.n = m.n AND o.a > m.a) AS later
      FROM m WHERE n IS NOT NULL AND a IS NOT NULL AND d IS NOT NULL)
SELECT n AS ApprovalNumber, a AS audit_date, d AS due_date, later AS next_audit_date,
       date_diff('day', d, later)::INT AS days_late FROM x"""

OPERATIONS_PER_APPROVAL = f"""WITH c AS (
  SELECT ApprovalNumber, Activity, operation FROM (
    UNPIVOT (SELECT {clean('ApprovalNumber')} AS ApprovalNumber, {clean('Activity')} AS Activity,
                    {", ".join(f"{clean(f)} AS {f}" for f in FLAG_COLUMNS)} FROM meat_audits)
    ON {_FLAGS} INTO NAME operation VALUE v) WHERE v <> 'No')
SELECT ApprovalNumber, Activity, operation,
       list(operation ORDER BY list_position({list(FLAG_COLUMNS)}, operation))
         OVER (PARTITION BY ApprovalNumber, Activity) AS operations
FROM c"""

_OPS = ", ".join(f"('{f}', {11 + i})" for i, f in enumerate(FLAG_COLUMNS))
ESTABLISHMENT_REGISTER = f"""WITH m AS (
  SELECT {clean('ApprovalNumber')} AS a, {clean('TradingName')} AS company, {clean('County')} AS la,
         {clean('Activity')} AS act, {parse_day_first(clean('AuditDate'))} AS ad,
         {clean('AuditFrequency')} AS af, lower({clean('Outcome')}) AS oc,
         {parse_day_first(clean('NextAuditDueDate'))} AS nd,
         {", ".join(f"{clean(f)} AS {f}" for f in FLAG_COLUMNS)}
  FROM meat_audits),
y AS (SELECT * EXCLUDE (flag) FROM (UNPIVOT m ON {_FLAGS} INTO NAME op VALUE flag) WHERE flag = 'Yes'),
e AS (SELECT *, unnest(CASE WHEN act IS NULL THEN [NULL::VARCHAR] ELSE string_split(act, ' ') END) AS code FROM y),
types AS (
  SELECT Code AS code, row_number() OVER (ORDER BY Code) AS id FROM audit_codes
  WHERE Field = 'Activity' AND Code IN ({_PIECES})),
ops(acronym, id) AS (VALUES {_OPS}),
outcomes AS (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS id, name
  FROM (SELECT DISTINCT lower({clean('Outcome')}) AS name FROM meat_audits)),
coded AS (
  SELECT DISTINCT e.a, e.company, t.id AS type_id, o.id AS op_id, c.id AS outcome_id, e.la, e.ad, e.af, e.nd
  FROM e LEFT JOIN types t ON e.code = t.code
         LEFT JOIN ops o ON e.op = o.acronym
         LEFT JOIN outcomes c ON e.oc IS NOT DISTINCT FROM c.name)
SELECT a AS "approved-meat-establishment", company, type_id::BIGINT AS "meat-establishment-type",
       op_id::BIGINT AS "meat-establishment-operation", outcome_id::BIGINT AS "meat-establishment-outcome",
       NULL::VARCHAR AS "local-authority", ad AS "meat-establishment-audit-date",
       af AS "meat-establishment-audit-frequency", nd AS "meat-establishment-next-audit-due-date",
       NULL::DATE AS "start-date", NULL::DATE AS "end-date"
FROM coded"""

COUNTY_LIST = f"""
SELECT DISTINCT {clean('County')} AS "local-authority" FROM meat_audits WHERE {_ANY_YES}"""

# Job name -> reference SQL.
QUERIES = {
    "trader_profile": TRADER_PROFILE,
    "trader_lookup": TRADER_LOOKUP,
    "outcome_spelling_variants": OUTCOME_SPELLING_VARIANTS,
    "flag_value_domain": FLAG_VALUE_DOMAIN,
    "establishments_without_operations": ESTABLISHMENTS_WITHOUT_OPERATIONS,
    "approval_number_reuse": APPROVAL_NUMBER_REUSE,
    "column_top_values": COLUMN_TOP_VALUES,
    "audit_date_quarantine": AUDIT_DATE_QUARANTINE,
    "unknown_activity_codes": UNKNOWN_ACTIVITY_CODES,
    "outcome_register": OUTCOME_REGISTER,
    "establishment_register": ESTABLISHMENT_REGISTER,
    "county_list": COUNTY_LIST,
    "type_register": TYPE_REGISTER,
    "operation_register": OPERATION_REGISTER,
    "audit_due_dates": AUDIT_DUE_DATES,
    "operations_per_approval": OPERATIONS_PER_APPROVAL,
}

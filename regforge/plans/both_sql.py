"""Reference SQL for the jobs over both downloads, written for DuckDB."""

from __future__ import annotations

from regforge.plans.food_sql import FACILITIES_CTE, WS, clean

AUDIT_APPROVAL_RECONCILIATION = f"""WITH {FACILITIES_CTE},
audits AS (
  SELECT DISTINCT n, code FROM (
    SELECT {clean('ApprovalNumber')} AS n, unnest(string_split({clean('Activity')}, ' ')) AS code FROM meat_audits)),
approvals AS (SELECT DISTINCT AppNo AS n, facility AS code FROM facilities_long),
pairs AS (SELECT * FROM audits UNION SELECT * FROM approvals)
SELECT n AS approval_number, code,
       EXISTS (SELECT 1 FROM audits a WHERE a.n = p.n AND a.code = p.code) AS audited,
       EXISTS (SELECT 1 FROM approvals a WHERE a.n = p.n AND a.code = p.code) AS approved
FROM pairs p WHERE n IS NOT NULL AND code IN ('CP', 'CS', 'SH')"""

# The company register without its key, whose values carry no meaning.
COMPANY_ENTRIES = f"""WITH names AS (
  SELECT {clean('TradingName')} AS name, {clean('ApprovalNumber')} AS number FROM meat_audits
  UNION SELECT {clean('TradingName')}, {clean('AppNo')} FROM food_approvals),
keyed AS (
  SELECT *, regexp_replace(trim(regexp_replace(lower(name), '{WS}+', ' ', 'g')), '(^| )limited$', '\\1ltd') AS key
  FROM names WHERE name IS NOT NULL),
spellings AS (SELECT key, name, count(DISTINCT number) AS n FROM keyed WHERE key <> '' GROUP BY key, name),
best AS (SELECT key, name FROM spellings QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, name) = 1)
SELECT name, (SELECT count(DISTINCT number) FROM keyed k WHERE k.key = b.key) AS n_approvals,
       NULL::DATE AS start_date, NULL::DATE AS end_date
FROM best b"""

ESTABLISHMENT_LOCAL_AUTHORITIES = f"""WITH audited AS (
  SELECT DISTINCT {clean('ApprovalNumber')} AS ApprovalNumber, {clean('Town')} AS Town, {clean('County')} AS County
  FROM meat_audits),
food AS (
  SELECT {clean('AppNo')} AS number, {clean('Town')} AS town, {clean('County')} AS county,
         {clean('GeographicLocalAuthority')} AS authority
  FROM food_approvals),
by_number AS (SELECT number, min(authority) AS authority FROM food GROUP BY number HAVING count(DISTINCT authority) = 1),
by_place AS (SELECT town, county, min(authority) AS authority FROM food GROUP BY town, county HAVING count(DISTINCT authority) = 1)
SELECT a.*, coalesce(n.authority, p.authority) AS local_authority,
       CASE WHEN n.authority IS NOT NULL THEN 'number' WHEN p.authority IS NOT NULL THEN 'place' END AS basis
FROM audited a LEFT JOIN by_number n ON a.ApprovalNumber = n.number
LEFT JOIN by_place p ON a.Town = p.town AND a.County IS NOT DISTINCT FROM p.county
WHERE a.ApprovalNumber IS NOT NULL"""

# Job name -> reference SQL.
QUERIES = {
    "audit_approval_reconciliation": AUDIT_APPROVAL_RECONCILIATION,
    "establishment_local_authorities": ESTABLISHMENT_LOCAL_AUTHORITIES,
}

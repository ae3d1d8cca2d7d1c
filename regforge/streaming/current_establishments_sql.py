"""Reference SQL for the list of current establishments, written for DuckDB."""

from __future__ import annotations

from regforge.plans.food_sql import clean
from regforge.plans.meat_sql import FLAG_COLUMNS, parse_day_first

_FLAGS = ", ".join(f"CASE WHEN {clean(f)} = 'Yes' THEN '{f}' END" for f in FLAG_COLUMNS)

CURRENT_ESTABLISHMENTS = f"""WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY {clean('ApprovalNumber')} ORDER BY ReleasedAt DESC NULLS LAST) AS place
  FROM meat_audits WHERE {clean('ApprovalNumber')} IS NOT NULL)
SELECT DISTINCT {', '.join(f'{clean(c)} AS {c}' for c in ('ApprovalNumber', 'TradingName', 'Town', 'County', 'Activity'))},
       list_filter([{_FLAGS}], lambda x: x IS NOT NULL) AS operations, lower({clean('Outcome')}) AS outcome,
       {parse_day_first(clean('NextAuditDueDate'))} AS next_audit_due_date, ReleasedAt::DATE AS released
FROM ranked WHERE place = 1"""

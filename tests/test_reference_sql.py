"""Every job that reference SQL can state matches it, on the small and the odd tables."""

import pytest

from regforge.plans import both, both_sql, food, food_sql, meat, meat_sql, taxonomy, taxonomy_sql
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = [
    (module, sql_module, name)
    for module, sql_module in ((food, food_sql), (meat, meat_sql), (taxonomy, taxonomy_sql), (both, both_sql))
    for name in sql_module.QUERIES
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("module, sql_module, name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_reference_sql(spark, tables, module, sql_module, name):
    path, con = tables
    got = spark_rows(getattr(module, name)(spark, path))
    want = duck_rows(con, sql_module.QUERIES[name])
    assert got == want, diff(got, want)


def test_reference_sql_finds_planted_defects(data_dir):
    con = duck(f"{data_dir}/odd")
    for sql in (food_sql.DUPLICATE_KEYS, food_sql.SLAUGHTERHOUSE_WITHOUT_SPECIES, taxonomy_sql.NOTATION_MISMATCH,
                taxonomy_sql.CONCEPT_DUPLICATES, meat_sql.AUDIT_DATE_QUARANTINE, food_sql.ROLLUP_RECONCILIATION):
        assert con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] > 0


def test_distinct_estimates_within_five_percent(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    est = {r["column_name"]: r["n_distinct"] for r in meat.column_distinct_approx(spark, path).collect()}
    exact = dict(duck(path).execute(meat_sql.COLUMN_DISTINCT_EXACT).fetchall())
    assert est.keys() == exact.keys()
    for column, n in exact.items():
        assert abs(est[column] - n) <= 0.05 * n, (column, est[column], n)

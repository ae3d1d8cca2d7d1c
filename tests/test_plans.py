"""Plan properties: no Python evaluation, no Cartesian products, narrow melts."""

import pytest

from regforge.plans import food, meat, taxonomy
from regforge.sources.tables import read_table

JOBS = [
    (food, "facilities_long"), (food, "category_register"), (food, "facility_species_counts"),
    (food, "species_pair_cooccurrence"), (food, "approval_lists"), (meat, "establishment_register"),
    (meat, "operations_per_approval"), (meat, "column_top_values"), (taxonomy, "hierarchy_parents"),
    (taxonomy, "concept_triples"), (taxonomy, "single_parent_check"),
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_or_cartesian(spark, data_dir, module, name):
    text = plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_melts_do_not_shuffle(spark, data_dir):
    src = read_table(spark, f"{data_dir}/sf0.001", "food_approvals")
    for df in (food.facilities_long_of(src), food.species_long_of(src), food.activities_long_of(src), food.species_from_flags_of(src)):
        assert "Exchange" not in plan(df)


def test_triples_of_unrepeated_concepts_do_not_shuffle(spark):
    concepts = spark.createDataFrame([(f"<u/{i}>", "a|b|a") for i in range(9)], "iri string, label string")
    triples = taxonomy.concept_triples_of(concepts, "concepts")
    assert len(triples.collect()) == 18
    assert "Exchange hashpartitioning" not in plan(triples).split("== Initial Plan ==")[0]


def test_parent_tables_read_the_links_once(spark, data_dir):
    for job in (taxonomy.hierarchy_parents, taxonomy.hierarchy_parents_optional):
        assert plan(job(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = meat.unknown_activity_codes(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Activity:string>" in text or "struct<Activity:string>" in text

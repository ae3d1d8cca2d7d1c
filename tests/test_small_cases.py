"""Small exact cases for the register jobs, on rows built here."""

from pyspark.sql import functions as F

from regforge.plans import food, meat, taxonomy
from regforge.plans.meat_sql import FLAG_COLUMNS

SECTIONS = ["PartASectionIUngulates", "PartASectionIIPoultry", "PartBSectionISprouts"]


def food_rows(spark):
    rows = [
        (1, "007", "SH (Slaughterhouse), CP (Cutting Plant)", None, None, "Ovine, Bovine"),
        (2, "K 2", "SH (Slaughterhouse)", "SH (Slaughterhouse)", None, "Ratite"),
        (3, "K 3", None, "SH (Slaughterhouse)", None, None),
        (4, "K 4", None, None, None, "Caprine"),
        (5, "K 5", None, None, "PdP (Producer)", None),
        (6, "K 5", None, None, "PdP (Producer)", None),
        (7, "K 7", "CP", None, None, None),
    ]
    df = spark.createDataFrame(rows, "n long, AppNo string, " + ", ".join(f"{s} string" for s in SECTIONS) + ", Species string")
    return df.withColumn("_ord", F.struct(F.lit("f").alias("file"), F.col("n").alias("row"))).drop("n")


def test_facilities_long(spark):
    fl = food.facilities_long_of(food_rows(spark)).collect()
    assert len(fl) == 8
    assert [r["facility"] for r in fl if r["AppNo"] == "K 7"] == [None]


def test_species_and_category_registers(spark):
    df = food_rows(spark)
    register = food.species_register_of(food.species_long_of(df, positions=True))
    assert sorted((r["food-species"], r["name"]) for r in register.collect()) == [
        (11, "Ovine"), (12, "Bovine"), (13, "Ratite"), (14, "Caprine")
    ]
    categories = food.category_register_of(food.facilities_long_of(df), food.species_long_of(df), register)
    assert [r["food-category"] for r in categories.collect()] == [
        "A-I:CP:NA", "A-I:SH:11", "A-I:SH:12", "A-I:SH:13", "A-II:SH:13", "B-I:PdP:NA"
    ]


def test_refresh_keeps_published_ids(spark):
    df = food_rows(spark)
    published = spark.createDataFrame(
        [(20, "Bovine"), (21, "Equine")], "`food-species` long, name string"
    ).withColumn("start-date", F.lit(None).cast("date")).withColumn("end-date", F.lit(None).cast("date"))
    got = dict((r["name"], r["food-species"]) for r in food.refresh_species_register(published, food.species_long_of(df, positions=True)).collect())
    assert got == {"Bovine": 20, "Equine": 21, "Ovine": 22, "Ratite": 23, "Caprine": 24}


def meat_rows(spark):
    flags = list(FLAG_COLUMNS)
    base = ["ApprovalNumber", "TradingName", "Town", "County", "Country", "Activity"]
    tail = ["AuditDate", "AuditFrequency", "Outcome", "NextAuditDueDate"]
    given = [
        ("1", "North", "SH CP", {"RSL": "Yes", "RCP": "Yes", "Egg": "No"}, "1/2/2017", "Good"),
        ("2", "South", "CS", {"RSL": "No", "RCP": "No", "Egg": "No"}, "2/2/2017", "GOOD"),
        ("3", "East", "", {"RSL": "No", "RCP": None, "Egg": "Yes"}, "31/02/2017", "Adequate"),
        ("4", "West", "XX", {"RSL": "Yes", "RCP": "No", "Egg": "No"}, "4/2/2017", None),
    ]
    rows = [
        (a, "T", "Town", county, "England", act, *[f.get(x) for x in flags], date, "12", outcome, None)
        for a, county, act, f, date, outcome in given
    ]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in base + flags + tail))


def test_outcome_and_establishment_registers(spark):
    m = meat_rows(spark)
    outcomes = meat.outcome_register_of(m)
    assert sorted((r[0], r[1]) for r in outcomes.collect()) == [(1, "adequate"), (2, "good"), (3, None)]
    # Made-up names; no audit has code GL, and no column is called SNL.
    listed = [("SH", "Activity", "Slaughter "), ("CP", "Activity", "Cutting"), ("GL", "Activity", "Larder"), ("CS", "Activity", "Store"), ("RSL", "Operation", "Red"), ("SNL", "Operation", "Snails")]
    codes = spark.createDataFrame(listed, "Code string, Field string, Name string")
    types, operations = meat.type_register_of(m, codes), meat.operation_register_of(m, codes)
    assert sorted(map(tuple, types.collect())) == [("CP", 1, "Cutting"), ("CS", 2, "Store"), ("SH", 3, "Slaughter")]
    named = {r["code"]: (r["meat_establishment_operation"], r["name"]) for r in operations.collect()}
    assert (named["RSL"], named["Egg"], len(named)) == ((11, "Red"), (30, None), 20)
    reg = meat.establishment_register_of(m, types, operations, outcomes)
    got = sorted(
        (r["approved-meat-establishment"], r["meat-establishment-type"], r["meat-establishment-operation"], r["meat-establishment-outcome"])
        for r in reg.collect()
    )
    assert got == sorted([("1", 1, 11, 2), ("1", 1, 14, 2), ("1", 3, 11, 2), ("1", 3, 14, 2), ("3", None, 30, 1), ("4", None, 11, 3)], key=str)
    assert all(r["local-authority"] is None for r in reg.collect())
    dates = {r["approved-meat-establishment"]: r["meat-establishment-audit-date"] for r in reg.collect()}
    assert dates["3"] is None and str(dates["1"]) == "2017-02-01"


def test_parents_in_every_hierarchy(spark):
    concepts = spark.createDataFrame([("<u/A1>",), ("<u/A2>",), ("<u/A3>",), (None,)], "iri string")
    links = [(h, "A1", "P1") for h in taxonomy.HIERARCHIES] + [("biomo", "A1", "P2"), ("biomo", "A1", "P2"), ("expo", "A2", "P3"), ("pest", "A2", None), ("pest", None, "P4")]
    links = spark.createDataFrame(links, "hierarchy string, notation string, parent_notation string")
    placed = [("A1", first, "P1", "P1", "P1", "P1", "P1") for first in ("P1", "P2")]
    rest = [("A2", None, None, "P3", None, None, None), ("A3", None, None, None, None, None, None)]
    assert sorted(map(tuple, taxonomy.hierarchy_parents_of(concepts, links).collect())) == placed
    assert sorted(map(tuple, taxonomy.hierarchy_parents_of(concepts, links, required=False).collect())) == placed + rest


def test_triples_are_distinct_across_rows(spark):
    rows = [
        ("<u/a>", "'x'@en|'x'@en|y", "p:q"), ("<u/b>", "y", "p:q"), ("u/b", "y|z", None), ("<u/b>", "y", "p:q"),
        (None, "y", ""), ("NA", "y| ", None), ("<u/c>", None, "NA"),
    ]
    got = taxonomy.concept_triples_of(spark.createDataFrame(rows, "iri string, label string, kind string"), "t").collect()
    wanted = [
        ("u/a", "label", "literal", "x", "en"), ("u/a", "label", "text", "y", None), ("u/a", "kind", "name", "p:q", None),
        ("u/b", "label", "text", "y", None), ("u/b", "label", "text", "z", None), ("u/b", "kind", "name", "p:q", None),
        (None, "label", "text", "y", None),
    ]
    assert sorted(map(tuple, got), key=str) == sorted((("t", *row) for row in wanted), key=str)


def test_published_register_reads_back(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    register = food.category_register(spark, base)
    wanted = [tuple(None if v is None else str(v) for v in r) for r in register.collect()]
    published = food.publish_category_register(spark, base, str(tmp_path))
    assert published.columns == register.columns
    assert sorted(map(tuple, published.collect()), key=str) == sorted(wanted, key=str)


def test_allergen_register_pre_order(spark):
    rows = [
        ("<u/apple>", "'Apple'@en", "<u/fruit>"),
        ("<u/dairy>", "'Dairy'@en", None),
        ("<u/fruit>", "'Fruit'@en", None),
        ("<u/grain>", "'Grain'@en", ""),
        ("<u/pear>", "'Pear'@en", "<u/fruit>"),
    ]
    df = spark.createDataFrame(rows, "iri string, skos_pref_label string, skos_broader string")
    got = sorted((r["allergen"], r["name"], r["allergen-group"]) for r in taxonomy.allergen_register_of(df).collect())
    assert got == [(11, "Dairy", None), (12, "Fruit", None), (13, "Apple", 12), (14, "Pear", 12), (15, "Grain", None)]

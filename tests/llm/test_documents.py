"""Operators on documents, on small invented rows and against plain computations."""

import random

import pytest
from pyspark.sql import functions as F

from regforge.llm.leaks import find_leaks
from regforge.llm.mixing import draw, mix
from regforge.llm.quality import keep_good
from regforge.llm.repeats import repeated_passages
from regforge.llm.similar import near_duplicates
from regforge.llm.templates import drop_recurring

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty and very long texts, null ids and sources, and a repeated row."""
    long = " ".join(prose(1, 30_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, "one", None), (None, "two words", "b"), (5, long, "b"), (6, long.upper(), "b"), (7, "x y z", "a"), (7, "x y z", "a")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def small_tasks(spark):
    """Many partitions and small batches, as in large tables."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passage_is_found_between_its_words(spark):
    shared = prose(0, 60)
    rows = [(i, " ".join([*prose(10 + i, 40 + i), *shared, *prose(20 + i, 30)]), "s") for i in range(3)]
    rows += [(9, " ".join([*prose(40, 30), *shared[:30], *prose(41, 90)]), "s"), (10, " ".join(prose(42, 70) * 3), "s")]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["start"], r["stop"]) for r in found) == [(i, 40 + i, 100 + i) for i in range(3)]


def test_one_copy_of_a_passage_in_many_documents_stays(spark, small_tasks):
    shared = prose(0, 51)
    rows = [(i, " ".join([*prose(100 + i, 30), *shared, *prose(900 + i, 30)]), "s") for i in range(300)]
    found = {r["doc_id"]: r["other_doc_id"] for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 300 and [i for i, other in found.items() if other > i] == [0]


def test_repeated_passages_equal_brute_force(spark, small_tasks):
    """Passages planted in many documents over many partitions, against all runs of 50 words."""
    rng = random.Random(8)
    passages = [prose(i, 70) for i in range(25)]
    words = {}
    for i in range(400):
        chosen = rng.sample(passages, rng.choice([0, 1, 1, 2]))
        words[i] = [w for p in chosen for w in (*prose(1000 * i + len(p), rng.randint(0, 30)), *p)] + prose(7000 + i, 40)
    holders: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            holders.setdefault(tuple(w[k : k + 50]), []).append((i, k))
    later = {(i, k + j) for found in holders.values() for i, k in found if i > found[0][0] for j in range(50)}
    docs = spark.createDataFrame([(i, " ".join(w), "s") for i, w in words.items()], SCHEMA)
    got = repeated_passages(docs).collect()
    gone = {(r["doc_id"], k) for r in got if r["other_doc_id"] < r["doc_id"] for k in range(r["start"], r["stop"])}
    assert len(later) > 10_000 and gone == later


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    assert sorted((r["doc_id"], r["n_words"], r["other_doc_id"]) for r in repeated_passages(odd_docs).collect()) == [(5, 30_000, 6), (6, 30_000, 5)]
    assert repeated_passages(no_docs).count() == 0
    with pytest.raises(ValueError, match="min_words"):
        repeated_passages(no_docs, min_words=15)


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = prose(group, 80)
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(80)] = "changed"
            texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(76)} for w in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    docs = spark.createDataFrame([(i, " ".join(w), "s") for i, w in enumerate(texts)], SCHEMA)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(parent))


def test_near_duplicates_of_odd_rows(odd_docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(odd_docs).collect()}
    assert got[1] == (0, 1) and got[2] == (0, 2) and got[3] == (1, 3) and got[6][1] == 5 and None not in got


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 50), f"s{i % 4}") for i in range(4000)]
    taken = draw(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("target"), F.max(F.col("taken") / F.col("size")).alias("most"))
    for r in taken.collect():
        assert abs(r["n"] - r["target"]) < 0.03 * r["target"] and r["most"] <= 3


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert {r["doc_id"]: r["size"] for r in draw(odd_docs).collect() if r["doc_id"] in (1, 2)} == {1: 0, 2: 0}
    assert mix(no_docs).count() == 0
    clashing = mix(odd_docs.withColumn("_id", F.lit(1)).withColumn("_copies", F.lit(2)))
    assert {tuple(r) for r in clashing.select("_id", "_copies").collect()} == {(1, 2)}


def test_benchmark_item_is_found_despite_an_edit(spark, odd_docs):
    item = prose(7, 40)
    edited = [*item[:20], "other", *item[21:]]
    rows = [(1, " ".join([*prose(1, 90), *item, *prose(2, 50)]), "s"), (2, " ".join([*prose(3, 33), *edited]), "s"), (3, " ".join(prose(4, 300)), "s")]
    bench = spark.createDataFrame([(4, " ".join(item)), (5, None), (None, "x"), (6, "too short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(rows, SCHEMA), bench).collect()) == [(1, 4), (2, 4)]
    assert find_leaks(odd_docs, bench).count() == 0
    assert find_leaks(odd_docs, bench.limit(0)).count() == 0


def test_edited_benchmark_items_equal_brute_force(spark):
    rng, items, docs, wanted = random.Random(11), [], [], set()
    for i in range(400):
        item = prose(1000 + i, rng.randint(16, 200))
        edited = list(item)
        for _ in range(rng.randint(1, 1 + len(item) // 25)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 2)
        shingles, there = ({tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (item, edited))
        if 100 * len(shingles & there) >= 80 * len(shingles):
            wanted.add((i, i))
        items.append((i, " ".join(item)))
        docs.append((i, " ".join([*prose(5000 + i, rng.randint(0, 90)), *edited, *prose(9000 + i, 40)]), "s"))
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert len(wanted) > 200 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted


def test_recurring_template_goes_and_the_rest_stays(spark, odd_docs, no_docs):
    rows = [(i, "\n".join([" ".join(prose(i, 30)), f"Copyright notice of {2000 + i} by nobody"]), "s") for i in range(20)]
    kept = {r["doc_id"]: r["text"] for r in drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text.split("\n")[0] for i, text, _ in rows}
    assert sorted(map(str, drop_recurring(odd_docs).select("text").collect())) == sorted(map(str, odd_docs.select("text").collect()))
    assert drop_recurring(no_docs).count() == 0


def test_the_rarer_of_two_notices_in_a_leaf_goes_too(spark):
    # Made-up notices with as many tokens and the same leading ones; a name varies.
    notices = ["All rights reserved by {} and no part may be copied or sold", "All rights reserved for {} who grants free use to any reader"]
    rows = [(i, "\n".join([" ".join(prose(i, 40)), notices[i % 3 == 0].format(prose(500 + i, 1)[0])]), "s") for i in range(60)]
    kept = {r["doc_id"]: r["text"] for r in drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text.split("\n")[0] for i, text, _ in rows}


def test_copied_documents_lose_their_notice_only(spark):
    notice = "Licensed to all readers"
    rows = [(i, "\n".join([" ".join(prose(max(i, 20), 30)), " ".join(prose(99 + max(i, 20), 30)), notice]), "s") for i in range(40)]
    kept = {r["doc_id"]: r["text"] for r in drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {i: text.removesuffix("\n" + notice) for i, text, _ in rows}


def test_quality_on_held_out_documents(spark, odd_docs):
    good, bad = prose(1, 300), prose(2, 300)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(bad if i % 5 == 0 else good, k=60)), "s") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 1000)], "doc_id long, quality int, toxic int")
    judged = keep_good(spark.createDataFrame(rows, SCHEMA), labels).where("doc_id >= 1000").collect()
    assert sum(r["kept"] == (r["doc_id"] % 5 > 0) for r in judged) >= 0.97 * len(judged)
    assert keep_good(odd_docs, labels.limit(0)).where("kept").count() == odd_docs.count()


def test_short_pages_and_edited_copies_lose_their_notice_too(spark):
    # Made-up pages: ordinary ones, short ones that are mostly notice, and one text copied with edits.
    notice = "All of this page may be read by anyone who wants to, but it may not be sold or printed"
    ordinary = {i: " ".join(prose(i, 40)) for i in range(30)}
    short = {i: " ".join(prose(i, 3)) for i in range(30, 40)}
    lines = [" ".join(prose(900 + k, 12)) for k in range(9)]
    copies = {i: "\n".join([*lines[: i % 9], " ".join(prose(i, 12)), *lines[i % 9 + 1 :]]) for i in range(40, 80)}
    texts = ordinary | short | copies
    rows = [(i, f"{text}\n{notice}", "s", 0, 0) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA + ", _id int, _lost int")
    dropped = drop_recurring(docs)
    assert {r["doc_id"]: r["text"] for r in dropped.collect()} == texts and dropped.columns == [*docs.columns, "n_dropped"]

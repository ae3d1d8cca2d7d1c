"""The corpus pipeline on a small corpus that is made up for the test."""

import random

import corpus_pipeline

# Words of good and of bad documents.
GOOD, BAD = ([f"{kind}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)] for kind in ("w", "z"))
NOTICE = "Printed with the kind permission of nobody at all"


def test_pipeline_drops_what_is_planted(spark, tmp_path):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(BAD if i % 5 == 0 else GOOD, k=80)) for i in range(600)}
    item = " ".join(rng.choices(GOOD, k=40))
    copies, leaks = [601, 602, 603], [611, 612]
    texts |= {i: texts[1] for i in copies} | {i: f"{texts[i - 600]} {item}" for i in leaks}
    rows = [(i, f"{t}\n{NOTICE}", "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 5 > 0), 0) for i in range(500)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in texts if i % 5 and i not in copies and i not in leaks}
    assert len(clean & kept.keys()) > 0.5 * len(clean), "sources are mixed to weights, so some clean documents go"
    assert len(kept.keys() - clean) <= 0.02 * len(texts) and not kept.keys() & {*copies, *leaks}
    assert all(text == texts[i] for i, text in kept.items())

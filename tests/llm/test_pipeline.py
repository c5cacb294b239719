import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    # Invented texts; the insult marks the made-up toxic rows.
    text = lambda seed, n=60: " ".join(f"w{(seed * 7919 + k * k * 31) % 5000}" for k in range(n))
    rows = [(i, text(i) + (" idiot" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(1000, text(1)), (1001, text(3) + " more"), (1002, "ask a.b@c.de for " + text(777)), (1003, text(888) + " " + text(999, 30)), (1004, None), (1004, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(0, text(999, 30))], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    left, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, scratch_dir)
        left.write.parquet(os.path.join(scratch_dir, name.replace(" ", "-")))
        left = spark.read.parquet(os.path.join(scratch_dir, name.replace(" ", "-")))
        seen[name] = sorted(r[0] for r in left.select("doc_id").collect())
        if name != "packing":
            assert left.dtypes == docs.dtypes
    clean = [i for i in range(200) if i % 5]
    assert seen["toxicity"] == clean + [1000, 1001, 1002, 1003, 1004, 1004]
    assert seen["near-duplicates"] == clean + [1002, 1003, 1004]
    assert seen["benchmark decontamination"] == seen["packing"] == clean + [1002, 1004]
    text = spark.read.parquet(os.path.join(scratch_dir, "personal-data")).where("doc_id = 1002").first()
    assert text.text.startswith("ask <email> for w") and text.n_chars == len(text.text)

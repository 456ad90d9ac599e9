"""The label model on votes of known quality, and scores on documents held out from learning."""

import numpy as np
from pyspark.sql import functions as F

from skillscope.llm import toxicity
from skillscope.llm.queries import toxicity_scores

DOCS, LABELS = "doc_id long, text string, score string, toxic string", "doc_id long, toxic int, text string"


def test_label_model_recovers_labels_from_noisy_and_repeated_voters():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    own = np.array([rng.random(4000) < np.where(truth, 0.7, 0.05) for _ in range(6)])
    noise = rng.random(4000) < 0.3
    votes = np.where(np.vstack([own, [noise] * 3]).T, 1, -1)  # three voters that copy one meaningless vote
    assert ((toxicity.agreed_labels(votes) >= 0.5) == truth).mean() > 0.95


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    r = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
                   F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert r[0] > 0.95 and r[1] > 0.85 and r[2] < 0.03


def test_nulls_repeats_and_clashing_columns(spark):
    # Made-up texts: "wretched" marks the toxic ones.
    docs = [(i, f"plain words number {i} " + "wretched fool " * (i % 4 == 0), "x", "y") for i in range(200)]
    docs += [(500, None, None, None), (501, "", "x", "y"), (None, "wretched", "x", "y"), (1, docs[1][1], "x", "y")]
    labels = [(i, int(i % 4 == 0), "z") for i in range(150)] + [(7, None, "z"), (None, 1, "z"), (3, 0, "z")]
    frame = spark.createDataFrame(docs, DOCS)
    model = toxicity.fit(frame, spark.createDataFrame(labels, LABELS))
    rows = frame.select("doc_id", "text", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert len(rows) == len(docs) and all((r.s >= 0.5) == ("wretched" in (r.text or "")) for r in rows)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "text", "x", "y")], DOCS)
    model = toxicity.fit(docs, none)
    assert docs.select(toxicity.score(F.col("text"), model)).first()[0] < 0.01
    assert toxicity.fit(docs.limit(0), none).weights == {}

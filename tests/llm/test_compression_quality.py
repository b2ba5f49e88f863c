"""Quality scores from compression, on invented texts and on held-out documents."""

from __future__ import annotations

import os
import pickle
import random

import numpy as np
import pyarrow as pa
from corpus import text
from pyspark.sql import functions as F

from songlens.llm import compression_quality as cq


def _shouting(seed: int, n: int) -> str:
    """Made-up low-quality text: capitals and runs of symbols."""
    rng = random.Random(seed)
    return " ".join(w.upper() + rng.choice(["!!", "%%%", "###"]) for w in text(seed, n).split())


def test_good_and_bad_texts_are_told_apart_at_any_length(spark, docs, no_docs):
    rows = [(i, text(i, 120) if i % 2 else _shouting(i, 120)) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    model = cq.train_quality(corpus, labels)
    score = {r.doc_id: r.score for r in cq.score_quality(corpus, model).collect()}
    assert all((score[i] > 0.5) == (i % 2 == 1) for i in range(300, 400))
    long = spark.createDataFrame([(1, text(901, 40_000)), (2, _shouting(902, 40_000)), (2, _shouting(902, 40_000))], "doc_id long, text string")
    assert sorted((r.doc_id, r.score > 0.5) for r in cq.score_quality(long, model).collect()) == [(1, True), (2, False), (2, False)]
    odd = {r.doc_id: r.score for r in cq.score_quality(docs, model).collect()}
    assert len(odd) == docs.count() and odd[1] == odd[2] and odd[4] == odd[5] and all(0 <= s <= 1 for s in odd.values())
    assert cq.score_quality(no_docs, model).count() == 0


def test_a_model_without_labels_scores_one_half(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in cq.score_quality(docs, cq.train_quality(docs, labels)).collect()} == {0.5}
    one_sided = cq.train_quality(docs, spark.createDataFrame([(4, 1), (7, 1), (9, 1)], "doc_id long, quality int"))
    assert all(0 < r.score < 1 for r in cq.score_quality(docs, one_sided).collect())


def test_a_model_survives_the_way_to_other_processes():
    pieces = [[f"{w} {text(i, 12)}".encode() for i in range(300)] for w in ("bad", "good")]
    model = cq.CompressionModel(*map(cq.build_dictionary, pieces), 30.0, 0.5)
    texts = pa.array([text(5, 50), None, ""])
    assert np.array_equal(model.score(texts), pickle.loads(pickle.dumps(model)).score(texts))


def test_held_out_documents_are_judged_well(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = cq.quality_scores(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    found = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.94
    assert found.loc[found["quality"] == 1, "predicted"].mean() > 0.97
    assert found.loc[found["quality"] == 0, "predicted"].mean() < 0.35

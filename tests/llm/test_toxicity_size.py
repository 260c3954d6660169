"""What learning toxicity leaves on the disks and moves between tasks."""

from __future__ import annotations

import os

import numpy as np

from claimlake.llm import toxicity
from claimlake.llm.labelled import training_texts


def test_a_pass_leaves_no_copy_of_the_model(spark):
    # Texts made up for the test.
    texts = spark.createDataFrame([("a kind word", 0, "en"), ("an awful word", 1, "en")], "text string, label int, lang string")
    total = np.array([1, 1])
    model = toxicity._new_model(np.zeros((2, 2, 1 << toxicity.HASH_BITS)), total)
    folder = spark.sparkContext._temp_dir
    before = {f: os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)}
    toxicity._averaged_pass(texts, model, toxicity._no_gradients(model), total, 0, 0.1)
    after = {f: os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)}
    assert sum(after.values()) - sum(before.values()) < model.tables[0].nbytes


def test_texts_without_a_label_are_not_shuffled(spark):
    documents = spark.createDataFrame([(i, "made up", "en") for i in range(20)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = training_texts(documents, labels, "toxic")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from snaptide.llm.datasets import load
from snaptide.llm.quality import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    train_quality_model,
)
from snaptide.llm.quality_signals import ABSTAIN, BAD, GOOD
from tests.llm.corpus import documents, generate_text, words
from tests.support import assert_same_rows


def junk(seed):
    """Generate deliberately low-quality text for tests."""
    sampled_words = words(random.Random(seed).randint(40, 150), seed)
    if seed % 3 == 0:
        return " ".join(f"{word.upper()}!!!" for word in sampled_words)
    if seed % 3 == 1:
        return " > ".join(sampled_words)
    return " ".join(word for word in sampled_words[:6] for _ in range(20))


def test_label_model_recovers_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.9, 0.95, 0.6, 0.85])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.6, 0.8])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random((100_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = load(spark, str(data_dir), "documents")
    is_held_out = col("doc_id") % 2 == 0
    scored_df = score_quality(
        docs.filter(is_held_out), train_quality_model(docs.filter(~is_held_out))
    )
    labeled_df = scored_df.join(load(spark, str(data_dir), "labels"), "doc_id")
    acceptance_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("accepted").cast("int"))).collect()
    )
    assert acceptance_rates[1] >= 0.99
    assert acceptance_rates[0] <= 0.1


def test_model_trained_on_capped_sample_handles_edge_case_rows(spark):
    good_rows = [(doc_id, generate_text(30 + doc_id, doc_id)) for doc_id in range(240)]
    good_rows += [
        (None, generate_text(80, 999)),
        good_rows[0],
        (0, generate_text(200_000, 998)),
        (500, "Thank you."),
    ]
    bad_rows = [
        *((1000 + seed, junk(seed)) for seed in range(60)),
        (2000, None),
        (2001, ""),
        (None, " \n"),
    ]
    docs = documents(spark, good_rows + bad_rows)
    model = train_quality_model(docs, max_training_docs=150)
    assert model.training_docs == 150
    assert_same_rows(drop_low_quality(docs, model), good_rows)


@pytest.mark.parametrize(
    "length", [60, 2], ids=["with votes", "too short for any vote"]
)
def test_keeps_all_documents_in_clean_corpus(spark, length):
    rows = [
        (doc_id, generate_text(1 + doc_id % length, doc_id)) for doc_id in range(120)
    ]
    model = train_quality_model(documents(spark, rows))
    assert model.training_docs == len({text for _, text in rows})
    assert_same_rows(drop_low_quality(documents(spark, rows), model), rows)

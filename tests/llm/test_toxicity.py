"""Test that the toxicity model detects synthetic toxic phrases in unseen texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathspan.llm.queries import read_table, toxicity_scores
from pathspan.llm.toxicity import Ftrl, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_text

LABELS = "doc_id bigint, toxic int"


def generate_labeled_text(rng: random.Random, index: int) -> tuple[str, int]:
    """Return a text and its label: 1 if it contains a toxic unigram, bigram or skip-gram.

    Every text also contains the bigram and skip-gram words in isolation, where they are not toxic.
    """
    toxic_phrases = {
        0: "Blorf!",
        1: "utter turnip",
        2: f"go {generate_text(rng, 1)} away",
    }
    distractors = [
        f"{word} {generate_text(rng, 4)}" for word in ("away", "turnip", "go", "utter")
    ]
    return " ".join(
        [*distractors, toxic_phrases.get(index % 15, ""), generate_text(rng, 30)]
    ), int(index % 15 in toxic_phrases)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts, labels = zip(*[generate_labeled_text(rng, index) for index in range(900)])
    label_rows = [*enumerate(labels), (0, 1), (None, 1), (5, None), (10**6, 1)]
    return fit_toxicity(documents(spark, texts), make_df(spark, label_rows, LABELS))


def test_sparse_model_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts, labels = zip(*[generate_labeled_text(rng, index) for index in range(300)])
    scores = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert tuple(row.predicted for row in scores) == labels
    assert 3 <= len(model.features) <= 10


def test_drop_toxic_scans_full_text_and_keeps_edge_cases(spark, model):
    long_text = generate_text(random.Random(3), 100_000)
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, "utter", "turnip", long_text + " «BLORF»"],
        parts=1,
    )
    filtered_df = drop_toxic(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS) + 3)] * 2
    )


def test_regularization_zeroes_uninformative_weight():
    labels = np.arange(400) % 2
    examples = [
        np.array([0] * label + [1] * (index < 2), int)
        for index, label in enumerate(labels)
    ]
    signal_weight, noise_weight, bias = Ftrl().fit(examples, labels, 2)
    assert signal_weight > -bias > 0 == noise_weight


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, ["blorf"])
    untrained_model = fit_toxicity(docs, make_df(spark, [], LABELS))
    assert score_toxicity(docs, untrained_model).first().predicted == 0
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    scores_df = toxicity_scores(spark, medium_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert (
        labeled_df.agg(
            F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
        ).first()[0]
        > 0.95
    )

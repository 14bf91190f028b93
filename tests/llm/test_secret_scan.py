"""Tests for pattern-based and model-based secret detection. All credentials are synthetic."""

import random
import string

import pytest

from pathspan.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    labelled_samples,
    redact_secrets,
)
from pathspan.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

IDENTIFIERS = """getUserAccountSettings max_retry_count_per_host internationalization
    DEFAULT_CONNECTION_TIMEOUT AbstractSingletonProxyFactoryBean src/main/resources/application
    release-notes-2024-03-15 convertUtf8ToUtf16String 4845-1681-1440-7329 +49-170-555-0100-22
    Donaudampfschifffahrtsgesellschaft -------------------- org/licenses/LICENSE-2""".split()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_secret_model(labelled_samples(read_table(spark, small_dir, "documents")))


def spans(spark, texts: list, model) -> list[list[tuple]]:
    rows = sorted(find_secrets(documents(spark, texts), model).collect())
    return [list(map(tuple, row.spans)) for row in rows]


def test_fixed_patterns_match_expected_spans(spark):
    untrained_model = fit_secret_model(labelled_samples(documents(spark, [])))
    cases = {
        '😀é API_Key\' :  "abcdefghijkl"': [("assign", 16, 28)],
        "token=abcdefghijk": [],
        # The first match is rejected, but has already consumed the second keyword.
        "token=secret: abcdefghijklmnop": [],
        "to\u212aen=abcdefghijklmnop": [],
        "AKIA" + "Z" * 13 + " xAKIA" + "Z" * 14: [("access", 19, 37)],
        "0" * 15 + " passwd=" + "0a" * 8: [("assign", 23, 39), ("hex", 23, 39)],
        "word " * 100_000 + "f" * 16: [("hex", 500_000, 500_016)],
    }
    assert spans(spark, list(cases), untrained_model) == list(cases.values())
    assert spans(spark, [], untrained_model) == []


def test_models_detect_random_strings_and_ignore_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + string.digits, string.digits + "ABCDEF"]
    keys = [
        "".join(rng.choices(a, k=rng.randint(24, 48)))
        for a in alphabets
        for _ in range(60)
    ]
    detected_spans = spans(spark, [f"é😀 see {key}." for key in keys], model)
    assert sum(
        ("random", 7, 7 + len(key)) in doc_spans
        for key, doc_spans in zip(keys, detected_spans)
    ) >= 0.97 * len(keys)
    benign_texts = [*IDENTIFIERS, *EDGE_CASE_TEXTS]
    assert [
        text[:40]
        for text, doc_spans in zip(benign_texts, spans(spark, benign_texts, model))
        if doc_spans
    ] == []


def test_redaction_masks_overlapping_spans_once(spark, model):
    texts = [
        None,
        "",
        "plain",
        "é token=" + "0a" * 10 + "XY and q7Zk2Lw9XbT4mNv8RcY1pHs6 end",
    ]
    docs_df = documents(spark, texts)
    redacted_df = redact_secrets(docs_df, model, "#")
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *texts[:3],
        "é token=# and # end",
    ]

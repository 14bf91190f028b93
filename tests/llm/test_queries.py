"""Tests for the built-in corpus queries on sample tables, against SQL and Python references."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from pathspan.llm import queries
from pathspan.llm.__main__ import main
from pathspan.llm.curriculum import mix_sources, plan_mix, assign_schedules_round_robin
from pathspan.plain_sql import load_query_sql
from pathspan.sources.inputs import input_path
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents
from tests.test_recovery import losing_the_executor


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.near_duplicate_embeddings]
)
def test_near_duplicate_queries_match_sql_after_executor_loss(spark, medium_dir, query):
    with losing_the_executor(spark) as executor_losses:
        assert_matches_sql(query(spark, medium_dir), load_query_sql(query), medium_dir)
    assert executor_losses


def test_source_mix_meets_targets_and_is_unaffected_by_executor_loss(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    for _, target, sampled_words in (
        mix_df.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.05)
    with losing_the_executor(spark) as executor_losses:
        rerun_rows = queries.source_mix(spark, medium_dir).collect()
    assert executor_losses
    assert_same_rows(rerun_rows, mix_df.collect())


def test_source_mix_reports_training_stream_order(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    schedules_df = assign_schedules_round_robin(docs_df, queries.SOURCE_SCHEDULES)
    stream_rows = mix_sources(docs_df, schedules_df).collect()
    rows = queries.source_mix(spark, small_dir).collect()
    ranked_docs = sorted((rank, row.doc_id) for row in rows for rank in row.places)
    assert ranked_docs == list(enumerate((row.doc_id for row in stream_rows), 1))
    positions = [
        position
        for _, position in sorted(
            pair for row in rows for pair in zip(row.places, row.positions)
        )
    ]
    assert positions == sorted(positions)
    plan_rows = plan_mix(docs_df, schedules_df).collect()
    assert sorted(row[:-1] for row in rows) == sorted(map(tuple, plan_rows))


def test_secret_findings_match_reference_regexes_without_flagging_plain_words(
    spark, medium_dir
):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    text_by_id = dict(
        queries.read_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    for row in queries.secret_findings(spark, medium_dir).collect():
        text = text_by_id.pop(row.doc_id)
        expected_spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        assert row[1:4] == tuple(
            sum(span[1] == rule_index for span in expected_spans)
            for rule_index in range(3)
        )
        assert (
            row.base_sha256
            == sha256(",".join(s for *_, s in expected_spans).encode()).hexdigest()
        )
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not text[int(start) : int(end)].isalpha()
    assert not text_by_id


def test_assignment_span_starts_at_keyword(spark, folder):
    # These credentials are synthetic test data.
    texts = ["é passwd=" + "0a" * 8, "password = abcdefghijk", None]
    documents(spark, texts).write.parquet(input_path(folder, "documents"))
    rows = sorted(queries.secret_findings(spark, folder).collect())
    expected_spans = ["assign:2:25,hex:9:25", "", ""]
    assert [row.spans for row in rows] == expected_spans
    assert [row.base_sha256 for row in rows] == [
        sha256(s.encode()).hexdigest() for s in expected_spans
    ]
    assert [row[1:4] for row in rows] == [(1, 0, 1), (0, 0, 0), (0, 0, 0)]


def test_job_runs_from_cli(spark, small_dir, folder):
    main(["fingerprints", small_dir, f"{folder}/out"])
    documents = pq.read_table(input_path(small_dir, "documents"))
    assert len(pq.read_table(f"{folder}/out")) == len(documents)

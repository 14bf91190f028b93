"""Tests for each pipeline stage on a small corpus. The toxic term and credential are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from pathspan.llm import packing
from pathspan.llm.queries import read_table
from pathspan.sources.inputs import input_path
from pathspan.workspace import materialize_to_parquet
from tests.llm.corpus import replace_random_words, make_df, generate_text

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, data_dir: str, rows: list[tuple], labels: list[tuple]) -> None:
    make_df(spark, rows, DOCUMENTS).write.parquet(input_path(data_dir, "documents"))
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        input_path(data_dir, "labels")
    )


def test_stages_filter_deduplicate_redact_mix_and_pack(spark, folder):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 120) + " blorf" * (doc_id % 10 == 0) for doc_id in range(300)
    ]
    texts += [
        texts[1],
        replace_random_words(rng, texts[2], 1),
        "password = hunter2hunter2 é",
        None,
        "",
    ]
    rows = [
        (n, text, "en", "abb"[n % 3], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "no id", None, None, None)]
    write_corpus(spark, folder, rows, [(n, int(n % 10 == 0)) for n in range(200)])

    docs_df = read_table(spark, folder, "documents")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = (
        Counter(r.doc_id for r in output) for output in stage_outputs
    )

    assert Counter(row[0] for row in rows) - filtered == Counter(range(0, 300, 10))
    assert (
        filtered - deduplicated == Counter([5, 300, 301]) and redacted == deduplicated
    )
    changed = {
        (row.text, row.n_chars) for row in set(stage_outputs[2]) - set(stage_outputs[1])
    }
    assert changed == {("password = [SECRET] é", 21), ("no id", 5)}
    source_counts = Counter(row.source for row in stage_outputs[3])
    assert abs(source_counts["a"] / source_counts["b"] - 5 / 2) < 0.1
    assert packed == mixed and max(mixed.values()) == 3
    assert min(chunk.position for chunk in stage_outputs[4]) == 0


@pytest.mark.parametrize(("files", "is_stored"), [(1, True), (7, True), (3, False)])
def test_packing_preserves_positions_and_groups_nearby_rows(
    spark, monkeypatch, files, is_stored
):
    monkeypatch.setattr(packing, "_STREAM_DOCUMENTS", 50)
    ids_df = spark.range(0, 200, numPartitions=files)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", "repeat('ka lo ', int(id * 37 % 90)) AS text"
    )
    mixed_df = materialize_to_parquet(docs_df, "mix") if is_stored else docs_df
    chunks = corpus_pipeline.pack_sequences(spark, mixed_df, "").collect()
    assert sorted((c.position, c.doc_id) for c in chunks) == [
        (n, n) for n in range(200)
    ]
    sequence_ranges = {(c.sequence_id, c.position // 50) for c in chunks}
    assert len(sequence_ranges) == len({c.sequence_id for c in chunks}) < 50


def test_empty_corpus_produces_no_sequences(spark, folder):
    write_corpus(spark, folder, [], [])
    corpus_pipeline.main([folder, f"{folder}/out"])
    output_df = spark.read.parquet(f"{folder}/out")
    assert output_df.collect() == [] and "offsets" in output_df.columns

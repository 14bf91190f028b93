"""Queries that run the operators with standard parameters on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.llm.chat import format_chats
from pathspan.llm.curriculum import build_mix, assign_schedules_round_robin
from pathspan.llm.embeddings import embedding_duplicates
from pathspan.llm.fingerprints import fingerprint_documents
from pathspan.llm.jaccard import jaccard_components
from pathspan.llm.kneser_ney import train_kneser_ney
from pathspan.llm.packing import assemble_sequences, pack_documents
from pathspan.llm.quality import classify_quality
from pathspan.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    fit_secret_model,
    labelled_samples,
)
from pathspan.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pathspan.llm.urls import ALLOW, BLOCK, classify_urls, build_rule_table
from pathspan.llm.words import select_texts
from pathspan.operators.groups import filter_by_keys
from pathspan.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Source weights at the start, middle and end of training. The areas under the curves are 5, 2 and
# 1: high-weight sources decay, medium-weight ones peak halfway, and low-weight ones ramp up late.
SOURCE_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 0.5, 3))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are not used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(docs: DataFrame, position: Column | None = None) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences using the ``TOKENIZER_DIR`` tokenizer; add checksums."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, tokenizer_path, position=position)
    return pieces.select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("sequence_id", "offset", "token_ids", "position"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster (cosine similarity >= 0.9)."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to models trained from those rules."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and quality prediction, trained on non-holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels = labels.filter(~is_held_out())
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    model = train_kneser_ney(filter_by_keys(select_texts(docs), high_quality_ids))
    return classify_quality(docs, model, labels=labels).withColumn(
        "held_out", is_held_out()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage and placement in the training mix from ``SOURCE_SCHEDULES``."""
    docs = read_table(spark, data_dir, "documents")
    return build_mix(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES)).usage()


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences with token ids and piece boundaries."""
    pieces = packed_pieces(read_table(spark, data_dir, "documents"))
    return assemble_sequences(pieces).drop("position")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum, sequence id and offset."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop(
        "position", "token_ids"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation into 1,024-token windows with loss masks."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-match counts per fixed pattern, a match digest and all spans."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(
        docs, fit_secret_model(labelled_samples(docs)), whole_matches=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

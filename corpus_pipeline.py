"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the corpus directory.
Every stage except the last preserves the columns of its input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.llm.arrays import sizes_to_offsets
from pathspan.llm.curriculum import mix_sources, assign_schedules_round_robin
from pathspan.llm.jaccard import drop_near_duplicates
from pathspan.llm.packing import assemble_sequences
from pathspan.llm.queries import (
    SOURCE_SCHEDULES,
    packed_pieces,
    read_table,
    toxicity_model,
)
from pathspan.llm.secret_scan import fit_secret_model, labelled_samples, redact_secrets
from pathspan.llm.toxicity import drop_toxic
from pathspan.session import build_session
from pathspan.workspace import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs, fit_secret_model(labelled_samples(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, and sort into curriculum order."""
    return mix_sources(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row. Upsampled documents are packed once per occurrence.

    The mix is written sorted, so a row's curriculum ``position`` is its index within its file plus
    the row count of all earlier files. Train on the sequences in order of their minimum position.
    Input that is not read directly from files is materialised to Parquet first.
    """
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast(
        "bigint"
    )
    columns = [
        "doc_id",
        "text",
        part.alias("part"),
        "_metadata.file_path",
        "_metadata.row_index",
    ]
    try:
        indexed_df = docs.select(columns)
    except AnalysisException:
        indexed_df = materialize_to_parquet(docs, "mix").select(columns)
    files = indexed_df.groupBy("part", "file_path").count().toArrow()
    files = files.sort_by([("part", "ascending"), ("file_path", "ascending")])
    files = files.append_column(
        "file_start", [sizes_to_offsets(files["count"].to_numpy())[:-1]]
    )
    file_offsets_df = spark.createDataFrame(files.select(["file_path", "file_start"]))
    joined_df = indexed_df.join(F.broadcast(file_offsets_df), "file_path")
    return packed_pieces(joined_df, F.col("file_start") + F.col("row_index"))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per sequence in curriculum order."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the sequences to")
    args = parser.parse_args(argv)
    sequences = assemble_sequences(run(build_session(), args.corpus))
    sequences.orderBy("position", "sequence_id").write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Pack tokenized documents into training sequences with bounded-space online best-fit packing."""

import math
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pathspan.llm.token_ids import ID_TYPE, Encoder
from pathspan.llm.words import text_chunks

_PASSTHROUGH_COLUMNS = ["doc_id", "position"]
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "position": pa.int64(),
    }
)

# Each stream starts with a cold word cache and ends with partially filled bins, so small
# partitions are coalesced to about this many documents.
_STREAM_DOCUMENTS = 16_384
_ENCODED_BYTES = 1 << 22
_BATCH_BYTES = 1 << 21


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    max_open_bins: int = 512,
    position: Column | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded with the ``tokenizers`` file and terminated with ``eos_token_id``. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. The columns are
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0 within
    the sequence). An optional integer ``position`` is passed through to each document's pieces for
    ordering the sequences.

    Each partition is packed as a stream with at most ``max_open_bins`` open sequences. Without
    ``position`` there is no shuffle. With it, documents are partitioned into sorted, equal-width
    ranges, so a sequence only contains documents from one range.
    Texts are processed in 2 MB batches, with each batch's pieces packed longest first.
    Read ``docs`` from a table so that retried tasks produce the same packing.

    Null text is treated as empty and yields only ``eos_token_id``. Every row is packed, including
    those with null or duplicate ids. Ties between bins go to the most recently used. Extra columns
    are ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches, _ENCODED_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            yield chunk.append_column("ids", encoder.encode(chunk["text"]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, max_open_bins)
        for chunk in text_chunks(encode(batches), _BATCH_BYTES):
            encoded = zip(
                chunk.select(_PASSTHROUGH_COLUMNS).to_pylist(), chunk["ids"].to_pylist()
            )
            pieces = [
                p
                for doc, ids in encoded
                for p in _split_document(doc, ids + eos_bytes, capacity)
            ]
            base_sequence_id = chunk["stream"][0].as_py() << 32
            for piece in sorted(pieces, key=itemgetter("length"), reverse=True):
                bin_id, offset = bins.place(piece["length"])
                piece.update(sequence_id=base_sequence_id + bin_id, offset=offset)
            yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.lit(position).cast("bigint").alias("position"),
    )
    partitioned = (
        texts.coalesce(_stream_count(docs.count()))
        if position is None
        else _partition_by_position(texts)
    )
    with_stream_id = partitioned.withColumn("stream", F.spark_partition_id())
    return with_stream_id.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per training sequence.

    The columns are ``sequence_id``, the minimum ``position`` of its pieces, ``length``,
    ``token_ids``, and the pieces' ordered ``doc_ids`` and ``offsets`` for attention masking.
    Group size is bounded by the sequence capacity. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.min("position").alias("position"),
        F.sum("length").alias("length"),
        sorted_pieces.alias("own"),
    )
    token_ids = F.aggregate(
        "own.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        *("sequence_id", "position", "length"),
        token_ids.alias("token_ids"),
        F.col("own.doc_id").alias("doc_ids"),
        F.col("own.offset").alias("offsets"),
    )


def _stream_count(rows: int) -> int:
    return max(math.ceil(rows / _STREAM_DOCUMENTS), 1)


def _partition_by_position(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``position``, using deterministic rather than sampled bounds."""
    rows, min_position, max_position = texts.agg(
        F.count("*"), F.min("position"), F.max("position")
    ).first()
    num_partitions = _stream_count(rows)
    if min_position is None:
        return texts.coalesce(num_partitions)
    partition_id = F.expr(
        f"(position - {min_position}) div {(max_position - min_position) // num_partitions + 1}"
    )
    partitioned = texts.repartitionById(
        num_partitions, F.zeroifnull(partition_id).cast("int")
    )
    return partitioned.sortWithinPartitions("position", "doc_id", "text")


def _split_document(doc: dict, token_ids: bytes, capacity: int) -> Iterator[dict]:
    bytes_per_token = ID_TYPE.itemsize
    for piece_index, start in enumerate(
        range(0, len(token_ids) // bytes_per_token, capacity)
    ):
        piece_bytes = token_ids[
            start * bytes_per_token : (start + capacity) * bytes_per_token
        ]
        length = len(piece_bytes) // bytes_per_token
        yield dict(
            doc, piece=piece_index, start=start, length=length, token_ids=piece_bytes
        )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins, indexed by a bitset of their free space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.spaces = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and offset.

        Opens a new bin if none fits, then closes the fullest bin if too many are open.
        """
        if self.spaces >> length:
            bin_id, free_space = self._take(length)
        else:
            bin_id, free_space = self.made, self.capacity
            self.made += 1
        if free_space > length:
            self.by_space[free_space - length].append(bin_id)
            self.spaces |= 1 << (free_space - length)
            self.open += 1
            if self.open > self.limit:
                self._take(1)
        return bin_id, self.capacity - free_space

    def _take(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self.spaces >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self.by_space[free_space].pop()
        if not self.by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space

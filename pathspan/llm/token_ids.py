"""Text tokenization with a per-word cache to avoid re-encoding repeated words."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pathspan.llm.arrays import binary_column, release_memory

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_500_000
_WORD_BATCH_SIZE = 128
_WORD_SEPARATOR = "~"

# Latin-1 only: lowercasing other letters can leave a combining mark that attaches to the
# following punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))

# Per-word encoding is enabled only if it matches the tokenizer's own output on this text.
_PROBE_TEXT = (
    " The  quick\tfox's\n\n42 été.\r\n(end) " + " word".join(string.punctuation) + ". "
)


class Encoder:
    """Encodes texts using a tokenizer's JSON ``definition``, without adding special tokens.

    If the tokenizer drops whitespace and splits trailing punctuation from words, each distinct
    word is encoded once and cached. Caching does not change the token ids.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        (self.divider,) = self._ids([_WORD_SEPARATOR])
        probe = pa.array([_PROBE_TEXT])
        self.is_wordwise = self._by_words(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed ``ID_TYPE`` bytes, treating nulls as empty."""
        return (self._by_words if self.is_wordwise else self._whole)(
            texts.fill_null("")
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        can_split = pc.equal(pc.binary_join_element_wise(stems, suffixes, ""), words)
        part_ids = self._look_up(
            pc.if_else(can_split, stems, words), pc.if_else(can_split, suffixes, "")
        )
        ids = pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _look_up(self, *words: pa.Array) -> pa.Array:
        """Return the token ids of ``words``, encoding any cache misses.

        On overflow, the cache keeps its earliest entries, which tend to be the most frequent words.
        """
        num_cached = min(len(self.words), _WORD_CACHE_SIZE)
        release_memory()
        dict_encoded = pa.concat_arrays(
            [self.words[:num_cached], *words]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        batch_starts = range(num_cached, len(self.words), _WORD_BATCH_SIZE)
        id_batches = [
            self._together(self.words[start : start + _WORD_BATCH_SIZE])
            for start in batch_starts
        ]
        self.word_ids = pa.concat_arrays([self.word_ids[:num_cached], *id_batches])
        return self.word_ids.take(dict_encoded.indices[num_cached:])

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited string, or individually if the separator is ambiguous."""
        (ids,) = self._ids(
            [f" {_WORD_SEPARATOR} ".join(words.to_numpy(zero_copy_only=False))]
        )
        separator_indices = np.flatnonzero(ids[:, None] == self.divider)
        if len(self.divider) != 1 or len(separator_indices) != len(words) - 1:
            return self._whole(words)
        ends = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return binary_column(np.delete(ids, separator_indices), np.append(0, ends))

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in self._ids(texts.to_pylist())], pa.binary()
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

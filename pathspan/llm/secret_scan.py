"""Secret detection using regex patterns and a character-level likelihood ratio.

Two character Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged if it is much more likely under the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.llm.arrays import expand_list_indices
from pathspan.llm.words import WordSpans, find_words, text_chunks, select_texts

# Maps each fixed-format secret kind to (regex, minimum secret length). The last capture group of
# the regex is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]{14,})", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Valid token characters. Symbol ids start at 1; 0 marks the start or end of a token.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_SYMBOL_COUNT = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if _BYTE_TO_SYMBOL[byte] else ord(" ") for byte in range(256)
)

# Smoothing: rare contexts are down-weighted, and the shorter context always retains some weight.
_CONTEXT_PRIOR = 50
_LONGER_CONTEXT_WEIGHT = 0.5

_DOCUMENTS_PER_TASK = 250

Span = tuple[str, int, int]
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretModel:
    """Secret detector. ``log_ratios`` holds log P(random) - log P(ordinary) per trigram transition.

    A token is flagged if its length reaches ``min_length`` and its summed ratio ``min_log_ratio``.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_log_ratio: float = 8.0

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """Return the ``(kind, start, end)`` spans of all secrets in the full text.

        Offsets are in code points. Spans are sorted by start, then by ``KINDS`` order. Matches of
        the same pattern never overlap, and random tokens covered by a pattern match are omitted.
        An assignment's span covers its value, or starts at its keyword if ``whole_matches`` is set.
        """

        @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
        def find_secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_chunks(batches):
                yield pa.array(self._scan(texts, whole_matches), _SPAN_LIST_TYPE)

        return find_secret_spans(text.cast("string"))

    def redact(self, text: Column, mask: str) -> Column:
        """Replace each secret span in the text with ``mask``, merging overlapping spans."""

        @F.arrow_udf("string")
        def mask_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_chunks(batches):
                scanned = zip(texts, self._scan(texts))
                redacted = [
                    _mask_spans(t.as_py(), spans, mask) if spans else None
                    for t, spans in scanned
                ]
                yield pa.array(redacted, pa.string())

        # The UDF returns null for unchanged texts, so only redacted ones are sent back to the JVM.
        return F.coalesce(mask_secrets(text.cast("string")), text)

    def _scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in PATTERNS.items():
            # Prefilter with Arrow: few texts match, and locating spans with ``re`` is much slower.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                spans[row] += [
                    (kind, *match.span(0 if whole_matches else match.re.groups))
                    for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                    if len(match[match.re.groups]) >= min_length
                ]
        for row, start, end in self._random_tokens(texts):
            spans[row].append((RANDOM, start, end))
        return [
            list(
                _drop_covered_random_spans(sorted(row_spans, key=lambda span: span[1]))
            )
            for row_spans in spans
        ]

    def _random_tokens(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        tokens = find_words(texts, _TOKEN_TRANSLATION_TABLE)
        is_long = tokens.ends - tokens.starts >= self.min_length
        tokens = tokens._replace(
            starts=tokens.starts[is_long], ends=tokens.ends[is_long]
        )
        token_indices, transitions = _extract_transitions(tokens)
        is_random = (
            np.bincount(token_indices, self.log_ratios[transitions])
            >= self.min_log_ratio
        )
        starts = tokens.starts[is_random]
        ends = tokens.ends[is_random]
        rows = np.searchsorted(tokens.text_starts, starts, "right") - 1
        for row in np.unique(rows).tolist():
            # Convert byte offsets to code points by skipping UTF-8 continuation bytes (10xxxxxx).
            char_starts = np.flatnonzero(
                np.frombuffer(texts[row].as_buffer(), np.uint8) >> 6 != 2
            )
            byte_spans = (
                np.column_stack((starts, ends))[rows == row] - tokens.text_starts[row]
            )
            yield from (
                (row, *span)
                for span in np.searchsorted(char_starts, byte_spans).tolist()
            )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Train both Markov models on all ``samples`` ``(token, is_secret)``, ignoring nulls.

    With no samples the models are identical, so only the regex patterns detect secrets.
    """

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _SYMBOL_COUNT**3), np.int64)
        for chunk in text_chunks(batches):
            for label in (False, True):
                tokens = chunk["text"].filter(pc.equal(chunk["is_secret"], label))
                np.add.at(
                    counts[int(label)],
                    _extract_transitions(find_words(tokens, _TOKEN_TRANSLATION_TABLE))[
                        1
                    ],
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    labelled = samples.select(
        F.col("token").alias("text"), F.col("is_secret").cast("boolean")
    )
    totals = (
        labelled.mapInArrow(count_transitions, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    flat_indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    trigram_counts = np.bincount(flat_indices, counts, 2 * _SYMBOL_COUNT**3).reshape(
        2, *[_SYMBOL_COUNT] * 3
    )
    ordinary_probs, random_probs = map(_smoothed_probabilities, trigram_counts)
    return SecretModel(np.log(random_probs / ordinary_probs).ravel().astype(np.float32))


def labelled_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic ``(token, is_secret)`` training samples from an unlabelled corpus.

    Words come from at most ``max_documents`` texts, sampled by hash. Negative samples are the raw
    words, identifiers built from them in common naming styles, and placeholders of one repeated
    character. Positive samples are hashes of the words in common key encodings.
    """
    texts = select_texts(docs)
    sampled_ids = (
        texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sampled_docs = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    words = F.regexp_extract_all(F.max("text"), F.lit(r"\b([A-Z]?[a-z]+|[A-Z]+)\b"), 0)

    def slice_trigram(word: Column, index: Column) -> Column:
        return F.slice("words", index + 1, 3)

    # Coalesce the small sample so that each task has enough rows for partial aggregation to help.
    tokenized = sampled_docs.agg(words.alias("words")).coalesce(
        max(max_documents // _DOCUMENTS_PER_TASK, 1)
    )
    ngrams = tokenized.select(F.explode(F.transform("words", slice_trigram)))
    ngrams = ngrams.selectExpr(
        "array_join(col, ' ') AS run", "abs(hash(col) % 100000000) AS number"
    )
    ngram, number = F.col("run"), F.col("number")
    camel = F.replace(F.initcap(ngram), F.lit(" "))
    snake = F.translate(F.lower(ngram), " ", "_")
    identifiers = [
        ngram,
        camel,
        F.concat(F.lower(F.left(camel, F.lit(1))), F.substr(camel, F.lit(2))),
        F.concat(camel, number % 100, camel),
        snake,
        F.upper(snake),
        F.upper(camel),
        F.concat_ws("_", snake, number % 10000, snake),
        F.concat_ws(
            "-", F.translate(ngram, " ", "-"), number % 10000, number % 13, number % 31
        ),
        F.concat_ws("/", F.translate(snake, "_", "/"), number, snake),
        F.repeat(F.substr(F.lit(_ALPHABET), number % len(_ALPHABET) + 1, F.lit(1)), 6),
    ]
    digest = F.sha2(ngram, 256)
    base64 = F.replace(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    secrets = [
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    secrets += [F.md5(ngram), F.upper(F.md5(ngram))]

    def build_sample(styles: list[Column], is_secret: bool) -> Column:
        token = F.elt(
            (F.pmod(F.xxhash64(ngram), F.lit(len(styles))) + 1).cast("int"), *styles
        )
        return F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))

    return ngrams.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(secrets, True)))
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in the full text of each row, duplicates included.

    Null or empty texts have no spans. Extra columns are ignored; empty input gives empty output.
    With ``whole_matches``, an assignment's span includes its keyword as well as the secret value.
    """
    return docs.select(
        "doc_id", model.spans(F.col("text"), whole_matches).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Mask the secrets in ``text``, preserving all rows and columns. Null texts stay null."""
    return docs.withColumn("text", model.redact(F.col("text"), mask))


def _extract_transitions(tokens: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and flat trigram index for each character and end-of-token marker."""
    token_indices, positions = expand_list_indices(tokens.ends - tokens.starts + 1)
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer(tokens.data, np.uint8)[tokens.starts[token_indices] + positions]
    ]
    context = [np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1)]
    return (
        token_indices,
        (context[0] * _SYMBOL_COUNT + context[1]) * _SYMBOL_COUNT + symbols,
    )


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b) from trigram counts, interpolated with bigram and unigram estimates."""
    unigram_counts = counts.sum((0, 1)) + _CONTEXT_PRIOR
    probabilities = unigram_counts / unigram_counts.sum()
    for ngram_counts in (counts.sum(0), counts):
        context_counts = ngram_counts.sum(-1, keepdims=True)
        estimate = (ngram_counts + _CONTEXT_PRIOR * probabilities) / (
            context_counts + _CONTEXT_PRIOR
        )
        probabilities = probabilities + _LONGER_CONTEXT_WEIGHT * (
            estimate - probabilities
        )
    return probabilities


def _drop_covered_random_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in spans:
        if kind != RANDOM or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            unmasked_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return mask.join([*unmasked_parts, text[max_end:]])

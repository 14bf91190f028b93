"""Format conversations for training as windows of whole turns within a token budget.

Window boundaries come from prefix sums of the turns' token counts. Each window starts with the
system turn and some overlapping history, but every assistant turn contributes to the loss in
exactly one window. Implemented entirely with DataFrame expressions.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys

SYSTEM, ASSISTANT = "system", "assistant"

# Token overhead per turn: the three template markers and the role.
_TOKENS_AROUND_TEXT = 4

# Conversations are split into segments of this many token budgets to bound the size of a row.
_BUDGETS_PER_SEGMENT = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by inserting a backslash after the first character of each marker
    or ``reserved`` string, and by doubling existing backslashes.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for a, b in product(self.controls, repeat=2):
            is_ambiguous = (
                a != b and a in b or any(b.startswith(a[i:]) for i in range(1, len(a)))
            )
            if len(a) < 2 or "\\" in a or is_ambiguous or self.controls.count(a) > 1:
                raise ValueError(f"{a!r} cannot be told apart from text or from {b!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.substring_index(formatted_turn, self.end, 1)
            role, text = (
                F.substring_index(body, self.separator, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), parse_turn
        )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four alphanumerics, and one per symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_chats(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as windows of at most ``budget`` tokens.

    ``tokens`` is the token count of a row's text and defaults to ``estimate_tokens``. If the first
    turn has the system role, it starts every window. Up to ``history`` tokens of whole earlier
    turns come next. Returns one row per window with:

    - ``conv_id``, and ``position``: the token offset of the first new turn in the conversation;
    - ``text``, ``n_tokens``, and ``repeated_turns``: the number of leading turns that are not new;
    - ``loss_spans``: ``(start, end)`` code point offsets of the text of each new assistant turn.

    Turns are never truncated or dropped: an oversized turn gets a window whose ``n_tokens`` exceeds
    the budget. A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last),
    then by role and text, and are not deduplicated. Rows with a null id form one conversation.
    Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 to less than the budget")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    token_count = F.greatest(
        estimate_tokens(text) if tokens is None else tokens, F.lit(0)
    )
    normalized_df = turns.select(
        *("conv_id", "turn", role.alias("role"), text.alias("text")),
        (token_count.cast("bigint") + _TOKENS_AROUND_TEXT).alias("tokens"),
    )
    segments = _build_segments(
        normalized_df, template, _BUDGETS_PER_SEGMENT * budget, history
    )
    boundaries = segments.withColumn("cuts", _window_boundaries(budget, history))
    windows = boundaries.select("conv_id", F.inline(F.transform("cuts", _build_window)))
    repeated_turns = F.filter("turns", lambda turn: turn.before < F.col("position"))
    return windows.select(
        "conv_id",
        "position",
        F.array_join("turns.marked", "").alias("text"),
        F.aggregate("turns.tokens", _long_literal(0), lambda acc, n: acc + n).alias(
            "n_tokens"
        ),
        F.size(repeated_turns).alias("repeated_turns"),
        _loss_spans(template).alias("loss_spans"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window's ``text`` and add the ``new_turns`` and ``loss_text`` columns."""
    n_repeated = F.col("repeated_turns")
    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, place: place >= n_repeated
    )
    span_texts = F.transform(
        "loss_spans", lambda s: F.substr("text", s.start + 1, s.end - s.start)
    )
    loss_text = template.unescape(F.array_join(span_texts, ""))
    return windows.withColumns({"new_turns": new_turns, "loss_text": loss_text})


def _build_segments(
    df: DataFrame, template: ChatTemplate, segment_size: int, history: int
) -> DataFrame:
    """Group turns into segments of ``segment_size`` tokens, plus history and the system turn."""
    sort_keys = [F.col("turn").isNull().alias("is_last"), "turn", "role", "text"]
    system = F.when(F.col("role") == SYSTEM, F.struct("role", "text", "tokens")).alias(
        "system"
    )
    df = df.select("*", sort_keys[0], F.struct(*sort_keys[:3], system).alias("opener"))
    offsets_df = with_preceding_aggregates(
        df,
        find_hot_keys(df, ["conv_id"]),
        ["is_last", *sort_keys[1:], "tokens"],
        before=(F.sum, "tokens"),
        first=(F.min, "opener"),
    )

    def format_turn(row: Column, offset: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(row.role), F.lit(template.separator)
        )
        return F.struct(
            offset.alias("before"),
            row.tokens.alias("tokens"),
            (row.role == ASSISTANT).alias("is_target"),
            F.concat(header, template.escape(row.text), F.lit(template.end)).alias(
                "marked"
            ),
        )

    offset = F.zeroifnull("before")
    start = offset - offset % segment_size
    # A turn near the end of its segment may be needed as history in the next one.
    is_near_end = offset + history >= start + segment_size
    starts = F.when(is_near_end, F.array(start, start + segment_size)).otherwise(
        F.array(start)
    )
    exploded_df = offsets_df.select(
        "conv_id",
        F.explode(starts).alias("segment_start"),
        format_turn(F.struct("role", "text", "tokens"), offset).alias("turn"),
        F.coalesce("first", "opener").system.alias("system"),
    )
    system = F.max("system")
    prefix = F.array_compact(
        F.array(F.when(system.isNotNull(), format_turn(system, _long_literal(0))))
    )
    return exploded_df.groupBy("conv_id", "segment_start").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        prefix.alias("system"),
        F.zeroifnull(system.tokens).alias("system_tokens"),
    )


def _window_boundaries(budget: int, history: int) -> Column:
    """Greedily split a segment, returning each window's ``history`` and ``new`` start offsets."""
    system_tokens = F.col("system_tokens")

    def add_turn(acc: Column, turn: Column) -> Column:
        min_start = turn.before + turn.tokens - (budget - system_tokens)
        lower_bound = F.greatest(min_start, turn.before - history)
        history_start = F.array_min(
            F.filter("turns.before", lambda offset: offset >= lower_bound)
        )
        start = F.greatest(F.least(history_start, turn.before), system_tokens)
        fits = F.try_element_at(acc, F.lit(-1)).history >= min_start
        appended = F.array_append(
            acc, F.struct(start.alias("history"), turn.before.alias("new"))
        )
        return F.when(fits | (turn.before < F.col("segment_start")), acc).otherwise(
            appended
        )

    return F.aggregate(
        "turns", F.array().cast("array<struct<history: bigint, new: bigint>>"), add_turn
    )


def _build_window(cut: Column, place: Column) -> Column:
    max_offset = F.coalesce(
        F.get("cuts", place + 1).new - 1, F.array_max("turns.before")
    )
    window_turns = F.filter(
        "turns", lambda turn: turn.before.between(cut.history, max_offset)
    )
    return F.struct(
        cut.new.alias("position"), F.concat("system", window_turns).alias("turns")
    )


def _loss_spans(template: ChatTemplate) -> Column:
    header_len = len(template.start + ASSISTANT + template.separator)

    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.at + F.length(turn.marked)
        span = F.struct(
            (acc.at + header_len).alias("start"), (end - len(template.end)).alias("end")
        )
        is_loss_target = turn.is_target & (turn.before >= F.col("position"))
        spans = F.when(is_loss_target, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return F.aggregate(
        "turns", F.struct(_long_literal(0).alias("at"), empty.alias("spans")), add_turn
    ).spans


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")

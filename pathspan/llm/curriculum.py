"""Mixing sources by weights that change in the course of training.

A source's ``schedule`` lists its weight at evenly spaced moments from the start of training to its
end, with straight lines between. The area under it sets the source's target. Its documents are
lined up in a fixed shuffled order, once per epoch, and each is due at the moment when the area so
far demands its middle word. Sorting by that ``position`` gives a stream that follows the schedules.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.llm.words import WORD_PATTERN
from pathspan.operators.ordered import with_preceding_aggregates, with_row_number
from pathspan.operators.skew import find_hot_keys, null_safe_join
from pathspan.workspace import materialize_to_parquet


@dataclass(frozen=True)
class DataMix:
    """A ``plan`` with one row per input row, and the training ``stream`` that it gives.

    The stream has the whole ``document`` each time that it is taken, with the ``position`` at which
    it is due and its ``place`` among those of all sources, from 1 and without gaps.
    """

    plan: DataFrame
    stream: DataFrame

    def documents(self) -> DataFrame:
        """The stream's documents in training order, with their own columns."""
        return self.stream.orderBy("place").select("document.*")

    def usage(self) -> DataFrame:
        """The columns of ``plan_mix`` as the stream bears them out, and each row's ``places``."""
        used = self.stream.groupBy("row").agg(
            F.sum(_word_count(F.col("document.text"))).alias("taken"),
            F.sort_array(F.collect_list(F.struct("place", "position"))).alias("turns"),
        )
        return (
            self.plan.drop("taken", "positions")
            .join(used, "row", "left")
            .select(
                *("doc_id", "size", "source_size", "target"),
                F.zeroifnull("taken").alias("taken"),
                F.coalesce("turns.position", F.array()).alias("positions"),
                F.coalesce("turns.place", F.array()).alias("places"),
            )
        )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal ``schedules``, over and over, to the sources by code point, a null source last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = sources.withColumn("is_null", F.col("source").isNull())
    choices = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    turn = ((F.col("rank") - 1) % len(schedules)).cast("int")
    ranked = with_row_number(sources, ["is_null", "source"], "rank")
    return ranked.select("source", choices[turn].alias("schedule"))


def plan_mix(
    docs: DataFrame, schedules: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    Sizes are in words. The sources share ``share`` of all words by the areas of their ``schedules``
    ``(source, schedule)``, but none gets over ``max_epochs`` times its size: the excess goes to the
    rest. Documents are taken whole, and the last epoch closes with the one that comes nearest to
    the target. ``positions`` has a moment from 0 to 1 for each time that a row is taken.

    A null or blank text has size 0 and is never taken. A null source is a source, and one without a
    schedule has no weight. Repeated rows and null ids count like any row. The order within a source
    is a hash of id and text, so reruns agree. Further columns are ignored; no rows give no rows.
    """
    return _build_plan(docs, F.lit(0), schedules, share, max_epochs).drop(
        "row", "row_key"
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often and in the order ``plan_mix`` says."""
    return build_mix(docs, schedules, share, max_epochs).documents()


def build_mix(
    docs: DataFrame, schedules: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataMix:
    """Plan the mix as ``plan_mix`` does, and interleave what it takes into one training stream."""
    # Rows are packed into one column, so that none of their names can clash with those of the plan.
    cells = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    content = F.xxhash64(*[F.xxhash64(cell.cast("string")) for cell in cells])
    row_key = F.concat_ws(":", F.col("doc_id").cast("string"), content)
    plan = _build_plan(docs, row_key, schedules, share, max_epochs)
    due = materialize_to_parquet(
        plan.select("row", "row_key", F.explode("positions").alias("position")), "due"
    )
    ordered = with_row_number(due, ["position", "row_key", "row"], "place")
    rows = docs.select(row_key.alias("row_key"), F.struct(*cells).alias("document"))
    # Of identical rows only one is shuffled, and it is taken at the positions of them all.
    return DataMix(plan, rows.dropDuplicates(["row_key"]).join(ordered, "row_key"))


def _word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN))).cast(
        "bigint"
    )


def _build_plan(
    docs: DataFrame,
    row_key: Column,
    schedules: DataFrame,
    share: float,
    max_epochs: int,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    text = F.col("text").cast("string")
    sized = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        row_key.alias("row_key"),
        _word_count(text).alias("size"),
        F.xxhash64("doc_id", text).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized = materialize_to_parquet(sized, "document-sizes")
    targets = _compute_source_targets(sized, schedules, share, max_epochs)

    hot = find_hot_keys(sized, ["source"])
    lined = with_preceding_aggregates(
        sized, hot, ["draw", "row_key", "row"], offset=(F.sum, "size")
    )
    lined = null_safe_join(lined.fillna(0, "offset"), targets, ["source"])
    lined = materialize_to_parquet(lined, "lined-up-documents")
    size, offset, rest, epochs = (
        F.col(name) for name in ("size", "offset", "rest", "epochs")
    )
    fits = offset + size <= rest

    gaps = lined.filter(~fits & (offset <= rest)).select(
        "source", (rest - offset).alias("gap")
    )
    spare = null_safe_join(
        lined.filter(~fits), materialize_to_parquet(gaps, "epoch-gaps"), ["source"]
    )
    miss = F.abs(size - F.col("gap"))
    closing = F.min_by(F.struct("row", "gap"), F.struct(miss, offset)).alias("closing")
    closers = spare.filter(miss < F.col("gap")).groupBy("source").agg(closing)
    lined = null_safe_join(
        lined, materialize_to_parquet(closers, "epoch-closers"), ["source"], "left"
    )

    closes = F.col("row") == F.col("closing.row")
    last_offset = F.when(fits, offset).when(closes, rest - F.col("closing.gap"))
    times = F.when(size > 0, epochs + last_offset.isNotNull().cast("int")).otherwise(0)

    def position(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.when(epoch < epochs, offset).otherwise(
            last_offset
        )
        return schedule_quantile(
            F.col("schedule"), F.least((start + size / 2) / F.col("target"), F.lit(1))
        )

    positions = F.transform(
        F.array_repeat(size, times), lambda _, epoch: position(epoch)
    )
    return lined.select(
        *("doc_id", "size", "source_size", "target"),
        (size * times).alias("taken"),
        positions.alias("positions"),
        *("row", "row_key"),
    )


def _compute_source_targets(
    sized: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Each source's ``target``, which is so many whole ``epochs`` and a ``rest``."""
    schedule = F.col("schedule").cast("array<double>")
    # A single weight holds from start to end. Weights that are null or negative count as 0.
    ends = F.when(F.size(schedule) == 1, F.concat(schedule, schedule)).otherwise(
        schedule
    )
    cleaned = F.transform(ends, lambda weight: F.greatest(weight, F.lit(0.0)))
    listed = schedules.filter(F.size(schedule) > 0)
    listed = listed.groupBy("source").agg(F.max(cleaned).alias("schedule"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(sources, listed, ["source"], "left")
    area = F.zeroifnull(F.element_at(_cumulative_areas(F.col("schedule")), -1))
    sources = materialize_to_parquet(sources.withColumn("weight", area), "sources")

    # Words per unit of weight. It rises as sources reach their limit, until no more do.
    level, capped = 0.0, None
    limit = (max_epochs * F.col("source_size")).cast("double")
    weight = F.col("weight")
    while True:
        is_capped = limit <= level * weight
        words = share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, limit))
        )
        next_level = F.try_divide(words, F.sum(F.when(~is_capped, weight)))
        count, raised = sources.agg(F.count_if(is_capped), next_level).first()
        if count == capped or raised is None:
            break
        level, capped = max(raised, level), count

    target = F.least(limit, level * weight)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size"))).cast("int")
    columns = {
        "target": target,
        "epochs": epochs,
        "rest": target - epochs * F.col("source_size"),
    }
    return sources.withColumns(columns)


def schedule_quantile(schedule: Column, fraction: Column) -> Column:
    """The moment, from 0 to 1, by which ``fraction`` of the area under ``schedule`` has passed."""
    areas = _cumulative_areas(schedule)
    steps = F.size(schedule) - 1
    wanted = fraction * F.element_at(areas, -1)
    step = F.greatest(F.size(F.filter(areas, lambda area: area < wanted)) - 1, F.lit(0))
    left = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    missing = (wanted - areas[step]) * steps
    # The root of left * x + slope * x² / 2 = missing, in the form that also holds without a slope.
    reached = F.sqrt(F.greatest(left**2 + 2 * slope * missing, F.lit(0.0)))
    within = F.zeroifnull(F.try_divide(2 * missing, left + reached))
    return F.least((step + within) / steps, F.lit(1))


def _cumulative_areas(schedule: Column) -> Column:
    """The area under ``schedule`` up to each of its moments."""
    steps = F.size(schedule) - 1
    strips = F.zip_with(
        F.slice(schedule, 1, steps),
        F.slice(schedule, 2, steps),
        lambda a, b: (a + b) / 2 / steps,
    )
    return F.aggregate(
        strips,
        F.array(F.lit(0.0)),
        lambda sums, strip: F.array_append(sums, F.element_at(sums, -1) + strip),
    )

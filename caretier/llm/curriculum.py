"""Mix data sources using weights that change over the course of training.

The integral of a source's weight schedule is its demand: the cumulative word count it must supply
by each point in training. Its documents are queued in a seeded random order, and each is placed
where the demand reaches the document's midpoint. Sorting by these positions interleaves the
sources as scheduled.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretier.llm.common.frames import join_totals_skew_safe
from caretier.llm.common.tasks import make_text_udf
from caretier.llm.common.words import count_words
from caretier.operators.frames import broadcast_if_small, create_local_df
from caretier.runtime import materialize

Source = str | None

# A source's weights at evenly spaced knots from the start to the end of training, linearly
# interpolated in between. All schedules in a mix must have the same length, at least two.
Schedule = Sequence[float]
Schedules = Mapping[Source, Schedule]

_SOURCE_SCHEMA = (
    "source string, queue int, blocks long, source_size long, target double, "
    "rates array<double>, demand array<double>"
)


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        active_weights = np.where(is_capped, 0, weights)
        active_shares = (
            (total - caps[is_capped].sum())
            * active_weights
            / (active_weights.sum() or 1)
        )
        shares = np.where(is_capped, caps, active_shares)
        if (shares <= caps).all():
            return shares
        is_capped |= shares > caps


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules | Callable[[list[Source]], Schedules],
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_sources: int = 100_000,
    documents_per_block: int = 200,
) -> DataFrame:
    """Compute how often and at which positions each document occurs in the training mix.

    Returns one row per document with ``doc_id``, ``size`` (word count), ``source_size``,
    ``target``, ``taken`` (word count including repeats), ``source`` and ``positions`` (for each
    occurrence, the approximate word offset of its midpoint in the mix). ``budget`` times the total
    word count is allocated to the sources by mean weight, capped at ``max_epochs`` epochs each.
    Documents are never split, so a source misses its target by at most half a document, and
    usually by only a few words.

    ``schedules`` may be a callable that takes the source names in code-point order, nulls last.
    Sources without a schedule and null or blank texts are never sampled. A null source is treated
    like any other. Fully duplicate rows count as one document, and rows with a null id and extra
    columns are ignored. One row per source is broadcast, so more than ``max_sources`` sources
    raise a ``ValueError``.
    """
    spark = docs.sparkSession
    word_count_udf = make_text_udf(
        spark, lambda texts: pa.array(count_words(texts)), "long"
    )
    doc_sizes = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count_udf(F.col("text").cast("string")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than max_sources={max_sources} sources")

    names = [row.source for row in totals]
    sizes = np.array([row.words for row in totals])
    weights = _build_weight_matrix(
        schedules(names) if callable(schedules) else schedules, names
    )
    areas = _integrate_rates(weights)[:, -1]
    targets = allocate_capped_shares(budget * sizes.sum(), areas, max_epochs * sizes)
    rates = weights * (targets / np.where(areas > 0, areas, 1))[:, None]
    block_counts = [-(-row.docs // documents_per_block) for row in totals]
    source_stats = sizes, targets, rates, _integrate_rates(rates)[:, :-1]
    rows = zip(
        names,
        range(len(names)),
        block_counts,
        *(stat.tolist() for stat in source_stats),
    )
    sources = F.broadcast(create_local_df(spark, rows, _SOURCE_SCHEMA))

    same_source = doc_sizes["source"].eqNullSafe(sources["source"])
    queued_docs = doc_sizes.join(sources, same_source).select(
        "doc_id", "size", "queue", "blocks"
    )
    queued_docs = materialize(_with_word_offset(queued_docs, seed)).join(
        sources, "queue"
    )
    scheduled_docs = _with_reading_offsets(queued_docs)
    return scheduled_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("readings") * F.col("size")).alias("taken"),
        "source",
        F.transform(
            "readings", lambda offset: _training_position(offset, rates.sum(axis=0))
        ).alias("positions"),
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` in training order, once per planned occurrence.

    The result is range-partitioned by position, so its output files also sort in training order.
    Ties are broken by id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("document"))
    doc_positions = plan.filter(F.col("taken") > 0).select("doc_id", "positions")
    scheduled = join_totals_skew_safe(rows, doc_positions, "doc_id").dropDuplicates(
        ["doc_id"]
    )
    scheduled = scheduled.select(
        "doc_id", "document", F.explode("positions").alias("position")
    )
    sort_keys = "position", "doc_id"
    return (
        scheduled.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("document.*")
    )


def with_reading_index(
    mix: DataFrame, max_broadcast_splits: int = 2_000_000
) -> DataFrame:
    """Add ``reading``, the zero-based row index, to an ordered mix read back from storage.

    Spark does not preserve file order on read, so the order is restored from the file names.
    """
    split = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.spark_partition_id()
    )
    row_id = F.monotonically_increasing_id().alias("row")
    splits = mix.select(split.alias("split"), row_id).groupBy("split")
    splits = splits.agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    offset = (
        F.sum("rows").over(Window.orderBy("split")) - F.col("rows") - F.col("first")
    )
    split_offsets = splits.select(
        F.xxhash64("split").alias("split"), offset.alias("shift")
    )
    indexed = mix.drop("reading").select(F.struct("*"), F.xxhash64(split), row_id)
    indexed = indexed.toDF("document", "split", "row")
    indexed = indexed.join(
        broadcast_if_small(split_offsets, max_broadcast_splits), "split"
    )
    return indexed.select(
        "document.*", (F.col("row") + F.col("shift")).alias("reading")
    )


def _build_weight_matrix(schedules: Schedules, names: list[Source]) -> np.ndarray:
    num_knots, *other_lengths = {len(schedule) for schedule in schedules.values()} or {
        2
    }
    if other_lengths or num_knots < 2:
        raise ValueError("all schedules need the same number of weights, at least two")
    weights = np.array([schedules.get(name, [0] * num_knots) for name in names], float)
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    return weights.reshape(len(names), num_knots)


def _integrate_rates(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative integral of piecewise linear rates at each knot."""
    return np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2


def _with_word_offset(queued_docs: DataFrame, seed: int) -> DataFrame:
    """Add ``ahead``, each document's word offset in its queue, using a blockwise prefix sum."""
    hashed_docs = queued_docs.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    hashed_docs = hashed_docs.withColumn("block", F.pmod("draw", "blocks"))
    # Sum at three levels so no single task handles a whole source, even with billions of documents.
    hashed_docs = hashed_docs.withColumn("tier", F.shiftright("block", 12))
    blocks = hashed_docs.groupBy("queue", "tier", "block").agg(
        F.sum("size").alias("size")
    )
    tiers = blocks.groupBy("queue", "tier").agg(F.sum("size").alias("size"))

    def sum_preceding(partition_keys: list[str], *sort_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    tiers = tiers.select(
        "queue", "tier", sum_preceding(["queue"], "tier").alias("ahead")
    )
    blocks = blocks.join(tiers, ["queue", "tier"]).select(
        "queue",
        "block",
        (F.col("ahead") + sum_preceding(["queue", "tier"], "block")).alias("ahead"),
    )
    offset = F.col("ahead") + sum_preceding(
        ["queue", "block"], "draw", "doc_id", "size"
    )
    return hashed_docs.join(blocks, ["queue", "block"]).select(
        "doc_id", "size", "queue", offset.alias("ahead")
    )


def _with_reading_offsets(queued_docs: DataFrame) -> DataFrame:
    """Add ``readings``, the source's cumulative word count at the midpoint of each occurrence.

    Full epochs are followed by a partial epoch of the documents that still fit in the target. The
    remaining gap is minimized with a single adjustment: either adding a later document, or
    replacing an earlier document with the first one that did not fit.
    """
    size, offset, source_size, gap = map(F.col, ("size", "ahead", "source_size", "gap"))
    epochs = F.floor(F.try_divide("target", source_size))
    remainder = F.col("target") - epochs * source_size
    fits = offset + size <= remainder
    # One row per source: the document that straddles its target.
    cutoffs = queued_docs.filter(~fits & (offset <= remainder)).select(
        "queue", remainder - offset, offset, size
    )
    cutoffs = cutoffs.toDF("queue", "gap", "edge", "edge_size")
    error = F.abs(F.when(fits, F.col("edge_size") - size).otherwise(size) - gap)
    adjustment = F.struct(
        F.when(fits, F.col("edge")).otherwise(offset).alias("added"),
        F.when(fits, offset).alias("removed"),
        gap,
    )
    adjustments = queued_docs.join(F.broadcast(cutoffs), "queue").filter(
        (size > 0) & (error < gap)
    )
    adjustments = adjustments.groupBy("queue").agg(
        F.min_by(adjustment, F.struct(error, offset)).alias("best")
    )

    epoch_offsets = F.transform(
        F.array_repeat(offset + size / 2, epochs.cast("int")),
        lambda midpoint, epoch: epoch * source_size + midpoint,
    )
    final_offset = F.when(offset == F.col("added"), F.col("target") - gap / 2).when(
        fits & ~offset.eqNullSafe(F.col("removed")),
        epochs * source_size + offset + size / 2,
    )
    reading_offsets = F.when(
        size > 0, F.array_compact(F.array_append(epoch_offsets, final_offset))
    ).otherwise(F.array())
    adjusted_docs = queued_docs.join(
        F.broadcast(adjustments.select("queue", "best.*")), "queue", "left"
    )
    return adjusted_docs.withColumn("readings", reading_offsets)


def _training_position(source_offset: Column, total_rates: np.ndarray) -> Column:
    """Return the total demand of all sources when this row's source reaches ``source_offset``."""
    step = F.size(F.filter("demand", lambda demand: demand < source_offset)) - 1
    rate = F.col("rates")[step]
    remainder = source_offset - F.col("demand")[step]
    slope = F.col("rates")[step + 1] - rate
    # Solve rate * t + slope * t^2 / 2 = remainder, in a form that also holds for a zero slope.
    t = (
        2
        * remainder
        / (rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remainder, F.lit(0.0))))
    )
    totals = _integrate_rates(total_rates), total_rates, np.diff(total_rates)
    total_demand, total_rate, total_slope = (
        F.lit(total.tolist())[step] for total in totals
    )
    return total_demand + t * (total_rate + total_slope * t / 2)

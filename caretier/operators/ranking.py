"""Exact ranks over tables that are too large to sort in one task.

A window over a whole table, or over three risk classes, runs in one task per window partition.
Each operator here avoids that bottleneck with a strategy suited to its sort key.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretier.functions.codes import bucketize
from caretier.functions.sql import aliased_exprs, quoted, inline_rows
from caretier.operators.frames import broadcast_if_small
from caretier.runtime import materialize
from caretier.vocabulary import RISK_CLASSES

# Number of leading hex digits of a hash used as its bucket key, giving 4,096 evenly sized buckets.
HASH_BUCKET_DIGITS = 3


def compute_mean_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct count in ``column``, with its ``rank_pct`` and ``tercile``.

    Tied values share their mean rank and therefore their tercile. The window runs over distinct
    values only. Since k distinct counts sum to at least k(k - 1)/2, even 10^12 events produce
    fewer than 1.5 million distinct values.
    """
    low, medium, high = map(quoted, RISK_CLASSES)
    doubled_ranks = (
        df.groupBy(column)
        .agg(*aliased_exprs(ties="count(*)"))
        .select(
            column,
            *aliased_exprs(
                twice_rank=f"2 * sum(ties) OVER (ORDER BY {column}) - ties + 1",
                twice_size="2 * sum(ties) OVER ()",
            ),
        )
    )
    return doubled_ranks.select(
        column,
        *aliased_exprs(
            rank_pct="twice_rank / twice_size",
            tercile=f"""CASE WHEN 3 * twice_rank <= twice_size THEN {low}
                             WHEN 3 * twice_rank <= 2 * twice_size THEN {medium}
                             ELSE {high} END""",
        ),
    )


def rank_tercile(df: DataFrame, column: str) -> Column:
    """Return the ``compute_mean_ranks`` tercile as a column expression, using one pass over ``df``."""
    upper_bounds = dict(
        compute_mean_ranks(df, column).groupBy("tercile").max(column).collect()
    )
    lower_tiers = [tier for tier in RISK_CLASSES[:-1] if tier in upper_bounds]
    return bucketize(
        column,
        [upper_bounds[tier] for tier in lower_tiers],
        [*lower_tiers, RISK_CLASSES[-1]],
    )


def assign_splits_by_hash(
    members: DataFrame,
    split_sizes: Mapping[str, str],
    rest: str,
    salt: str = "",
    stratum: str = "''",
) -> Column:
    """Return an expression that assigns members to deterministic, pseudorandom splits of exact size.

    Within each stratum, members are ordered by the MD5 of ``salt`` and their ``person_id``.
    Splits take consecutive ranges of that order, and the remaining members go to ``rest``.

    Only the last member of each split needs to be found. Counts per hash bucket identify the bucket
    containing that member, and only those buckets are sorted; ``members`` is never shuffled.

    Args:
        members: One row per ``person_id``. It is read twice.
        split_sizes: SQL expression for the size of each split, in order, in terms of the
            stratum size ``n``.
        stratum: SQL expression for a member's stratum label, a low-cardinality string.
    """
    digest = f"md5(concat({quoted(salt)}, person_id))"
    hashed_df = members.select(
        "person_id", *aliased_exprs(stratum=stratum, digest=digest)
    ).withColumn("bucket", F.substring("digest", 1, HASH_BUCKET_DIGITS))
    bucket_window = Window.partitionBy("stratum", "part").orderBy("digest", "person_id")
    boundary_rows = (
        hashed_df.join(
            F.broadcast(_find_boundary_buckets(hashed_df, split_sizes)),
            ["stratum", "bucket"],
        )
        .withColumn("position", F.row_number().over(bucket_window))
        .filter("position = last_position")
        .collect()
    )
    split_order = list(split_sizes)
    when_clauses = [
        f"WHEN {stratum} = {quoted(row.stratum)}"
        f" AND ({digest}, person_id) <= ('{row.digest}', {row.person_id}L)"
        f" THEN {quoted(row.part)}"
        for row in sorted(boundary_rows, key=lambda row: split_order.index(row.part))
    ]
    return (
        F.expr(f"CASE {' '.join(when_clauses)} ELSE {quoted(rest)} END")
        if when_clauses
        else F.lit(rest)
    )


def _find_boundary_buckets(
    hashed_df: DataFrame, split_sizes: Mapping[str, str]
) -> DataFrame:
    """Return the bucket and position where each split ends, at most one row per stratum and split."""
    cumulative_sizes = accumulate(f" + ({size})" for size in split_sizes.values())
    split_ends = [
        (quoted(split), f"least(0{total}, n)")
        for split, total in zip(split_sizes, cumulative_sizes)
    ]
    return (
        hashed_df.groupBy("stratum", "bucket")
        .agg(*aliased_exprs(held="count(*)"))
        .select(
            "*",
            *aliased_exprs(
                n="sum(held) OVER (PARTITION BY stratum)",
                earlier="sum(held) OVER (PARTITION BY stratum ORDER BY bucket) - held",
            ),
        )
        .select("*", inline_rows(["part", "part_end"], split_ends))
        .filter("part_end > earlier AND part_end <= earlier + held")
        .select(
            "stratum",
            "bucket",
            "part",
            *aliased_exprs(last_position="part_end - earlier"),
        )
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_column: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index within each group, sorted by ``order_by``, which must have no ties.

    Rows are sorted once into evenly sized range partitions, regardless of skew in group sizes or
    leading sort keys. A row's index is its position in its partition plus its group's row count in
    earlier partitions. The partitions are materialized first so they are stable across task retries.
    """
    sort_keys = [*group_keys, *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.sum("held").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    ) - F.col("held")
    offsets = (
        partitioned_df.groupBy("_range", *group_keys)
        .agg(*aliased_exprs(held="count(*)", first_serial="min(_serial)"))
        .select(
            "_range",
            *group_keys,
            (preceding_count - F.col("first_serial")).alias("_shift"),
        )
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets), ["_range", *group_keys]
    )
    return joined_df.select(
        *df.columns, *aliased_exprs(**{index_column: "_serial + _shift"})
    )

"""Split pairwise comparisons within a large group into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.frames import join_totals_skew_safe
from caretier.runtime import materialize


def meet_in_tiles(
    rows: DataFrame, keys: Sequence[str], member: str, side: str, share: Column
) -> DataFrame:
    """Partition each group and replicate its rows into one tile per pair of partitions.

    Rows with the same ``side`` need not be compared. A side larger than one partition therefore
    gets dedicated partitions that are never paired with each other, while small sides are pooled.
    ``share`` is the fraction of a partition that a row occupies. Adds ``part``, the row's partition
    id, and the tile key columns ``low`` and ``high``, which are equal when a pooled partition is
    paired with itself.
    """
    keys = list(keys)
    sides = rows.groupBy(*keys, side).agg(F.sum(share).alias("share"))
    is_large = F.col("share") > 1
    pool = F.struct(
        is_large.alias("large"),
        F.when(is_large, F.col(side)).otherwise(0).alias("side"),
    )
    sides = materialize(sides.withColumn("camp", pool))
    pools = sides.groupBy(*keys, "camp").agg(F.ceil(F.sum("share")).alias("parts"))
    other_pools = pools.toDF(*keys, "rival", "rival_parts")
    side_pools = sides.drop("share").join(pools, [*keys, "camp"])

    paired = join_totals_skew_safe(
        join_totals_skew_safe(rows, side_pools, [*keys, side]), other_pools, keys
    )
    paired = paired.filter(~F.col("camp.large") | (F.col("camp") != F.col("rival")))
    paired = paired.withColumn(
        "rival_part", F.explode(F.sequence(F.lit(0), F.col("rival_parts") - 1))
    )
    part_id = F.xxhash64(
        *keys, "camp", F.pmod(F.xxhash64(*keys, member), F.col("parts"))
    )
    other_part_id = F.xxhash64(*keys, "rival", "rival_part")
    tile_keys = F.least(part_id, other_part_id).alias("low"), F.greatest(
        part_id, other_part_id
    ).alias("high")
    return paired.select(*rows.columns, part_id.alias("part"), *tile_keys)

"""DataFrame helpers for skewed corpora, where one key may account for a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.runtime import materialize, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum number of 64-bit rows in the ``prefilter_texts_by_id`` bitmap, regardless of ID count.
_FILTER_ROWS = 1 << 19


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with ``""``."""
    columns = F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    return docs_df.select(*columns).filter(F.col("doc_id").isNotNull())


def prefilter_texts_by_id(texts_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids_df``, allowing some false positives.

    A bitmap of hashed IDs drops the other rows during the scan, so a later join won't shuffle them.
    """
    bit_index = F.pmod(F.xxhash64("doc_id"), F.lit(64 * _FILTER_ROWS))
    bitmap_row = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = ids_df.groupBy(bitmap_row.alias("bitmap_row")).agg(
        F.bit_or(mask).alias("bitmap")
    )
    joined_df = texts_df.withColumn("bitmap_row", bitmap_row).join(
        F.broadcast(bitmap_df), "bitmap_row"
    )
    return joined_df.filter(F.col("bitmap").bitwiseAND(mask) != 0).select(
        *texts_df.columns
    )


def filter_texts_by_id(texts_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep exactly the rows whose ``doc_id`` is in ``ids_df``."""
    # Avoid a semi join, which Spark would push below the bitmap filter.
    return prefilter_texts_by_id(texts_df, ids_df).join(
        ids_df.select("doc_id").distinct(), "doc_id"
    )


def choose_num_groups(spark: SparkSession, num_records: int, target_size: int) -> int:
    """Choose enough groups to average at most ``target_size`` records and avoid idle tasks."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(num_records / target_size))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return materialize(df.select("*"))


def join_totals_skew_safe(
    df: DataFrame, totals_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to ``df`` without sending a hot key to a single task.

    A window would put all of a key's rows in one task, as would a join that reuses the aggregate's
    partitioning. After a checkpoint both sides are plain shuffles, which AQE splits when skewed.
    """
    return df.join(materialize(totals_df), keys, how)


def salt_groups(
    df: DataFrame, keys: Sequence[str], salt_key: Column, row_weight: Column
) -> DataFrame:
    """Salt groups by hashing ``salt_key``, adding the bucket count ``parts`` and salt ``part``.

    ``row_weight`` is the fraction of a bucket's capacity that a row uses. Buckets stay within
    capacity on average.
    """
    counts_df = df.groupBy(*keys).agg(F.ceil(F.sum(row_weight)).alias("parts"))
    joined_df = join_totals_skew_safe(
        df, counts_df.filter(F.col("parts") > 1), list(keys), "left"
    ).fillna({"parts": 1})
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64(*keys, salt_key), F.col("parts"))
    )

"""A Parquet table that supports crash-safe replacement of individual partitions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caretier.operators.frames import create_local_df


def get_inactive_slot(active_slot: str | None) -> str:
    """Return the slot to use for a partition's next version."""
    return "b" if active_slot == "a" else "a"


def replace_partitions(
    df: DataFrame, folder: str, partition_cols: Iterable[str]
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rebalancing writes each small partition as one file and splits large ones across tasks.
    """
    partition_cols = list(partition_cols)
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, mode="overwrite")


@dataclass(frozen=True)
class SlottedTable:
    """A double-buffered table with two directories (slots) per ``partition`` value.

    The caller writes a new version to the inactive slot, then commits it by recording that slot
    as active. An interrupted write therefore leaves the last committed version intact.
    """

    spark: SparkSession
    folder: str
    partition: str
    schema: str | StructType

    def read(self, slots: Mapping[str, str]) -> DataFrame:
        """Read each partition in ``slots`` from its given slot, listing no other directories."""
        paths = [
            f"{self.folder}/{self.partition}={key}/slot={slot}"
            for key, slot in slots.items()
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, slots: Mapping[str, str]) -> None:
        """Write ``df`` to the given slots. It must include the partition column as a string."""
        is_slot_b = F.col(self.partition).isin(
            [key for key, slot in slots.items() if slot == "b"]
        )
        slotted_df = df.withColumn("slot", F.when(is_slot_b, "b").otherwise("a"))
        replace_partitions(slotted_df, self.folder, [self.partition, "slot"])

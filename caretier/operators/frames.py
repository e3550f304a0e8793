"""DataFrame utilities shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]

MAX_BROADCAST_ROWS = 200_000

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery usable in any other DataFrame."""
    return df.groupBy().count().scalar()


def count_by_value_block(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``count``) and distinct values (``different``) by ``group_cols`` and ``block``.

    Integers are grouped into bitmap blocks of 64 consecutive values, so the distinct count is
    exact and consecutive IDs in a block are shuffled as one row. Any other value forms its own
    block, as does null, which has a distinct count of 0.
    """
    value = F.col(f"`{column}`")
    block = value
    distinct_count = F.sign(F.count(value)).cast("int")
    if dict(df.dtypes)[column] in INTEGRAL_TYPES:
        block = F.shiftright(value.cast("bigint"), 6)
        distinct_count = F.expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, int(`{column}` & 63)))), 0)"
        )
    agg_exprs = F.count("*").alias("count"), distinct_count.alias("different")
    return df.groupBy(*group_cols, block.alias("block")).agg(*agg_exprs)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Rows are assumed to be narrow. A larger DataFrame is returned unchanged for a regular join,
    where adaptive query execution handles any skew.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered from 1 in ``rank_col``.

    Each task keeps only its local top rows, so the window function sees at most ``limit`` rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(F.col("split").isin(*splits))

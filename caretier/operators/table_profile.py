"""Profile the sizes, missing values, distinct counts and date formats of any set of tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.dates import parse_date, format_year
from caretier.functions.sql import aliased_exprs, quoted, inline_rows
from caretier.operators.frames import (
    INTEGRAL_TYPES,
    Tables,
    create_local_df,
    union_by_name,
    top_rows,
    count_by_value_block,
)
from caretier.operators.validation import FULL_EXPORT_ROWS, RowRanges

ColumnsByTable = Mapping[str, Sequence[str]]

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8%.
SKETCH_REGISTER_BITS = 14

# SQL templates that map each value of these types to a unique integer.
NUMERIC_CASTS = {
    **dict.fromkeys(INTEGRAL_TYPES, "bigint({})"),
    "date": "bigint(unix_date({}))",
}


def build_table_inventory(
    tables: Tables,
    expected_rows: RowRanges = FULL_EXPORT_ROWS,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each table's size, rows per person and expected row count range, ranked largest first.

    If ``row_counts`` provides a ``row_count`` for each ``table_name``, no table is scanned.
    """
    if row_counts is None:
        row_counts = union_by_name(
            df.agg(*aliased_exprs(table_name=quoted(name), row_count="count(*)"))
            for name, df in tables.items()
        )
    table_metadata = create_local_df(
        row_counts.sparkSession,
        (
            (name, len(df.columns), *expected_rows.get(name, (None, None)))
            for name, df in tables.items()
        ),
        "table_name string, column_count int, expected_min bigint, expected_max bigint",
    )
    person_count = "max(if(table_name = 'person', row_count, NULL)) OVER ()"
    inventory = row_counts.select("table_name", "row_count").join(
        F.broadcast(table_metadata), "table_name"
    )
    return inventory.selectExpr(
        "table_name",
        "row_count",
        "column_count",
        f"try_divide(row_count, {person_count}) AS rows_per_person",
        "expected_min",
        "expected_max",
        "row_number() OVER (ORDER BY row_count DESC, table_name) AS size_rank",
    )


def missing_by_column(tables: Tables) -> DataFrame:
    """Count the nulls and empty strings in each column. Each table is scanned once."""

    def count_missing(name: str) -> DataFrame:
        df = tables[name]
        count_exprs = {
            f"missing_{index}": (
                f"count_if(`{column}` IS NULL OR `{column}` = '')"
                if dtype == "string"
                else f"count_if(`{column}` IS NULL)"
            )
            for index, (column, dtype) in enumerate(df.dtypes)
        }
        rows = zip(map(quoted, df.columns), count_exprs)
        return df.agg(
            *aliased_exprs(table_name=quoted(name), row_count="count(*)", **count_exprs)
        ).select(
            "table_name",
            "row_count",
            inline_rows(["column_name", "missing_rows"], rows),
        )

    return union_by_name(map(count_missing, tables))


def missing_by_table(tables: Tables) -> DataFrame:
    """Return each table's percentage of missing values and number of entirely empty columns."""
    return (
        missing_by_column(tables)
        .groupBy("table_name", "row_count")
        .agg(
            *aliased_exprs(
                column_count="int(count(*))",
                missing_cells="sum(missing_rows)",
                pct_missing="try_divide(100 * sum(missing_rows), sum(row_count))",
                empty_columns="int(count_if(row_count > 0 AND missing_rows = row_count))",
            )
        )
    )


def most_missing_columns(
    tables: Tables, top_n: int = 20, threshold_percent: int = 20
) -> DataFrame:
    """Return the ``top_n`` columns by missing percentage, among those above ``threshold_percent``."""
    incomplete_columns = (
        missing_by_column(tables)
        .filter(f"100 * missing_rows > {threshold_percent} * row_count")
        .select("*", *aliased_exprs(pct_missing="100 * missing_rows / row_count"))
        .drop("row_count")
    )
    order_by = [F.desc("pct_missing"), "table_name", "column_name"]
    return top_rows(incomplete_columns, order_by, top_n, "missing_rank")


def _unpivot_tables(
    tables: Tables, columns: ColumnsByTable, as_number: Mapping[str, str]
) -> tuple[list[DataFrame], DataFrame]:
    """Unpivot ``columns`` to ``(column_number, cell)`` rows and return them with a column lookup.

    ``as_number`` maps data types to SQL templates for numeric casts; other types are cast to string.
    One DataFrame is returned per target type present. This lets all tables share one aggregation
    per type, and the shuffle carries a column number instead of table and column names.
    """
    lookup_rows, dfs_by_type = [], defaultdict(list)
    for name, column_names in columns.items():
        dtypes = dict(tables[name].dtypes)
        casts_by_type = defaultdict(dict)
        for column_number, column in enumerate(column_names, start=len(lookup_rows)):
            dtype = dtypes[column]
            lookup_rows.append((column_number, name, column, dtype == "string"))
            cast_expr = as_number.get(dtype, "string({})").format(f"`{column}`")
            casts_by_type[dtype in as_number][str(column_number)] = cast_expr
        for is_numeric, casts in casts_by_type.items():
            long_df = (
                tables[name]
                .select(*aliased_exprs(**casts))
                .unpivot([], list(casts), "number", "cell")
            )
            dfs_by_type[is_numeric].append(
                long_df.selectExpr("int(number) AS column_number", "cell")
            )
    long_dfs = [union_by_name(dfs) for dfs in dfs_by_type.values()]
    schema = "column_number int, table_name string, column_name string, is_text boolean"
    return long_dfs, create_local_df(long_dfs[0].sparkSession, lookup_rows, schema)


def column_statistics(
    tables: Tables, columns: ColumnsByTable | None = None
) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total characters for strings."""
    columns = columns or {name: tables[name].columns for name in tables}
    long_dfs, column_lookup = _unpivot_tables(tables, columns, NUMERIC_CASTS)
    agg_exprs = aliased_exprs(
        size="sum(count)",
        empty="sum(if(block IS NULL, count, 0))",
        different="sum(different)",
        characters="sum(count * length(block))",
    )
    totals = union_by_name(
        count_by_value_block(long_df, "cell", ["column_number"])
        .groupBy("column_number")
        .agg(*agg_exprs)
        for long_df in long_dfs
    )
    return column_lookup.join(totals, "column_number", "left").select(
        "table_name",
        "column_name",
        *aliased_exprs(
            row_count="coalesce(size, 0)",
            null_count="coalesce(empty, 0)",
            distinct_count="coalesce(different, 0)",
            text_chars="if(is_text, coalesce(characters, 0), NULL)",
        ),
    )


def estimate_distinct(tables: Tables, columns: ColumnsByTable) -> DataFrame:
    """Estimate distinct counts per column with HyperLogLog; only the sketches are shuffled."""

    def estimate_column(name: str, column: str) -> DataFrame:
        # Hash the values first because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(xxhash64(`{column}`), {SKETCH_REGISTER_BITS})"
        agg_exprs = aliased_exprs(
            table_name=quoted(name),
            column_name=quoted(column),
            non_null_rows="count(*)",
            distinct_estimate=f"hll_sketch_estimate({sketch})",
        )
        return tables[name].filter(f"`{column}` IS NOT NULL").agg(*agg_exprs)

    return union_by_name(
        estimate_column(name, column)
        for name, column_names in columns.items()
        for column in column_names
    )


def count_dates_by_year(tables: Tables) -> DataFrame:
    """Count the rows of every ``*_date`` column by year, or as ``missing`` or ``unreadable``.

    Rows are aggregated by value first, so each distinct string is parsed only once.
    """
    date_columns = {
        name: [column for column in df.columns if column.endswith("_date")]
        for name, df in tables.items()
    }
    (long_df,), column_lookup = _unpivot_tables(tables, date_columns, as_number={})
    fallback_label = F.expr("if(cell IS NULL, 'missing', 'unreadable')")
    date_counts = (
        long_df.groupBy("column_number", "cell")
        .count()
        .withColumn("day", parse_date("cell"))
        .groupBy(
            "column_number",
            F.coalesce(format_year("day"), fallback_label).alias("date_group"),
        )
        .agg(
            *aliased_exprs(
                row_count="sum(count)",
                dashless_rows="sum(if(NOT contains(cell, '-'), count, 0))",
                first_date="min(day)",
                last_date="max(day)",
            )
        )
    )
    return column_lookup.join(date_counts, "column_number").drop(
        "column_number", "is_text"
    )

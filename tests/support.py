"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from caretier.schemas import (
    CAPTURE_COLUMNS,
    CLAIMS_COLUMNS,
    GROUND_TRUTH_COLUMNS,
    SCORING_JOB_COLUMNS,
)
from caretier.vocabulary import RISK_CLASSES

INPUT_COLUMNS = {
    **CLAIMS_COLUMNS,
    "score_output": {
        "line_id": "bigint",
        "run_name": "string",
        "person_id": "bigint",
        "output_line": "string",
    },
    "endpoint_capture": CAPTURE_COLUMNS,
    "ground_truth": GROUND_TRUTH_COLUMNS,
    "scoring_job": SCORING_JOB_COLUMNS,
}

# Claims dates are stored as raw strings, exactly as exported.
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct<data: string>": pa.struct([("data", pa.string())]),
}

_file_counter = count()


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns are null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in INPUT_COLUMNS[table_name].items()
    )
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = path / ".draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path / f"part-{next(_file_counter):06d}.parquet")


def write_dataset(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables, empty unless rows are given. Missing row IDs are generated."""
    for table_name in INPUT_COLUMNS:
        indexed_rows = enumerate(tables.get(table_name, ()))
        add_rows(
            data_dir,
            table_name,
            ({f"{table_name}_id": row_id, **row} for row_id, row in indexed_rows),
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    """Return the macro-averaged F1 score over the three risk classes."""
    class_masks = [
        (y_true == risk_class, y_pred == risk_class) for risk_class in RISK_CLASSES
    ]
    scores = [
        2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
        for actual, predicted in class_masks
    ]
    return sum(scores) / len(scores)


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(found, wanted), f"found {found}, wanted {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (value is None, value if not isinstance(value, list) else 0) for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

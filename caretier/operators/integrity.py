"""Integrity checks on the tables that the library builds and publishes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from caretier.functions.sql import array_sql, aliased_exprs, quoted, inline_rows
from caretier.operators.frames import row_count
from caretier.schemas import MEMBER_FEATURE_COLUMNS
from caretier.study import DEFAULT_STUDY, Study
from caretier.vocabulary import RISK_CLASSES, SPLITS

# Tolerances, in percentage points, for a split's deviation from its target and for class imbalance.
SPLIT_TOLERANCE = 1
CLASS_TOLERANCE = 2


def null_cells(df: DataFrame) -> str:
    """Return a SQL aggregate that counts nulls across all columns of ``df``."""
    nulls_per_row = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    return f"coalesce(sum({nulls_per_row}), 0)"


def check_training_table(
    training_df: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check nulls, split proportions, class balance and duplicate members in a single pass.

    Proportions are compared using integer arithmetic, so a value exactly at its tolerance passes.
    """
    class_counts = array_sql(
        f"count_if(risk_class = {quoted(tier)})" for tier in RISK_CLASSES
    )
    totals = training_df.agg(
        *aliased_exprs(
            size="greatest(count(*), 1)",
            null_cells=null_cells(training_df),
            repeats="count(*) - count(DISTINCT person_id)",
            classes=f"array_remove({class_counts}, 0L)",
            **{split: f"count_if(split = {quoted(split)})" for split in SPLITS},
        )
    )
    imbalance = "coalesce(array_max(classes) - array_min(classes), 0)"
    checks = {
        "null_cells": ("null_cells", "null_cells = 0"),
        **{
            f"split_{split}": (
                f"{split} / size",
                f"abs(100 * {split} - {percent} * size) <= {SPLIT_TOLERANCE} * size",
            )
            for split, percent in zip(SPLITS, study.split_percents)
        },
        "class_count": ("size(classes)", f"size(classes) = {len(RISK_CLASSES)}"),
        "class_balance": (
            f"{imbalance} / size",
            f"100 * {imbalance} <= {CLASS_TOLERANCE} * size",
        ),
        "duplicate_ids": ("repeats", "repeats = 0"),
    }
    rows = [
        (quoted(name), f"double({observed})", passed)
        for name, (observed, passed) in checks.items()
    ]
    return totals.select(inline_rows(["check_name", "observed", "passed"], rows))


def check_member_features(features: DataFrame, person: DataFrame) -> DataFrame:
    """Check for one row per person, nulls in each column, duplicate rows and column types.

    Informational metrics have a null ``passed``.
    """
    row_frequencies = features.groupBy(*features.columns).agg(
        *aliased_exprs(copies="count(*)")
    )
    null_count_exprs = {
        f"null_{name}": f"coalesce(sum(if({name} IS NULL, copies, 0)), 0)"
        for name in features.columns
    }
    totals = row_frequencies.agg(
        *aliased_exprs(
            size="coalesce(sum(copies), 0)",
            repeats="coalesce(sum(copies - 1), 0)",
            members="count(DISTINCT person_id)",
            first_id="min(person_id)",
            last_id="max(person_id)",
            **null_count_exprs,
        )
    ).withColumn("persons", row_count(person))

    def count_columns_of_type(data_type: type) -> int:
        return sum(isinstance(field.dataType, data_type) for field in features.schema)

    expected_string_count = list(MEMBER_FEATURE_COLUMNS.values()).count("string")
    expected_integer_count = len(MEMBER_FEATURE_COLUMNS) - expected_string_count
    observed_and_expected = {
        **{("null_cells", name): (f"null_{name}", 0) for name in features.columns},
        ("row_count", "all"): ("size", "persons"),
        ("distinct_members", "all"): ("members", "persons"),
        ("duplicate_rows", "all"): ("repeats", 0),
        ("total_null_cells", "all"): (" + ".join(null_count_exprs), 0),
        ("integer_columns", "all"): (
            count_columns_of_type(IntegralType),
            expected_integer_count,
        ),
        ("text_columns", "all"): (
            count_columns_of_type(StringType),
            expected_string_count,
        ),
        ("person_rows", "all"): ("persons", "NULL"),
        ("min_person_id", "all"): ("first_id", "NULL"),
        ("max_person_id", "all"): ("last_id", "NULL"),
    }
    rows = [
        (
            quoted(check),
            quoted(column),
            f"bigint({observed})",
            f"{observed} = {expected}",
        )
        for (check, column), (observed, expected) in observed_and_expected.items()
    ]
    return totals.select(
        inline_rows(["check_name", "column_name", "observed", "passed"], rows)
    )


def table_checksum_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that computes a table checksum independent of row order.

    It sums a 64-bit hash of each row, so two tables can be compared without a shuffle. ``xxhash64``
    skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    return f"struct(count(*) AS size, sum(cast(xxhash64({hash_inputs}) AS decimal(28, 0))) AS digest)"

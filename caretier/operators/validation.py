"""Data quality checks on raw claims, to be run before any downstream processing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caretier.errors import ChecksFailed
from caretier.functions.sql import aliased_exprs, quoted, inline_rows
from caretier.operators.frames import Tables, union_by_name, count_by_value_block

RowRanges = Mapping[str, tuple[int, int]]

# Expected row count ranges (inclusive) for exports of about 100,000 and about 1,000 members.
FULL_EXPORT_ROWS = {
    "person": (90_000, 110_000),
    "visit_occurrence": (4_000_000, 5_500_000),
    "condition_occurrence": (12_000_000, 13_500_000),
}
SMALL_EXPORT_ROWS = {
    "person": (900, 1_100),
    "visit_occurrence": (40_000, 55_000),
    "condition_occurrence": (150_000, 175_000),
}

# Tables in which every row must reference an existing person.
MEMBER_FACT_TABLES = (
    "visit_occurrence",
    "condition_occurrence",
    "drug_exposure",
    "observation_period",
)

# Primary keys are named <table>_id, with these exceptions.
PRIMARY_KEY_OVERRIDES = {"member_location": "location_id"}

REPORT_COLUMNS = ("check_name", "table_name", "observed", "passed", "detail")


def validate_claims(
    claims: Tables,
    expected_rows: RowRanges = FULL_EXPORT_ROWS,
    id_summary: DataFrame | None = None,
) -> DataFrame:
    """Check for empty tables, unexpected row counts, duplicate keys and orphan rows.

    Returns one row per check and table. All checks run even if some fail, and only key columns are
    read. Pass a precomputed ``summarize_ids`` result as ``id_summary`` to count orphans from it.
    """
    table_checks = [
        _size_and_key_checks(name, claims[name], expected_rows) for name in claims
    ]
    orphan_checks = [
        _orphan_check(name, claims, id_summary)
        for name in MEMBER_FACT_TABLES
        if name in claims
    ]
    return union_by_name([*table_checks, *orphan_checks])


def _build_check_row(
    check_name: str, table_name: str, observed: str, passed: str, detail: str
) -> tuple[str, ...]:
    return (
        quoted(check_name),
        quoted(table_name),
        observed,
        passed,
        f"concat({observed}, {quoted(detail)})",
    )


def _size_and_key_checks(
    name: str, table: DataFrame, expected_rows: RowRanges
) -> DataFrame:
    checks = [_build_check_row("row_count>0", name, "size", "size > 0", " rows")]
    if name in expected_rows:
        min_rows, max_rows = expected_rows[name]
        in_range = f"size BETWEEN {min_rows} AND {max_rows}"
        detail = f" rows, expected {min_rows}-{max_rows}"
        checks.append(
            _build_check_row("expected_row_count", name, "size", in_range, detail)
        )
    primary_key = PRIMARY_KEY_OVERRIDES.get(name, f"{name}_id")
    if primary_key in table.columns:
        # Rows with a null key count as duplicates of each other.
        duplicate_count_sql = "coalesce(sum(count - greatest(different, 1)), 0)"
        aggregates = aliased_exprs(
            size="coalesce(sum(count), 0)", surplus=duplicate_count_sql
        )
        totals = count_by_value_block(table, primary_key).agg(*aggregates)
        detail = f" rows repeat a {primary_key}"
        checks.append(
            _build_check_row(
                "primary_key_unique", name, "surplus", "surplus = 0", detail
            )
        )
    else:
        totals = table.agg(*aliased_exprs(size="count(*)"))
    return totals.select(inline_rows(REPORT_COLUMNS, checks))


def _orphan_check(name: str, claims: Tables, id_summary: DataFrame | None) -> DataFrame:
    fact_table = claims[name]
    tables_missing_key = [
        table
        for table in (name, "person")
        if table not in claims or "person_id" not in claims[table].columns
    ]
    if tables_missing_key:
        totals = fact_table.agg(*aliased_exprs(orphans="count(*)"))
        passed = "false"
        detail = f" rows can't be matched: no person_id in {tables_missing_key[0]}"
    else:
        if id_summary is None:
            # Pre-aggregate to one row per person_id so that a hot key can't skew the join.
            orphan_counts = (
                fact_table.groupBy("person_id")
                .count()
                .join(claims["person"], "person_id", "anti")
            )
        else:
            orphan_counts = id_summary.filter("person_rows = 0").selectExpr(
                f"{name}_rows AS count"
            )
        totals = orphan_counts.agg(*aliased_exprs(orphans="coalesce(sum(count), 0)"))
        passed = "orphans = 0"
        detail = " rows have no known person"
    check = _build_check_row(
        "person_id_referential_integrity", name, "orphans", passed, detail
    )
    return totals.select(inline_rows(REPORT_COLUMNS, [check]))


def failed_checks(report: DataFrame) -> list[str]:
    """Return a message for each failed check with its name, subject and observed value."""
    name_columns = [column for column in report.columns if column.endswith("_name")]
    return sorted(
        f"{' '.join(check[column] for column in name_columns)} (observed {check.observed})"
        for check in report.filter("NOT passed").collect()
    )


def require_passed(report: DataFrame, subject: str) -> None:
    """Raise ``ChecksFailed`` if any check in ``report`` failed."""
    failures = failed_checks(report)
    if failures:
        raise ChecksFailed(subject, failures)

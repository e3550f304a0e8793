"""Expressions for risk tiers, class indices and utilization scores. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretier.functions.sql import array_sql, quoted
from caretier.vocabulary import PROBABILITY_COLUMNS, RISK_CLASSES

TIER_ARRAY = array_sql(map(quoted, RISK_CLASSES))


def tier_index(tier_col: str) -> Column:
    """Map Low, Medium and High to class indices 0, 1 and 2, and any other value to null."""
    cases = (
        f"WHEN {quoted(name)} THEN {index}" for index, name in enumerate(RISK_CLASSES)
    )
    return F.expr(f"CASE {tier_col} {' '.join(cases)} END")


def tier_name(index_col: str) -> Column:
    """Map a class index to its tier name."""
    return F.expr(f"get({TIER_ARRAY}, {index_col})")


def most_likely_tier() -> Column:
    """Return the tier with the highest probability. Ties go to the lower tier."""
    pairs = zip(PROBABILITY_COLUMNS, map(quoted, RISK_CLASSES))
    cases = " ".join(f"WHEN {column} THEN {tier}" for column, tier in pairs)
    return F.expr(f"CASE greatest({', '.join(PROBABILITY_COLUMNS)}) {cases} END")


def probability_columns(array_col: str) -> dict[str, Column]:
    """Split an array of three probabilities into one named column per tier."""
    return {
        name: F.get(array_col, index) for index, name in enumerate(PROBABILITY_COLUMNS)
    }


def utilization_score(
    visits_col: str, inpatient_col: str, eras_col: str, inpatient_weight: int
) -> Column:
    """Score one point per visit and per drug era, plus ``inpatient_weight`` per inpatient stay."""
    return F.expr(f"{visits_col} + {inpatient_weight} * {inpatient_col} + {eras_col}")

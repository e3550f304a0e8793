"""Parse raw batch scoring output and build a ranked outreach worklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.payloads import parse_trailing_probabilities
from caretier.functions.sql import aliased_exprs, quoted
from caretier.functions.tiers import most_likely_tier
from caretier.operators.ranking import with_row_index
from caretier.vocabulary import PROBABILITY_COLUMNS, RISK_CLASSES

_VALID_LINE_PREDICATE = "person_id IS NOT NULL AND get(probabilities, 0) IS NOT NULL"

# SQL aggregates for the share of rows predicted as each tier.
TIER_SHARES = {
    f"share_{tier.lower()}": f"avg(int(predicted_risk = {quoted(tier)}))"
    for tier in RISK_CLASSES
}


def _with_probabilities(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "probabilities", parse_trailing_probabilities(F.col("output_line"))
    )


def get_latest_scores(lines: DataFrame) -> DataFrame:
    """Return the probabilities and predicted tier from the latest valid line per run and member."""
    # Exclude invalid lines inside the aggregate. Filtering first would parse every line twice.
    valid_line_id = f"if({_VALID_LINE_PREDICATE}, line_id, NULL)"
    latest_probabilities = {
        name: f"max_by(probabilities[{index}], {valid_line_id})"
        for index, name in enumerate(PROBABILITY_COLUMNS)
    }
    return (
        _with_probabilities(lines)
        .groupBy("run_name", "person_id")
        .agg(*aliased_exprs(line_id=f"max({valid_line_id})", **latest_probabilities))
        .filter("line_id IS NOT NULL")
        .withColumns(
            {
                "predicted_risk": most_likely_tier(),
                "confidence": F.greatest(*PROBABILITY_COLUMNS),
            }
        )
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with the rejection reason in ``problem``. Blank lines are ignored."""
    reason = "if(person_id IS NULL, 'no member', 'fewer than three numbers')"
    return (
        _with_probabilities(lines.filter(F.col("output_line").rlike(r"\S")))
        .filter(f"NOT ({_VALID_LINE_PREDICATE})")
        .select(
            "line_id",
            "run_name",
            "person_id",
            *aliased_exprs(problem=reason),
            "output_line",
        )
    )


def rank_worklist(scores: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based ``priority_rank`` within each group, by descending High-risk probability."""
    return with_row_index(
        scores, [F.desc("proba_high"), "person_id"], "priority_rank", group_keys
    )

"""Baseline statistics of the training features, used to monitor live traffic for drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caretier.functions.sql import array_sql, aliased_exprs, quoted
from caretier.operators.distributions import count_feature_values
from caretier.schemas import NUMERIC_INPUTS

CONSTRAINT_COLUMNS = (
    "completeness",
    "is_integral",
    "is_non_negative",
    "min_value",
    "max_value",
)
PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# A KLL sketch of this size takes under 30 kB and has a rank error below 0.3%.
SKETCH_SIZE = 1024


def vector_statistics(encoded_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute statistics and suggested constraints for each position in ``features``."""
    return (
        encoded_df.selectExpr("posexplode(features) AS (position, value)")
        .groupBy("position")
        .agg(
            *aliased_exprs(
                feature=f"{array_sql(map(quoted, feature_names))}[position]",
                feature_position="position + 1",
                item_count="count(*)",
                mean="avg(value)",
                std_dev="stddev_samp(value)",
                min_value="min(value)",
                max_value="max(value)",
                completeness="count(value) / count(*)",
                is_integral="every(value = rint(value))",
                is_non_negative="min(value) >= 0",
            )
        )
        .drop("position")
    )


def numeric_constraints(train_df: DataFrame) -> DataFrame:
    """Compute the ``vector_statistics`` constraints for the numeric features only."""
    df = train_df.selectExpr(
        f"cast({array_sql(NUMERIC_INPUTS)} AS array<double>) AS features"
    )
    return vector_statistics(df, NUMERIC_INPUTS).select("feature", *CONSTRAINT_COLUMNS)


def empirical_cdf_steps(train_df: DataFrame) -> DataFrame:
    """Compute each numeric feature's exact empirical CDF as intervals covering the real line.

    Each interval is ``(above, up_to]`` between consecutive training values; null is unbounded.
    ``below`` and ``through`` are the cumulative row counts at those bounds, out of ``train_rows``.
    """
    window_sql = "OVER (PARTITION BY feature ORDER BY value)"
    cumulative_df = count_feature_values(train_df, NUMERIC_INPUTS).select(
        "*",
        *aliased_exprs(
            previous=f"lag(value) {window_sql}",
            reached=f"sum(weight) {window_sql}",
            train_rows="sum(weight) OVER (PARTITION BY feature)",
        ),
    )
    step_template = "struct({} AS above, {} AS up_to, {} AS below, reached AS through)"
    step_sql = step_template.format("previous", "value", "reached - weight")
    upper_tail_sql = step_template.format("value", "bigint(NULL)", "reached")
    steps_sql = f"if(reached < train_rows, array({step_sql}), array({step_sql}, {upper_tail_sql}))"
    return cumulative_df.selectExpr("feature", f"inline({steps_sql})", "train_rows")


def build_quantile_sketches(train_df: DataFrame) -> DataFrame:
    """Build one mergeable KLL sketch per numeric feature, with its exact count, min and max."""
    return (
        train_df.unpivot([], list(NUMERIC_INPUTS), "feature", "value")
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                item_count="count(*)",
                min_value="double(min(value))",
                max_value="double(max(value))",
                sketch=f"kll_sketch_agg_double(double(value), {SKETCH_SIZE})",
            )
        )
    )


def quantiles_from_sketches(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the given percentiles from each sketch in ``df``."""
    ranks_sql = array_sql(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, {ranks_sql})"
    map_sql = f"map_from_arrays({array_sql(map(str, percentiles))}, {quantiles_sql})"
    return df.selectExpr(
        "*", f"explode({map_sql}) AS (percent_point, quantile_value)"
    ).select(
        "feature",
        "percent_point",
        "item_count",
        "min_value",
        "max_value",
        "quantile_value",
    )

"""Hourly checks of live traffic: data quality, drift, model quality and bias.

Each check has two stages. A ``count_*`` function reduces events to partial aggregates that are
additive across batches, and a ``report_*`` function merges them into an hourly report. The same
pair therefore supports both batch jobs and streams in which late events update an earlier hour.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.sql import array_sql, aliased_exprs, quoted
from caretier.functions.tiers import TIER_ARRAY
from caretier.operators.events import HOURLY_KEYS
from caretier.operators.frames import create_local_df, union_by_name
from caretier.operators.metrics import compute_classification_metrics
from caretier.runtime import materialize
from caretier.schemas import NUMERIC_INPUTS
from caretier.vocabulary import RISK_CLASSES

VIOLATION_COLUMNS = (
    "missing_count",
    "fractional_count",
    "negative_count",
    "out_of_range_count",
)
DRIFT_THRESHOLD = Fraction(1, 10)

_FEATURE_AT_POSITION = f"{array_sql(map(quoted, NUMERIC_INPUTS))}[position]"


@dataclass(frozen=True)
class RequestLayout:
    """Layout of the feature vectors an endpoint accepts. The numeric model inputs come first.

    Attributes:
        width: Expected vector length. A vector of any other length is entirely invalid.
        facet_position: 1-based position of the 0/1 indicator for the group monitored for bias.
            If None, every event is outside the group.
    """

    width: int = 76
    facet_position: int | None = 23

    @classmethod
    def of(
        cls, feature_names: Sequence[str], facet: str = "gender_Male"
    ) -> "RequestLayout":
        """Build the layout from a model's feature names."""
        position = feature_names.index(facet) + 1 if facet in feature_names else None
        return cls(len(feature_names), position)


DEFAULT_LAYOUT = RequestLayout()


def with_numeric_inputs(
    events: DataFrame, layout: RequestLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add numeric ``inputs`` and ``in_facet`` from ``features``, with nulls if its length is wrong."""
    has_valid_width = f"array_size(features) = {layout.width}"
    facet_flag = (
        f"try_element_at(features, {layout.facet_position})"
        if layout.facet_position
        else "0"
    )
    null_inputs = f"array_repeat(double(NULL), {len(NUMERIC_INPUTS)})"
    return events.select(
        "*",
        *aliased_exprs(
            inputs=f"if({has_valid_width}, slice(features, 1, {len(NUMERIC_INPUTS)}), {null_inputs})",
            in_facet=f"if({has_valid_width}, {facet_flag} = 1, NULL)",
        ),
    )


def _count_input_values(events: DataFrame) -> DataFrame:
    """Count events per hour, feature and value, so each value is joined to a baseline only once."""
    return (
        events.selectExpr(*HOURLY_KEYS, "posexplode(inputs) AS (position, value)")
        .groupBy(*HOURLY_KEYS, "position", "value")
        .agg(*aliased_exprs(seen="count(*)", feature=_FEATURE_AT_POSITION))
    )


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group ``counts`` by ``keys`` and sum all other columns."""
    sum_exprs = {name: f"sum({name})" for name in counts.columns if name not in keys}
    return counts.groupBy(*keys).agg(*aliased_exprs(**sum_exprs))


def count_violations(events: DataFrame, constraints: DataFrame) -> DataFrame:
    """Count missing, fractional, negative and out-of-range values for each numeric input."""
    rules = (
        "value IS NULL",
        "value != rint(value)",
        "value < 0",
        "value NOT BETWEEN lo AND hi",
    )
    count_exprs = {
        name: f"sum(if({rule}, seen, 0))"
        for name, rule in zip(VIOLATION_COLUMNS, rules)
    }
    feature_bounds = constraints.selectExpr(
        "feature", "min_value AS lo", "max_value AS hi"
    )
    return (
        _count_input_values(events)
        .join(F.broadcast(feature_bounds), "feature", "left")
        .groupBy(*HOURLY_KEYS, "feature")
        .agg(*aliased_exprs(events="sum(seen)", **count_exprs))
    )


def report_violations(counts: DataFrame) -> DataFrame:
    """Flag and count the features that violated a constraint in each hour."""
    violated_feature_count = (
        f"int(count_if(violated) OVER (PARTITION BY {', '.join(HOURLY_KEYS)}))"
    )
    return (
        sum_counts(counts, [*HOURLY_KEYS, "feature"])
        .select(
            "*",
            *aliased_exprs(violated=f"greatest({', '.join(VIOLATION_COLUMNS)}) > 0"),
        )
        .select("*", *aliased_exprs(features_violated=violated_feature_count))
    )


def count_by_baseline_bin(events: DataFrame, baseline_bins: DataFrame) -> DataFrame:
    """Count live values in each bin of the training distribution.

    Bins have integer upper bounds, so a value falls in the same bin as its ceiling, and values
    outside the training range can be clamped to its edges. Each distinct ceiling is looked up once
    across all hours, and the counts are joined to their bins on feature and ceiling.
    """
    bin_edges = baseline_bins.select(
        "feature",
        *aliased_exprs(
            ceiling="coalesce(up_to, above + 1)",
            step="struct(below, through, train_rows)",
        ),
    )
    feature_bounds = bin_edges.groupBy("feature").agg(
        *aliased_exprs(lo="min(ceiling)", hi="max(ceiling)")
    )
    live_counts = materialize(
        events.selectExpr(*HOURLY_KEYS, "posexplode(inputs) AS (position, value)")
        .filter("value IS NOT NULL")
        .withColumn("feature", F.expr(_FEATURE_AT_POSITION))
        .join(F.broadcast(feature_bounds), "feature", "left")
        .groupBy(
            *HOURLY_KEYS,
            "feature",
            *aliased_exprs(ceiling="ceil(least(greatest(value, lo), hi))"),
        )
        .agg(*aliased_exprs(seen="count(*)"))
    )
    enclosing_bin = "last(step, true) OVER (PARTITION BY feature ORDER BY ceiling DESC)"
    bin_lookup = (
        union_by_name([live_counts.select("feature", "ceiling"), bin_edges])
        .groupBy("feature", "ceiling")
        .agg(*aliased_exprs(step="max(step)"))
        .withColumn("step", F.expr(enclosing_bin))
        .filter("step IS NOT NULL")
        .select("feature", "ceiling", "step.*")
    )
    return (
        live_counts.join(bin_lookup, ["feature", "ceiling"])
        .groupBy(*HOURLY_KEYS, "feature", "below", "through", "train_rows")
        .agg(*aliased_exprs(seen="sum(seen)"))
    )


def report_drift(counts: DataFrame, limit: Fraction = DRIFT_THRESHOLD) -> DataFrame:
    """Report the maximum gap between the live and training CDFs over all training values.

    Between two bins with live values, the live CDF is flat while the training CDF rises. The gap
    therefore peaks just before or at the end of such a bin, so only those points are evaluated.
    Gaps are compared as integers over a common denominator.
    """
    group_keys = [*HOURLY_KEYS, "feature", "train_rows"]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"

    def product_sql(a: str, b: str) -> str:
        return f"cast({a} AS decimal(16, 0)) * cast({b} AS decimal(16, 0))"

    def gap_sql(live_count: str, train_count: str) -> str:
        return f"abs({product_sql(live_count, 'train_rows')} - {product_sql(train_count, 'value_count')})"

    max_gap = f"max(greatest({gap_sql('reached - seen', 'below')}, {gap_sql('reached', 'through')}))"
    denominator = product_sql("value_count", "train_rows")
    window_exprs = aliased_exprs(
        reached=f"sum(seen) OVER ({partition_clause} ORDER BY below)",
        value_count=f"sum(seen) OVER ({partition_clause})",
    )
    return (
        sum_counts(counts, [*group_keys, "below", "through"])
        .select("*", *window_exprs)
        .groupBy(*group_keys, "value_count")
        .agg(
            *aliased_exprs(
                max_cdf_gap=f"double({max_gap}) / double({denominator})",
                drifted=f"{limit.denominator} * {max_gap} > {limit.numerator} * {denominator}",
            )
        )
        .drop("train_rows")
    )


def count_outcomes(
    labeled_events: DataFrame, extra_keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count labeled events per hour, true tier and predicted tier. A ``weight`` of -1 retracts one."""
    grouped = labeled_events.groupBy(
        *HOURLY_KEYS, *extra_keys, "true_risk", "predicted_risk"
    )
    return grouped.agg(*aliased_exprs(seen=f"sum({weight})"))


def report_model_quality(counts: DataFrame) -> DataFrame:
    """Report hourly accuracy, macro-averaged metrics, High-risk recall and the confusion matrix."""
    metrics_df = compute_classification_metrics(counts, HOURLY_KEYS, weight="seen")
    return metrics_df.withColumnRenamed("members", "labeled_events").drop("per_class")


def report_bias(counts: DataFrame) -> DataFrame:
    """Compare each tier's selection rate and recall between ``in_facet`` events and the rest."""

    def count_sql(condition: str) -> str:
        return f"sum(if({condition}, seen, 0))"

    def selection_rate_sql(group: str) -> str:
        return f"try_divide({count_sql(f'{group} AND predicted_risk = risk_class')}, {count_sql(group)})"

    in_facet = "in_facet"
    not_in_facet = "NOT in_facet"
    is_true_class = "true_risk = risk_class"
    facet_rate = selection_rate_sql(in_facet)
    rest_rate = selection_rate_sql(not_in_facet)
    facet_recall = selection_rate_sql(f"{in_facet} AND {is_true_class}")
    rest_recall = selection_rate_sql(f"{not_in_facet} AND {is_true_class}")
    return (
        counts.filter("in_facet IS NOT NULL")
        .selectExpr("*", f"explode({TIER_ARRAY}) AS risk_class")
        .groupBy(*HOURLY_KEYS, "risk_class")
        .agg(
            *aliased_exprs(
                facet_events=count_sql(in_facet),
                rest_events=count_sql(not_in_facet),
                facet_rate=facet_rate,
                rest_rate=rest_rate,
                rate_difference=f"{facet_rate} - {rest_rate}",
                rate_ratio=f"try_divide({facet_rate}, {rest_rate})",
                recall_difference=f"{facet_recall} - {rest_recall}",
            )
        )
    )


def summarize_reports(
    model_quality: DataFrame, bias: DataFrame, violations: DataFrame
) -> DataFrame:
    """Aggregate the hourly model quality, bias and data quality reports into one row per tier."""
    predicted_indices = {
        f"predicted_{tier.lower()}": index for index, tier in enumerate(RISK_CLASSES)
    }
    matrix_rows = f"explode(map_from_arrays({TIER_ARRAY}, confusion_matrix)) AS (risk_class, guesses)"
    tiers = create_local_df(
        model_quality.sparkSession, zip(RISK_CLASSES), "risk_class string"
    )

    def pooled_rate_sql(group: str) -> str:
        return (
            f"try_divide(sum(rint({group}_rate * {group}_events)), sum({group}_events))"
        )

    by_tier = union_by_name(
        [tiers, model_quality.selectExpr(matrix_rows), bias]
    ).groupBy("risk_class")
    agg_exprs = aliased_exprs(
        support="coalesce(sum(aggregate(guesses, 0L, (total, cell) -> total + cell)), 0)",
        **{
            name: f"coalesce(sum(guesses[{index}]), 0)"
            for name, index in predicted_indices.items()
        },
        facet_events="coalesce(sum(facet_events), 0)",
        rest_events="coalesce(sum(rest_events), 0)",
        rate_difference=f"{pooled_rate_sql('facet')} - {pooled_rate_sql('rest')}",
    )
    correct_count = " + ".join(
        f"confusion_matrix[{index}][{index}]" for index in predicted_indices.values()
    )
    overall_metrics = {
        "missing_count": violations.selectExpr("coalesce(sum(missing_count), 0)"),
        "out_of_range_count": violations.selectExpr(
            "coalesce(sum(out_of_range_count), 0)"
        ),
        "accuracy": model_quality.selectExpr(
            f"try_divide(sum({correct_count}), sum(labeled_events))"
        ),
    }
    return by_tier.agg(*agg_exprs).withColumns(
        {name: df.scalar() for name, df in overall_metrics.items()}
    )

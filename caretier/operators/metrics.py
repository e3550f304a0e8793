"""Classification metrics for predicted risk tiers.

Predictions are rows with ``true_risk`` and ``predicted_risk``, plus the three probability
columns for ROC AUC. ``keys`` define the groups, such as run and split, to evaluate separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretier.functions.sql import (
    array_sql,
    aliased_exprs,
    quoted,
    round_ratio,
    inline_rows,
)
from caretier.functions.tiers import TIER_ARRAY
from caretier.vocabulary import PROBABILITY_COLUMNS, RISK_CLASSES

AUDIT_COLUMNS = ("gender", "race", "age_band")

SCORE_CARD_TYPE = """struct<
    members: bigint, macro_f1: double, accuracy: double, high_risk_recall: double,
    roc_auc_ovr: double,
    per_class: map<string, struct<precision: double, recall: double, f1: double, support: bigint>>,
    confusion_matrix: array<array<bigint>>>"""

_CLASSES = range(len(RISK_CLASSES))


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _sum_over_classes_sql(field: str) -> str:
    return "({})".format(
        " + ".join(f"per_class[{index}].{field}" for index in _CLASSES)
    )


def _class_metrics_sql(index: int) -> str:
    true_positives = f"confusion_matrix[{index}][{index}]"
    support = " + ".join(f"confusion_matrix[{index}][{column}]" for column in _CLASSES)
    predicted_count = " + ".join(
        f"confusion_matrix[{row}][{index}]" for row in _CLASSES
    )
    return f"""struct(
        {quoted(RISK_CLASSES[index])} AS risk_class,
        {support} AS support,
        {predicted_count} AS predicted,
        {true_positives} AS hits,
        confusion_matrix[{index}] AS predicted_as,
        {_safe_divide_sql(true_positives, predicted_count)} AS class_precision,
        {_safe_divide_sql(true_positives, support)} AS class_recall,
        {_safe_divide_sql(f"2 * {true_positives}", f"{predicted_count} + {support}")} AS class_f1)"""


def compute_classification_metrics(
    predictions: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return one row per group with its confusion matrix and the unrounded metrics derived from it.

    Matrix rows are true tiers and columns are predicted tiers. ``per_class`` lists support,
    precision, recall and F1 by tier, treating 0/0 as 0; macro metrics average all three tiers.
    For pre-aggregated input, ``weight`` gives the count that each row represents.
    """
    confusion_matrix = array_sql(
        array_sql(
            f"sum(if(true_risk = {actual} AND predicted_risk = {predicted}, {weight}, 0))"
            for predicted in map(quoted, RISK_CLASSES)
        )
        for actual in map(quoted, RISK_CLASSES)
    )
    macro_exprs = {
        f"macro_{name}": f"{_sum_over_classes_sql(f'class_{name}')} / {len(RISK_CLASSES)}"
        for name in ("precision", "recall", "f1")
    }
    overall_exprs = aliased_exprs(
        members=_sum_over_classes_sql("support"),
        accuracy=_safe_divide_sql(
            _sum_over_classes_sql("hits"), _sum_over_classes_sql("support")
        ),
        **macro_exprs,
        high_risk_recall="element_at(per_class, -1).class_recall",
    )
    return (
        predictions.groupBy(*keys)
        .agg(*aliased_exprs(confusion_matrix=confusion_matrix))
        .select(
            "*", *aliased_exprs(per_class=array_sql(map(_class_metrics_sql, _CLASSES)))
        )
        .select("*", *overall_exprs)
    )


def explode_class_metrics(metrics_df: DataFrame) -> DataFrame:
    """Explode ``per_class`` from ``compute_classification_metrics`` into one row per tier."""
    return metrics_df.selectExpr("*", "inline(per_class)")


def count_confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the nine cells of each group's confusion matrix as rows, including zero counts."""
    cells = [
        (quoted(actual), quoted(predicted), f"confusion_matrix[{row}][{column}]")
        for row, actual in enumerate(RISK_CLASSES)
        for column, predicted in enumerate(RISK_CLASSES)
    ]
    cell_rows = inline_rows(["true_risk", "predicted_risk", "members"], cells)
    return compute_classification_metrics(predictions, keys).select(*keys, cell_rows)


def compute_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per group and tier, and each group's ``mean_auc``.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    Pairs are never materialized. Rows are aggregated by probability, and the distinct probabilities
    are range-partitioned evenly. A cumulative sum counts the concordant pairs within each
    partition, and the partition totals give those that span partitions.
    """
    curve_keys = [*keys, "risk_class"]
    class_scores = zip(map(quoted, RISK_CLASSES), PROBABILITY_COLUMNS)
    score_counts = (
        predictions.select(
            *keys, "true_risk", inline_rows(["risk_class", "score"], class_scores)
        )
        .groupBy(*curve_keys, "score")
        .agg(
            *aliased_exprs(
                positives="count_if(true_risk = risk_class)",
                negatives="count_if(true_risk != risk_class)",
            )
        )
        .repartitionByRange(*curve_keys, "score")
        .select(
            "*",
            *aliased_exprs(
                part="spark_partition_id()", won="positives * (negatives / 2)"
            ),
        )
    )
    totals = _merge_roc_steps(
        _merge_roc_steps(score_counts, [*curve_keys, "part"], "score"),
        curve_keys,
        "part",
    )
    group_window = Window.partitionBy(*keys)
    has_all_classes = F.count("auc").over(group_window) == len(RISK_CLASSES)
    return (
        totals.select(
            "*", *aliased_exprs(auc="try_divide(won, double(positives) * negatives)")
        )
        .withColumn(
            "mean_auc", F.when(has_all_classes, F.avg("auc").over(group_window))
        )
        .drop("won")
    )


def _merge_roc_steps(steps: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge ROC steps, counting each positive as concordant with all negatives in lower steps."""
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("negatives")
    return (
        steps.withColumn("lower", negatives_below)
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                positives="sum(positives)",
                negatives="sum(negatives)",
                won="sum(won + double(positives) * lower)",
            )
        )
    )


def build_score_card(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with a ``metrics`` struct, rounded to four decimal places.

    Predictions without probability columns are treated as hard labels, so a tier's ROC AUC is the
    mean of its true-positive and true-negative rates. Predictions with probabilities are read twice.
    """
    metrics_df = compute_classification_metrics(predictions, keys)
    if set(PROBABILITY_COLUMNS) <= set(predictions.columns):
        auc_df = (
            compute_roc_auc(predictions, keys)
            .groupBy(*keys)
            .agg(*aliased_exprs(mean_auc="max(mean_auc)"))
        )
        metrics_df = metrics_df.join(auc_df, list(keys))
    else:
        class_auc = """(try_divide(c.hits, c.support)
                   + 1 - try_divide(c.predicted - c.hits, members - c.support)) / 2"""
        mean_auc = f"aggregate(per_class, 0D, (total, c) -> total + {class_auc}) / size(per_class)"
        metrics_df = metrics_df.select("*", *aliased_exprs(mean_auc=mean_auc))
    metrics_struct = f"""struct(
        members,
        {round_ratio("macro_f1")} AS macro_f1,
        {round_ratio("accuracy")} AS accuracy,
        {round_ratio("high_risk_recall")} AS high_risk_recall,
        {round_ratio("mean_auc")} AS roc_auc_ovr,
        map_from_arrays({TIER_ARRAY}, transform(per_class, c -> named_struct(
            'precision', {round_ratio("c.class_precision")},
            'recall', {round_ratio("c.class_recall")},
            'f1', {round_ratio("c.class_f1")},
            'support', c.support))) AS per_class,
        confusion_matrix)"""
    return metrics_df.select(*keys, *aliased_exprs(metrics=metrics_struct))


def recall_by_slice(
    predictions: DataFrame,
    keys: Sequence[str],
    slice_columns: Sequence[str] = AUDIT_COLUMNS,
    min_members: int = 30,
) -> DataFrame:
    """Compute the recall of each true tier for each value of the ``slice_columns``.

    Groups with fewer than ``min_members`` are too small to evaluate and are excluded.
    """
    slice_exprs = [(quoted(name), f"string({name})") for name in slice_columns]
    return (
        predictions.select("*", inline_rows(["slice_name", "slice_value"], slice_exprs))
        .filter("slice_value IS NOT NULL")
        .groupBy(
            *keys, "slice_name", "slice_value", *aliased_exprs(risk_class="true_risk")
        )
        .agg(
            *aliased_exprs(
                members="count(*)", hits="count_if(predicted_risk = true_risk)"
            )
        )
        .filter(f"members >= {min_members}")
        .select("*", *aliased_exprs(class_recall=round_ratio("hits / members", 3)))
    )

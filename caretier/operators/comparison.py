"""Evaluation of scoring runs against ground truth, other runs and two simple baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs
from caretier.operators.frames import filter_splits, row_count
from caretier.operators.metrics import build_score_card
from caretier.operators.ranking import rank_tercile
from caretier.operators.scores import TIER_SHARES
from caretier.vocabulary import RISK_CLASSES

MAJORITY_BASELINE = "b1_majority_class"
VISITS_BASELINE = "b2_visits_tercile_rule"

# High-risk false negatives are the costly error, so a champion must reach this High-risk recall.
HIGH_RECALL_FLOOR = 0.70


def with_ground_truth(scores_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Inner join scores to the training table, renaming its ``risk_class`` to ``true_risk``."""
    return scores_df.join(
        training_df.withColumnRenamed("risk_class", "true_risk"), "person_id"
    )


def production_agreement(scores_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute each run's coverage, label agreement and tier shares on the production split."""
    production_df = filter_splits(training_df, "production")
    agg_exprs = aliased_exprs(
        scored_members="count(*)",
        agreement="avg(int(predicted_risk = true_risk))",
        **TIER_SHARES,
    )
    unscored_count = row_count(production_df) - F.col("scored_members")
    return (
        with_ground_truth(scores_df, production_df)
        .groupBy("run_name")
        .agg(*agg_exprs)
        .withColumn("unscored_members", unscored_count)
        .select(
            "run_name", "scored_members", "unscored_members", "agreement", *TIER_SHARES
        )
    )


def baseline_predictions(training_df: DataFrame) -> DataFrame:
    """Predict the train split's majority class and the past-visit tercile for each test member.

    If the train split is empty, the majority class is undefined and no rows are returned.
    """
    class_counts = dict(
        filter_splits(training_df, "train").groupBy("risk_class").count().collect()
    )
    majority_class = max(RISK_CLASSES, key=lambda tier: class_counts.get(tier, 0))
    predictions_df = filter_splits(training_df, "test").select(
        "person_id",
        F.col("risk_class").alias("y_true"),
        F.lit(majority_class).alias(MAJORITY_BASELINE),
        rank_tercile(training_df, "total_visits").alias(VISITS_BASELINE),
    )
    return predictions_df if class_counts else predictions_df.limit(0)


def baseline_scorecards(predictions_df: DataFrame) -> DataFrame:
    """Build a scorecard for each baseline in the output of ``baseline_predictions``."""
    baseline_cols = [MAJORITY_BASELINE, VISITS_BASELINE]
    majority_class_expr = f"if(baseline = '{MAJORITY_BASELINE}', predicted_risk, NULL)"
    unpivoted_df = predictions_df.unpivot(
        "y_true", baseline_cols, "baseline", "predicted_risk"
    ).select(
        "*", *aliased_exprs(true_risk="y_true", predicted_class=majority_class_expr)
    )
    return build_score_card(unpivoted_df, ["baseline", "predicted_class"])


def run_scorecards(predictions_df: DataFrame) -> DataFrame:
    """Return one row per run with its ``validation`` and ``test`` scorecards (null if missing)."""
    scorecards_df = build_score_card(
        filter_splits(predictions_df, "validation", "test"), ["run_name", "split"]
    )
    pivot_exprs = {
        split: f"first(metrics) FILTER (WHERE split = '{split}')"
        for split in ("validation", "test")
    }
    return scorecards_df.groupBy("run_name").agg(*aliased_exprs(**pivot_exprs))


def leaderboard(scorecards_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank ``run_scorecards`` rows by validation macro F1, with key metrics and ``extra_cols``."""
    return scorecards_df.filter("validation IS NOT NULL").select(
        "run_name",
        *extra_cols,
        *aliased_exprs(
            n_validation="validation.members",
            n_test="coalesce(test.members, 0)",
            val_macro_f1="validation.macro_f1",
            val_high_recall="validation.high_risk_recall",
            test_macro_f1="test.macro_f1",
            test_high_recall="test.high_risk_recall",
            test_roc_auc="test.roc_auc_ovr",
            run_rank="row_number() OVER (ORDER BY validation.macro_f1 DESC, run_name)",
        ),
    )


def select_champion(
    leaderboard_df: DataFrame,
    baselines_df: DataFrame,
    recall_floor: float = HIGH_RECALL_FLOOR,
) -> DataFrame:
    """Flag the best run that meets the recall floor, and accept it if it beats the visits baseline.

    The champion is selected on validation metrics only. If it fails on the test split, there is
    no fallback to the runner-up, as that would leak test data into model selection.
    """
    baseline_f1_df = baselines_df.filter(f"baseline = '{VISITS_BASELINE}'").select(
        "macro_f1"
    )
    best_qualified_rank = "min(if(qualified, run_rank, NULL)) OVER ()"
    return (
        leaderboard_df.withColumn("baseline_macro_f1", baseline_f1_df.scalar())
        .select(
            "*",
            *aliased_exprs(qualified=f"(val_high_recall >= {recall_floor}D) IS TRUE"),
        )
        .selectExpr(
            "run_name",
            "val_macro_f1",
            "val_high_recall",
            "test_macro_f1",
            "baseline_macro_f1",
            "qualified",
            f"run_rank <=> {best_qualified_rank} AS is_champion",
            "(test_macro_f1 > baseline_macro_f1) IS TRUE AS beats_baseline",
        )
        .select("*", *aliased_exprs(accepted="is_champion AND beats_baseline"))
    )

"""History-window feature profiles for each future risk class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs, quoted
from caretier.vocabulary import RISK_CLASSES

HEADLINE_FEATURES = (
    "total_visits",
    "inpatient_visits",
    "drug_eras",
    "observation_months",
    "age",
    "distinct_conditions",
)


def chronic_rates(training_df: DataFrame) -> DataFrame:
    """Compute heart failure and diabetes rates and mean visits for each risk class."""
    return training_df.groupBy("risk_class").agg(
        *aliased_exprs(
            members="count(*)",
            chf_rate="avg(chf)",
            diabetes_rate="avg(diabetes)",
            mean_visits="avg(total_visits)",
        )
    )


def _unpivot_features(training_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return training_df.unpivot(
        ["person_id", "risk_class"], list(features), "feature", "feature_value"
    )


def standardize_classes(
    training_df: DataFrame, features: Sequence[str] = HEADLINE_FEATURES
) -> DataFrame:
    """Compute the z-score of each class mean against the feature's overall distribution.

    Overall statistics are derived from the per-class aggregates, so ``training_df`` is scanned
    once. A zero or undefined standard deviation is replaced with 1.
    """
    feature_window = "OVER (PARTITION BY feature)"
    sum_of_squares = f"sum(members * (variance + pow(class_mean - overall_mean, 2))) {feature_window}"
    std_dev = f"sqrt(try_divide({sum_of_squares}, sum(members) {feature_window} - 1))"
    return (
        _unpivot_features(training_df, features)
        .groupBy("risk_class", "feature")
        .agg(
            *aliased_exprs(
                members="count(*)",
                total="sum(feature_value)",
                class_mean="avg(feature_value)",
                variance="var_pop(feature_value)",
            )
        )
        .select(
            "*",
            *aliased_exprs(
                overall_mean=f"sum(total) {feature_window} / sum(members) {feature_window}"
            ),
        )
        .select("*", *aliased_exprs(overall_std=f"coalesce(nullif({std_dev}, 0), 1)"))
        .selectExpr(
            "risk_class",
            "feature",
            "members",
            "overall_mean",
            "overall_std",
            "class_mean",
            "(class_mean - overall_mean) / overall_std AS z_score",
        )
    )


def standardize_members(
    training_df: DataFrame, features: Sequence[str] = HEADLINE_FEATURES
) -> DataFrame:
    """Compute each member's z-score per feature, along with the mean z-score of each class."""
    class_z_exprs = {
        f"{tier.lower()}_z": f"max(if(risk_class = {quoted(tier)}, z_score, NULL))"
        for tier in RISK_CLASSES
    }
    feature_stats_df = (
        standardize_classes(training_df, features)
        .groupBy("feature", "overall_mean", "overall_std")
        .agg(*aliased_exprs(**class_z_exprs))
    )
    return (
        _unpivot_features(training_df, features)
        .join(F.broadcast(feature_stats_df), "feature")
        .selectExpr(
            "person_id",
            "feature",
            "risk_class",
            "feature_value",
            "(feature_value - overall_mean) / overall_std AS z_score",
            *class_z_exprs,
        )
    )


def first_members_per_class(
    training_df: DataFrame, limit_per_class: int = 4
) -> DataFrame:
    """Return the members with the lowest IDs in each class, numbered by ``roster_position``.

    Spark applies the limit in each task before the shuffle, so no class is shuffled in full.
    """
    row_number_expr = "row_number() OVER (PARTITION BY risk_class ORDER BY person_id)"
    ranked_df = training_df.select("*", *aliased_exprs(roster_position=row_number_expr))
    return ranked_df.filter(f"roster_position <= {limit_per_class}")

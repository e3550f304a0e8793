"""Cohort selection, future risk class labeling and dataset split assignment."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.functions.dates import read_date
from caretier.functions.sql import aliased_exprs
from caretier.functions.tiers import utilization_score
from caretier.operators.features import (
    OUTCOME_COUNTS,
    coverage_spans,
    demographics,
    required_feature_tables,
    with_count_features,
)
from caretier.operators.frames import Tables, broadcast_if_small, union_by_name
from caretier.operators.ranking import (
    assign_splits_by_hash,
    compute_mean_ranks,
    rank_tercile,
)
from caretier.runtime import materialize
from caretier.schemas import LABEL_COLUMNS, TRAINING_FEATURES
from caretier.study import DEFAULT_STUDY, Study
from caretier.vocabulary import SPLITS

ELIGIBILITY_TABLES = ("person", "observation_period", "death")
LABEL_TABLES = ("observation_period", "death", "visit_occurrence", "drug_era")


def required_training_tables(features: Iterable[str] = TRAINING_FEATURES) -> list[str]:
    """Return the claims tables needed to build a training table with ``features``."""
    return list(dict.fromkeys([*required_feature_tables(features), *LABEL_TABLES]))


def _eligibility_flags(claims: Tables, study: Study) -> DataFrame:
    """Return one row of eligibility flags per observation period and per death record.

    ``spans`` marks periods that overlap both windows; ``censors`` marks censoring deaths.
    """
    spans_windows = (F.col("first_day") <= study.history.last) & (
        F.col("last_day") >= study.outcome.first
    )
    is_censored = read_date(claims["death"], "death_date") <= study.outcome.last
    return union_by_name(
        [
            coverage_spans(claims["observation_period"]).select(
                "person_id", spans_windows.alias("spans")
            ),
            claims["death"].select("person_id", is_censored.alias("censors")),
        ]
    ).filter("person_id IS NOT NULL")


def cohort_members(claims: Tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the person IDs that can be labeled.

    A single coverage period must overlap both windows; adjacent periods are not merged. Members
    who die on or before the outcome window's last day are censored, as their outcome is truncated.
    """
    return (
        _eligibility_flags(claims, study)
        .groupBy("person_id")
        .agg(
            *aliased_exprs(in_cohort="any(spans IS TRUE) AND NOT any(censors IS TRUE)")
        )
        .filter("in_cohort")
        .select("person_id")
    )


def cohort_status(claims: Tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Flag which ``cohort_members`` criteria each enrolled or covered person ID meets."""
    enrolled_df = claims["person"].selectExpr("person_id", "true AS enrolled")
    covered_df = claims["observation_period"].selectExpr("person_id", "true AS covered")
    return (
        union_by_name([_eligibility_flags(claims, study), enrolled_df, covered_df])
        .groupBy("person_id")
        .agg(
            *aliased_exprs(
                in_person="any(enrolled IS TRUE)",
                covered="any(covered IS TRUE)",
                eligible="any(spans IS TRUE)",
                died="any(censors IS TRUE)",
            )
        )
        .filter("person_id IS NOT NULL AND (in_person OR covered)")
        .select(
            "person_id",
            "in_person",
            "eligible",
            *aliased_exprs(
                censored="eligible AND died", in_cohort="eligible AND NOT died"
            ),
        )
    )


def count_funnel(status_df: DataFrame) -> DataFrame:
    """Return a single row with the count at each stage of the cohort attrition funnel."""
    return status_df.agg(
        *aliased_exprs(
            members="count_if(in_person)",
            eligible="count_if(eligible)",
            censored="count_if(censored)",
            after_censoring="count_if(in_cohort)",
            training_rows="count_if(in_cohort AND in_person)",
        )
    )


def outcome_score(study: Study = DEFAULT_STUDY) -> Column:
    """Build the expression for a member's utilization score in the outcome window."""
    score = utilization_score(*OUTCOME_COUNTS, study.inpatient_weight)
    if study.eras_require_visit:
        return F.when(F.col("outcome_visits") > 0, score).otherwise(0)
    return score


def _score_cohort(
    claims: Tables, study: Study, features: Sequence[str] = ()
) -> DataFrame:
    members_df = cohort_members(claims, study)
    feature_cols = [*OUTCOME_COUNTS, *features]
    counts_df = with_count_features(
        members_df, claims, feature_cols, study.history, study.outcome
    )
    return counts_df.withColumn("score", outcome_score(study))


def label_cohort(claims: Tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute each cohort member's outcome counts, score, percentile rank and risk class."""
    scored_df = materialize(_score_cohort(claims, study))
    ranks_df = broadcast_if_small(compute_mean_ranks(scored_df, "score"))
    return scored_df.join(ranks_df, "score").select(
        "person_id",
        *OUTCOME_COUNTS,
        "score",
        "rank_pct",
        *aliased_exprs(risk_class="tercile"),
    )


def with_split(labeled_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add a ``split`` column using the study's split percentages, stratified by risk class.

    Split sizes are exact and use half-even rounding.
    """
    size_exprs = {
        split: f"bigint(bround(n * {percent} * 0.01))"
        for split, percent in zip(SPLITS[:-1], study.split_percents)
    }
    split = assign_splits_by_hash(
        labeled_df, size_exprs, SPLITS[-1], f"{study.split_seed}:", stratum="risk_class"
    )
    return labeled_df.withColumn("split", split)


def _with_class_and_split(scored_df: DataFrame, study: Study) -> DataFrame:
    """Materialize the scored members once, then add risk class and split as column expressions."""
    scored_df = materialize(scored_df)
    return with_split(
        scored_df.withColumn("risk_class", rank_tercile(scored_df, "score")), study
    )


def split_cohort(claims: Tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Assign a risk class and split to each cohort member."""
    scored_df = _score_cohort(claims, study).select("person_id", "score")
    return _with_class_and_split(scored_df, study).drop("score")


def build_training_table(
    claims: Tables,
    features: Sequence[str] = TRAINING_FEATURES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build history-window ``features``, risk class and split for each enrolled cohort member.

    Classes and splits are assigned over the full cohort before IDs without a person record are
    dropped. The claims are scanned eagerly, so the result is cheap to reuse.
    """
    demographics_df = demographics(claims, study).withColumn("enrolled", F.lit(True))
    scored_df = (
        _score_cohort(claims, study, features)
        .join(demographics_df, "person_id", "left")
        .select("person_id", "enrolled", "score", *features)
    )
    return (
        _with_class_and_split(scored_df, study)
        .filter("enrolled")
        .withColumn("label_rule_version", F.lit(study.label_rule))
        .select("person_id", *features, *LABEL_COLUMNS)
    )


def get_label_rule(training_df: DataFrame) -> str | None:
    """Return the training table's label rule version, or None if the table is empty."""
    row = training_df.select("label_rule_version").first()
    return row and row.label_rule_version

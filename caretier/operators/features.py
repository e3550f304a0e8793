"""Per-member features from claims.

Each fact table is aggregated to one row per member before any join. Counts use map-side partial
aggregation, and distinct counts shuffle on both member and code, so a skewed key, such as a
catch-all member ID with a large share of a table, is distributed across the cluster.
All per-member aggregates are partitioned by ``person_id`` and join without another shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.codes import age_band, code_prefix, decode, disease_family_flags
from caretier.functions.dates import (
    exact_date_filter,
    date_pushdown_filter,
    read_date,
    months_in_window,
)
from caretier.functions.sql import aliased_exprs
from caretier.operators.frames import Tables
from caretier.schemas import MEMBER_FEATURES
from caretier.study import DEFAULT_STUDY, DateWindow, Study
from caretier.vocabulary import (
    CHRONIC_CODE_RANGES,
    CHRONIC_FLAGS,
    EMERGENCY,
    GENDERS,
    INPATIENT,
    OUTPATIENT,
)

# Count features derived from each fact table.
COUNTS_BY_TABLE = {
    "visit_occurrence": (
        "inpatient_visits",
        "outpatient_visits",
        "er_visits",
        "total_visits",
        "distinct_care_sites",
        "outcome_visits",
        "outcome_inpatient",
    ),
    "observation_period": ("observation_months",),
    "condition_occurrence": (*CHRONIC_FLAGS, "distinct_conditions", "condition_rows"),
    "drug_exposure": ("drug_exposures", "distinct_drugs"),
    "drug_era": ("drug_eras", "outcome_eras"),
    "procedure_occurrence": ("distinct_procedures", "procedures"),
}
SOURCE_TABLE_BY_COUNT = {
    name: table for table, names in COUNTS_BY_TABLE.items() for name in names
}
OUTCOME_COUNTS = ("outcome_visits", "outcome_inpatient", "outcome_eras")


def required_feature_tables(features: Iterable[str] = MEMBER_FEATURES) -> list[str]:
    """Return the claims tables needed to compute ``features``."""
    source_tables = {**SOURCE_TABLE_BY_COUNT, "state": "member_location"}
    return list(
        dict.fromkeys(
            ["person", *(source_tables.get(name, "person") for name in features)]
        )
    )


def demographics(claims: Tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each person's age, age band, gender, race, ethnicity and, given locations, state."""
    person_df = claims["person"].withColumn(
        "age", F.expr(f"int({study.index_year} - year_of_birth)")
    )
    person_df = person_df.select(
        "person_id",
        "age",
        age_band("age").alias("age_band"),
        decode("gender_concept_id", GENDERS, "Unknown").alias("gender"),
        *aliased_exprs(
            race="int(race_source_value)", ethnicity="int(ethnicity_source_value)"
        ),
        "location_id",
    )
    if "member_location" in claims:
        states_df = claims["member_location"].select("location_id", "state")
        person_df = person_df.join(states_df, "location_id", "left").fillna(
            {"state": "Missing"}
        )
    return person_df.drop("location_id")


def coverage_spans(periods: DataFrame) -> DataFrame:
    """Return observation periods as ``person_id``, ``first_day`` and ``last_day``."""
    return periods.select(
        "person_id",
        read_date(periods, "observation_period_start_date").alias("first_day"),
        read_date(periods, "observation_period_end_date").alias("last_day"),
    )


def _aggregate_by_member(fact_df: DataFrame, **agg_exprs: str) -> DataFrame:
    return fact_df.groupBy("person_id").agg(*aliased_exprs(**agg_exprs))


def _with_window_flags(
    fact_df: DataFrame,
    date_col: str,
    window: DateWindow | None,
    outcome: DateWindow | None,
) -> DataFrame:
    """Filter to the combined date range and add a flag per window, so both share a single scan."""
    scan_window = window.extended_over(outcome) if window and outcome else window
    window_flags = {
        "counted": exact_date_filter(fact_df, date_col, window),
        "in_outcome": exact_date_filter(fact_df, date_col, outcome),
    }
    return fact_df.filter(
        date_pushdown_filter(fact_df, date_col, scan_window)
    ).withColumns(window_flags)


def visit_counts(
    visits: DataFrame,
    window: DateWindow | None = None,
    outcome: DateWindow | None = None,
) -> DataFrame:
    """Count each member's visits by type and distinct care sites in ``window``.

    Total and inpatient visits are also counted in ``outcome``.
    """
    return _aggregate_by_member(
        _with_window_flags(visits, "visit_start_date", window, outcome),
        inpatient_visits=f"count_if(counted AND visit_concept_id = {INPATIENT})",
        outpatient_visits=f"count_if(counted AND visit_concept_id = {OUTPATIENT})",
        er_visits=f"count_if(counted AND visit_concept_id = {EMERGENCY})",
        total_visits="count_if(counted)",
        distinct_care_sites="count(DISTINCT if(counted, care_site_id, NULL))",
        outcome_visits="count_if(in_outcome)",
        outcome_inpatient=f"count_if(in_outcome AND visit_concept_id = {INPATIENT})",
    )


def era_counts(
    eras: DataFrame, window: DateWindow | None = None, outcome: DateWindow | None = None
) -> DataFrame:
    """Count each member's drug eras that start in ``window`` and those starting in ``outcome``."""
    return _aggregate_by_member(
        _with_window_flags(eras, "drug_era_start_date", window, outcome),
        drug_eras="count_if(counted)",
        outcome_eras="count_if(in_outcome)",
    )


def coverage_months(periods: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Sum each member's observed months in ``window``.

    Each period is rounded separately, and overlapping periods are double-counted.
    """
    months = months_in_window("first_day", "last_day", window)
    spans_df = coverage_spans(periods).withColumn("months", months)
    return _aggregate_by_member(spans_df, observation_months="sum(months)")


def condition_counts(
    conditions: DataFrame,
    window: DateWindow | None = None,
    families: Mapping[str, tuple[int, int]] = CHRONIC_CODE_RANGES,
) -> DataFrame:
    """Count each member's claim lines and distinct raw codes, with 0/1 chronic family flags."""
    claim_lines_df = conditions.filter(
        exact_date_filter(conditions, "condition_start_date", window)
    )
    code_counts_df = claim_lines_df.groupBy(
        "person_id", F.col("condition_source_value").alias("code")
    ).count()
    categorized_df = code_counts_df.withColumn("category", code_prefix("code"))
    return _aggregate_by_member(
        categorized_df.withColumns(disease_family_flags("category", families)),
        **{family: f"max({family})" for family in families},
        distinct_conditions="count(code)",
        condition_rows="sum(count)",
    )


def drug_counts(exposures: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Count drug exposures and distinct drugs per member."""
    return _aggregate_by_member(
        exposures.filter(
            exact_date_filter(exposures, "drug_exposure_start_date", window)
        ),
        drug_exposures="count(*)",
        distinct_drugs="count(DISTINCT drug_concept_id)",
    )


def procedure_counts(
    procedures: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Count procedures and distinct raw procedure codes per member."""
    return _aggregate_by_member(
        procedures.filter(exact_date_filter(procedures, "procedure_date", window)),
        procedures="count(*)",
        distinct_procedures="count(DISTINCT procedure_source_value)",
    )


def with_count_features(
    members_df: DataFrame,
    claims: Tables,
    features: Iterable[str],
    window: DateWindow | None = None,
    outcome: DateWindow | None = None,
) -> DataFrame:
    """Left join the count features in ``features`` to one row per member, filling nulls with 0.

    Only the required tables and date ranges are read. Fact rows for other IDs are dropped.
    """
    aggregators = {
        "visit_occurrence": partial(visit_counts, outcome=outcome),
        "observation_period": coverage_months,
        "condition_occurrence": condition_counts,
        "drug_exposure": drug_counts,
        "drug_era": partial(era_counts, outcome=outcome),
        "procedure_occurrence": procedure_counts,
    }
    count_cols = [name for name in features if name in SOURCE_TABLE_BY_COUNT]
    history_tables = {
        SOURCE_TABLE_BY_COUNT[name] for name in count_cols if name not in OUTCOME_COUNTS
    }
    joined_df = members_df
    for table in dict.fromkeys(SOURCE_TABLE_BY_COUNT[name] for name in count_cols):
        counts_df = aggregators[table](
            claims[table], window if table in history_tables else outcome
        )
        joined_df = joined_df.join(counts_df, "person_id", "left")
    coalesce_exprs = (f"coalesce({name}, 0) AS {name}" for name in count_cols)
    return joined_df.selectExpr(*members_df.columns, *coalesce_exprs)


def build_member_features(
    claims: Tables,
    features: Sequence[str] = MEMBER_FEATURES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Build one row per person with ``features`` computed across all claim dates."""
    members_df = with_count_features(demographics(claims, study), claims, features)
    return members_df.select("person_id", *features)

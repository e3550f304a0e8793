"""Descriptive statistics for the member feature table."""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.codes import bucketize, decode
from caretier.functions.sql import array_sql, aliased_exprs, quoted, inline_rows
from caretier.functions.tiers import utilization_score
from caretier.operators.distributions import (
    count_feature_values,
    describe,
    tercile_edges,
)
from caretier.operators.frames import create_local_df, top_rows
from caretier.runtime import materialize
from caretier.study import DEFAULT_STUDY, Study
from caretier.vocabulary import AGE_BANDS, CHRONIC_FLAGS, RACES, RISK_CLASSES

log = logging.getLogger(__name__)

COUNT_FEATURES = (
    "inpatient_visits",
    "outpatient_visits",
    "er_visits",
    "total_visits",
    "distinct_care_sites",
    "observation_months",
    "drug_exposures",
    "distinct_drugs",
    "drug_eras",
    "distinct_conditions",
    "distinct_procedures",
)
NUMERIC_FEATURES = ("age", *COUNT_FEATURES, *CHRONIC_FLAGS)
CATEGORY_FEATURES = ("age_band", "gender", "race", "state")
SCORE_FEATURES = ("total_visits", "inpatient_visits", "drug_eras")
VISIT_TERCILES = ("Low visits", "Mid visits", "High visits")


def summarize_features(
    features_df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the mean, standard deviation, exact quartiles and share of zeros for each column."""
    return describe(count_feature_values(features_df, columns), ["feature"]).selectExpr(
        "feature",
        "n AS members",
        "mean",
        "std_dev",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "zeros / n AS zero_share",
    )


def count_categories(features_df: DataFrame) -> DataFrame:
    """Compute member counts and shares by age band, gender, race and state, excluding nulls."""
    return (
        features_df.withColumn("race", decode("race", RACES))
        .unpivot([], list(CATEGORY_FEATURES), "dimension", "category")
        .filter("category IS NOT NULL")
        .groupBy("dimension", "category")
        .agg(*aliased_exprs(members="count(*)"))
        .select(
            "*",
            *aliased_exprs(
                member_share="members / sum(members) OVER (PARTITION BY dimension)"
            ),
        )
    )


def count_flags(features_df: DataFrame) -> DataFrame:
    """Compute the member count and prevalence for each chronic flag and for any flag."""
    flag_exprs = {name: name for name in CHRONIC_FLAGS}
    flag_exprs["any_chronic"] = f"greatest({', '.join(CHRONIC_FLAGS)})"
    count_exprs = {name: f"count_if({expr} = 1)" for name, expr in flag_exprs.items()}
    rows = [(quoted(name), name, f"try_divide({name}, persons)") for name in flag_exprs]
    totals_df = features_df.agg(*aliased_exprs(persons="count(*)", **count_exprs))
    return totals_df.select(inline_rows(["flag", "members", "prevalence"], rows))


def members_by_flag_count(features_df: DataFrame) -> DataFrame:
    """Count members by number of chronic flags and add the overall mean flag count."""
    mean_expr = "sum(flag_count * members) OVER () / sum(members) OVER ()"
    return (
        features_df.groupBy(
            *aliased_exprs(flag_count=f"int({' + '.join(CHRONIC_FLAGS)})")
        )
        .agg(*aliased_exprs(members="count(*)"))
        .select("*", *aliased_exprs(mean_flags=mean_expr))
    )


def utilization_by_age_band(features_df: DataFrame) -> DataFrame:
    """Average visits, inpatient stays and distinct diagnoses by age band, including empty bands."""
    band_rows = [(name, order) for order, name in enumerate(AGE_BANDS, start=1)]
    means_df = features_df.groupBy("age_band").agg(
        *aliased_exprs(
            members="count(*)",
            mean_total_visits="avg(total_visits)",
            mean_inpatient="avg(inpatient_visits)",
            mean_distinct_conditions="avg(distinct_conditions)",
        )
    )
    bands_df = create_local_df(
        features_df.sparkSession, band_rows, "age_band string, band_order int"
    )
    return bands_df.join(means_df, "age_band", "left").fillna({"members": 0})


def correlate(features_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of ``columns``.

    The correlation is null if either column is constant. A single aggregation computes all sums
    and cross products, so only one row per task is shuffled.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    totals_df = features_df.agg(
        *aliased_exprs(
            n="count(*)",
            names=array_sql(map(quoted, columns)),
            varies=array_sql(f"min({name}) < max({name})" for name in columns),
            sums=array_sql(f"sum(double({name}))" for name in columns),
            products=array_sql(f"sum(double({a}) * {b})" for a, b in pairs),
        )
    )

    def comoment_sql(a: str, b: str) -> str:
        """Build SQL for n times the co-moment of the columns at positions ``a <= b``."""
        pair_index = f"int({a} * {len(columns)} - {a} * ({a} + 1) DIV 2 + {b})"
        return f"(n * products[{pair_index}] - sums[{a}] * sums[{b}])"

    numerator = comoment_sql("least(a, b)", "greatest(a, b)")
    denominator = f"sqrt({comoment_sql('a', 'a')} * {comoment_sql('b', 'b')})"
    coefficient = f"if(a = b, 1D, try_divide({numerator}, {denominator}))"
    return (
        totals_df.selectExpr("*", "posexplode(names) AS (a, feature_a)")
        .selectExpr("*", "posexplode(names) AS (b, feature_b)")
        .select(
            "feature_a",
            "feature_b",
            *aliased_exprs(
                correlation=f"if(varies[a] AND varies[b], {coefficient}, NULL)"
            ),
        )
    )


def strongest_pairs(
    correlations_df: DataFrame, limit: int = 12, duplicate_threshold: float = 0.999
) -> DataFrame:
    """Return the top ``correlate`` pairs by absolute correlation, excluding near-duplicates."""
    pairs_df = correlations_df.selectExpr(
        "feature_a", "feature_b", "abs(correlation) AS abs_correlation"
    )
    candidates_df = pairs_df.filter(
        f"feature_a < feature_b AND abs_correlation < {duplicate_threshold}D"
    )
    order_by = [F.round("abs_correlation", 9).desc(), "feature_a", "feature_b"]
    return top_rows(candidates_df, order_by, limit, "pair_rank")


def with_value_terciles(
    df: DataFrame, input_col: str, output_col: str, labels: Sequence[str]
) -> DataFrame:
    """Label rows by their ``input_col`` tercile, using interpolated quantiles as cut points.

    If ties leave fewer than three bins, log a warning and return an empty DataFrame.
    """
    df = materialize(df)
    edges = tercile_edges(df, input_col)
    if edges is None:
        log.warning(
            "terciles of %s are undefined: too many members share one value", input_col
        )
        return df.withColumn(output_col, F.lit(None).cast("string")).limit(0)
    return df.withColumn(output_col, bucketize(input_col, edges, labels))


def flags_by_visit_tercile(features_df: DataFrame) -> DataFrame:
    """Compute the prevalence of each chronic flag by tercile of total visits."""
    return (
        with_value_terciles(features_df, "total_visits", "tercile", VISIT_TERCILES)
        .groupBy("tercile")
        .agg(
            *aliased_exprs(
                members="count(*)", **{flag: f"sum({flag})" for flag in CHRONIC_FLAGS}
            )
        )
        .unpivot(["tercile", "members"], list(CHRONIC_FLAGS), "flag", "flagged")
        .selectExpr(
            "tercile",
            "flag",
            "members",
            "flagged",
            "100 * flagged / members AS prevalence_pct",
        )
    )


def with_proxy_tier(features_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add a proxy label: the tercile of the utilization score across all claim dates."""
    score = utilization_score(*SCORE_FEATURES, study.inpatient_weight)
    scored_df = features_df.withColumn("proxy_score", score)
    return with_value_terciles(scored_df, "proxy_score", "proxy_tier", RISK_CLASSES)


def means_by_group(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per group and column with the group size and column mean."""
    return (
        df.groupBy(group_col)
        .agg(
            *aliased_exprs(
                members="count(*)", **{name: f"avg({name})" for name in columns}
            )
        )
        .unpivot([group_col, "members"], list(columns), "feature", "mean_value")
        .select(group_col, "feature", "members", "mean_value")
    )

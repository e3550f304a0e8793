"""Profiling reports for the member feature table."""

from pyspark.sql import DataFrame, SparkSession

from caretier.operators import feature_profile
from caretier.operators.distributions import (
    box_statistics,
    count_feature_values,
    left_closed_histogram,
)
from caretier.operators.feature_profile import (
    CATEGORY_FEATURES,
    COUNT_FEATURES,
    NUMERIC_FEATURES,
    SCORE_FEATURES,
)
from caretier.operators.integrity import check_member_features
from caretier.plans.inputs import member_features_path, load_member_features
from caretier.runtime import output_folder
from caretier.schemas import NUMERIC_INPUTS
from caretier.sources.formats import read_member_features, save_csv, save_reports
from caretier.sources.tables import read_table
from caretier.vocabulary import CHRONIC_FLAGS

HISTOGRAM_BINS = {"age": 30, **dict.fromkeys(COUNT_FEATURES, 50)}

TIER_PROFILE_FEATURES = tuple(name for name in NUMERIC_INPUTS if name != "drug_eras")

BOX_PLOT_FEATURES = (
    "total_visits",
    "distinct_conditions",
    "distinct_drugs",
    "inpatient_visits",
    "distinct_procedures",
    "age",
)


def member_feature_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the main member feature reports and return the summary statistics.

    The reports are computed from a CSV snapshot of the table saved in the same directory.
    """
    profile_dir = f"{output_folder(spark, out_dir)}/feature_profile"
    save_csv(load_member_features(spark, data_dir), member_features_path(profile_dir))
    features = read_member_features(spark, member_features_path(profile_dir))
    person = read_table(spark, data_dir, "person")
    reports = {
        "feature_integrity": lambda: check_member_features(features, person),
        "category_frequencies": lambda: feature_profile.count_categories(features),
        "flag_prevalence": lambda: feature_profile.count_flags(features),
        "correlation_matrix": lambda: feature_profile.correlate(
            features, NUMERIC_INPUTS
        ),
        "proxy_tier_profile": lambda: _means_by_proxy_tier(features),
        "summary_statistics": lambda: feature_profile.summarize_features(
            features, NUMERIC_FEATURES
        ),
    }
    return save_reports(spark, reports, profile_dir)["summary_statistics"]


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by age band, gender, race and state."""
    return feature_profile.count_categories(
        load_member_features(spark, data_dir, CATEGORY_FEATURES)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of age and of every count feature."""
    columns = list(HISTOGRAM_BINS)
    counts = count_feature_values(
        load_member_features(spark, data_dir, columns), columns
    )
    return left_closed_histogram(counts, HISTOGRAM_BINS)


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of members with each chronic condition and with at least one."""
    return feature_profile.count_flags(
        load_member_features(spark, data_dir, CHRONIC_FLAGS)
    )


def flag_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by number of chronic conditions."""
    return feature_profile.members_by_flag_count(
        load_member_features(spark, data_dir, CHRONIC_FLAGS)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric model inputs."""
    return feature_profile.correlate(
        load_member_features(spark, data_dir, NUMERIC_INPUTS), NUMERIC_INPUTS
    )


def top_correlated_pairs(
    spark: SparkSession, data_dir: str, size: int = 12
) -> DataFrame:
    """List the most strongly correlated feature pairs to identify redundant model inputs."""
    return feature_profile.strongest_pairs(correlation_matrix(spark, data_dir), size)


def prevalence_by_visit_tercile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chronic-condition prevalence by tercile of total visits."""
    members = load_member_features(spark, data_dir, ["total_visits", *CHRONIC_FLAGS])
    return feature_profile.flags_by_visit_tercile(members)


def age_band_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit, inpatient stay and distinct diagnosis counts across age bands."""
    columns = ["age_band", "total_visits", "inpatient_visits", "distinct_conditions"]
    return feature_profile.utilization_by_age_band(
        load_member_features(spark, data_dir, columns)
    )


def _means_by_proxy_tier(features: DataFrame) -> DataFrame:
    tiered = feature_profile.with_proxy_tier(features)
    return feature_profile.means_by_group(tiered, "proxy_tier", TIER_PROFILE_FEATURES)


def proxy_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means by utilization tercile to preview how well they separate the tiers."""
    columns = [*SCORE_FEATURES, *TIER_PROFILE_FEATURES]
    return _means_by_proxy_tier(load_member_features(spark, data_dir, columns))


def proxy_tier_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for six features within each proxy tier."""
    members = load_member_features(
        spark, data_dir, [*SCORE_FEATURES, *BOX_PLOT_FEATURES]
    )
    tiered = feature_profile.with_proxy_tier(members)
    counts = count_feature_values(tiered, BOX_PLOT_FEATURES, ["proxy_tier"])
    return box_statistics(counts, ["proxy_tier", "feature"])

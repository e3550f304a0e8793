"""Profiling reports for the raw claims."""

from pyspark.sql import DataFrame, SparkSession

from caretier.operators import claims_profile, headline, table_profile
from caretier.operators.features import demographics
from caretier.operators.frames import union_by_name
from caretier.operators.id_summary import summarize_ids
from caretier.operators.validation import FULL_EXPORT_ROWS, RowRanges, validate_claims
from caretier.runtime import materialize, output_folder, run_concurrently
from caretier.schemas import CLAIMS_COLUMNS, OPTIONAL_EVENT_TABLES, OPTIONAL_TABLES
from caretier.sources.formats import save_json, save_reports
from caretier.sources.tables import read_table, read_tables

DATED_TABLES = tuple(
    name for name, columns in CLAIMS_COLUMNS.items() if "date" in columns.values()
)

CLINICAL_TABLES = (
    "person",
    "observation_period",
    "visit_occurrence",
    "condition_occurrence",
    "drug_exposure",
    "procedure_occurrence",
)

VOCABULARY_COLUMNS = {
    "person": ["location_id"],
    "visit_occurrence": ["care_site_id"],
    "condition_occurrence": ["condition_source_value", "person_id"],
    "drug_exposure": ["drug_concept_id"],
    "drug_era": ["drug_concept_id"],
}


def raw_data_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_rows: RowRanges = FULL_EXPORT_ROWS,
) -> DataFrame:
    """Write the main raw claims reports and return eleven headline metrics.

    Each large table is scanned three times: in full for missing values, by member, and by its key.
    """
    claims = read_tables(spark, data_dir, optional=OPTIONAL_TABLES)
    profile_dir = f"{output_folder(spark, out_dir)}/raw_profile"
    id_summary, missingness = run_concurrently(
        spark,
        lambda: materialize(summarize_ids(claims)),
        lambda: save_json(
            table_profile.missing_by_table(claims), f"{profile_dir}/table_missingness"
        ),
    )
    reports = {
        "validation_report": lambda: validate_claims(claims, expected_rows, id_summary),
        "table_inventory": lambda: table_profile.build_table_inventory(
            claims, expected_rows, missingness
        ),
        "coverage_profile": lambda: claims_profile.describe_coverage(
            claims["observation_period"]
        ),
        "event_density": lambda: claims_profile.describe_event_density(id_summary),
        "mortality_profile": lambda: claims_profile.deaths_by_year(claims),
        "headline_figures": lambda: headline.headline_figures(id_summary),
    }
    return save_reports(spark, reports, profile_dir)["headline_figures"]


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date column and report its row counts by year and its parse failures."""
    return table_profile.count_dates_by_year(read_tables(spark, data_dir, DATED_TABLES))


def table_inventory(
    spark: SparkSession, data_dir: str, expected_rows: RowRanges = FULL_EXPORT_ROWS
) -> DataFrame:
    """List the claims tables by size, with rows per person and expected row count ranges."""
    claims = read_tables(spark, data_dir, optional=OPTIONAL_TABLES)
    return table_profile.build_table_inventory(claims, expected_rows)


def table_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the missing values in each claims table."""
    return table_profile.missing_by_table(
        read_tables(spark, data_dir, optional=OPTIONAL_TABLES)
    )


def top_missing_columns(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """List the clinical table columns with the highest missingness."""
    return table_profile.most_missing_columns(
        read_tables(spark, data_dir, CLINICAL_TABLES), size
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column to validate a data load."""
    return table_profile.column_statistics(
        read_tables(spark, data_dir, optional=OPTIONAL_TABLES)
    )


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of locations, care sites, diagnoses, diagnosed members and drugs."""
    claims = read_tables(spark, data_dir, VOCABULARY_COLUMNS)
    return table_profile.column_statistics(claims, VOCABULARY_COLUMNS).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - null_count AS non_null_rows",
        "distinct_count",
    )


def cardinality_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the counts in ``cardinalities`` with about 1% error, without shuffling values."""
    claims = read_tables(spark, data_dir, VOCABULARY_COLUMNS)
    return table_profile.estimate_distinct(claims, VOCABULARY_COLUMNS)


def top_values(
    spark: SparkSession, data_dir: str, states: int = 15, codes: int = 12
) -> DataFrame:
    """List the most frequent member states and diagnosis codes."""
    claims = read_tables(
        spark, data_dir, ["person", "member_location", "condition_occurrence"]
    )
    conditions = claims["condition_occurrence"]
    get_top_values = claims_profile.commonest_values
    return union_by_name(
        [
            get_top_values(demographics(claims), "state", states, "state"),
            get_top_values(
                conditions, "condition_source_value", codes, "condition_code"
            ),
        ]
    )


def condition_family_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim lines, codes and members in each chronic disease family and in their union."""
    return claims_profile.count_by_disease_family(
        read_table(spark, data_dir, "condition_occurrence")
    )


def sample_comparison(
    spark: SparkSession, data_dir: str, percent: int = 1, sample_dir: str | None = None
) -> DataFrame:
    """Compare headline metrics to check whether a member sample is representative of the full data.

    The sample is the dataset in ``sample_dir`` if given, otherwise ``percent`` percent of members.
    """
    claims = read_tables(spark, data_dir, headline.HEADLINE_TABLES)
    if sample_dir is None:
        return headline.compare_with_sample(claims, percent)
    sample = read_tables(spark, sample_dir, headline.HEADLINE_TABLES)
    summaries = (summarize_ids(tables, distinct=False) for tables in (sample, claims))
    return headline.join_sample_and_full_metrics(
        *map(headline.headline_figures, summaries)
    )


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize members' observation period lengths and coverage start and end dates."""
    return claims_profile.describe_coverage(
        read_table(spark, data_dir, "observation_period")
    )


def event_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visit, diagnosis, drug, era and procedure counts per member, including zeros.

    Measurements and observations are included if those tables are present.
    """
    required_tables = [
        "person",
        *(table for table, _ in claims_profile.DENSITY_MEASURES.values()),
    ]
    claims = read_tables(spark, data_dir, required_tables, OPTIONAL_EVENT_TABLES)
    return claims_profile.describe_event_density(summarize_ids(claims))


def visit_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by type and report how many have a known type."""
    return claims_profile.visits_by_type(
        read_table(spark, data_dir, "visit_occurrence")
    )


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution and summary statistics of hospital length of stay."""
    claims = read_tables(spark, data_dir, ["person", "visit_occurrence"])
    return claims_profile.stays_by_length(claims)


def site_concentration(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Rank the top care sites by visit count and report their share of all visits."""
    return claims_profile.top_care_sites(
        read_table(spark, data_dir, "visit_occurrence"), size
    )


def mortality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deaths by year, the mortality rate and age at death."""
    return claims_profile.deaths_by_year(
        read_tables(spark, data_dir, ["person", "death"])
    )


def age_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of member age and of age at death."""
    return claims_profile.age_densities(
        read_tables(spark, data_dir, ["person", "death"])
    )


def claims_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of days covered and procedures per member, and of age at death."""
    required_tables = ["person", "observation_period", "procedure_occurrence", "death"]
    return claims_profile.bin_raw_measures(
        read_tables(spark, data_dir, required_tables)
    )

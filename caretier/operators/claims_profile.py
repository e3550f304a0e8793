"""Data profiling for raw claims: coverage, visits, diagnoses, deaths and ages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.codes import code_prefix, decode
from caretier.functions.dates import DAYS_PER_MONTH, read_date, format_year
from caretier.functions.sql import aliased_exprs, quoted, inline_rows
from caretier.operators.distributions import (
    count_feature_values,
    count_values,
    density_curves,
    describe,
    left_closed_histogram,
    with_summary,
)
from caretier.operators.features import (
    build_member_features,
    coverage_spans,
    demographics,
)
from caretier.operators.frames import (
    Tables,
    row_count,
    create_local_df,
    union_by_name,
    top_rows,
)
from caretier.schemas import OPTIONAL_EVENT_TABLES
from caretier.study import DEFAULT_STUDY, Study
from caretier.vocabulary import (
    CHRONIC_CODE_RANGES,
    KEY_CHRONIC_CONDITIONS,
    INPATIENT,
    VISIT_TYPES,
)

# Maps each event density measure to its source table and its ``summarize_ids`` column.
DENSITY_MEASURES = {
    "visits": ("visit_occurrence", "visit_occurrence_rows"),
    "distinct_conditions": ("condition_occurrence", "distinct_conditions"),
    "drug_exposures": ("drug_exposure", "drug_exposure_rows"),
    "distinct_drugs": ("drug_exposure", "distinct_drugs"),
    "drug_eras": ("drug_era", "drug_era_rows"),
    "procedures": ("procedure_occurrence", "procedure_occurrence_rows"),
}

# Histogram bins for days covered and procedures per member, and for age at death.
RAW_MEASURE_BINS = {"covered_days": 30, "procedures": 40, "age_at_death": 15}


def to_metric_rows(totals_df: DataFrame, **metrics: str) -> DataFrame:
    """Evaluate each SQL expression on ``totals_df`` as a (``metric``, ``metric_value``) row."""
    rows = [(quoted(name), f"double({expr})") for name, expr in metrics.items()]
    return totals_df.select(inline_rows(["metric", "metric_value"], rows))


def _non_null_coverage_spans(df: DataFrame) -> DataFrame:
    return (
        coverage_spans(df)
        .dropna()
        .withColumn("days", F.datediff("last_day", "first_day"))
    )


def describe_coverage(periods_df: DataFrame) -> DataFrame:
    """Summarize how long members are observed and count periods by start and end year.

    Periods with a null member ID, start date or end date are excluded. Months are not rounded.
    """
    spans_df = _non_null_coverage_spans(periods_df)
    period_metrics_df = to_metric_rows(
        describe(count_values(spans_df, "days")),
        periods="n",
        mean_span_days="mean",
        median_span_days="median",
        min_span_days="min_value",
        max_span_days="max_value",
    )
    member_days_df = (
        spans_df.groupBy("person_id")
        .agg(*aliased_exprs(value="sum(days)", further="count(*) - 1"))
        .groupBy("value")
        .agg(*aliased_exprs(weight="count(*)", further="sum(further)"))
    )
    member_metrics_df = to_metric_rows(
        describe(member_days_df, further="coalesce(sum(further), 0)"),
        members="n",
        secondary_periods="further",
        mean_months=f"mean / {DAYS_PER_MONTH}",
        median_months=f"median / {DAYS_PER_MONTH}",
    )
    year_labels = F.array(
        F.concat(F.lit("start_year_"), format_year("first_day")),
        F.concat(F.lit("end_year_"), format_year("last_day")),
    )
    year_metrics_df = (
        spans_df.select(F.explode(year_labels).alias("metric"))
        .groupBy("metric")
        .agg(*aliased_exprs(metric_value="double(count(*))"))
    )
    return union_by_name([period_metrics_df, member_metrics_df, year_metrics_df])


def describe_event_density(per_id_df: DataFrame) -> DataFrame:
    """Summarize per-person counts for each event type, including persons with no events.

    Takes the output of ``summarize_ids``. Any optional event tables are reported by table name.
    """
    optional_measures = {name: (name, f"{name}_rows") for name in OPTIONAL_EVENT_TABLES}
    measures = {
        measure: (quoted(measure), column, f"{table}_rows")
        for measure, (table, column) in (DENSITY_MEASURES | optional_measures).items()
        if column in per_id_df.columns
    }
    # IDs missing from the person table get a null value but still count toward ``table_rows``.
    counts_df = (
        per_id_df.select(
            "person_rows", inline_rows(["feature", "cell", "size"], measures.values())
        )
        .groupBy("feature", *aliased_exprs(value="if(person_rows > 0, cell, NULL)"))
        .agg(*aliased_exprs(weight="sum(person_rows)", size="sum(size)"))
    )
    summary_df = describe(counts_df, ["feature"], size="sum(size)")
    measures_df = create_local_df(
        per_id_df.sparkSession, zip(measures), "feature string"
    )
    return measures_df.join(summary_df, "feature", "left").selectExpr(
        "feature AS measure_name",
        "coalesce(size, 0) AS table_rows",
        "coalesce(n - zeros, 0) AS members_with_any",
        "(n - zeros) / n AS share_with_any",
        "mean",
        "std_dev",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def visits_by_type(visits_df: DataFrame, other_label: str | None = None) -> DataFrame:
    """Count visits by decoded type. Unknown concepts use ``other_label`` if set, else their ID."""
    missing_label = F.when(F.isnull("visit_concept_id"), "Missing")
    decoded_type = decode(
        "visit_concept_id", {**VISIT_TYPES, 0: "Unmapped (0)"}, other_label
    )
    is_known_type = f"visit_type IN ({', '.join(map(quoted, VISIT_TYPES.values()))})"
    return (
        visits_df.groupBy(missing_label.otherwise(decoded_type).alias("visit_type"))
        .agg(*aliased_exprs(visits="count(*)"))
        .select(
            "*",
            *aliased_exprs(
                visit_share="visits / sum(visits) OVER ()",
                typed_share=f"sum(if({is_known_type}, visits, 0)) OVER () / sum(visits) OVER ()",
            ),
        )
    )


def stays_by_length(claims: Tables, max_los_days: int = 30) -> DataFrame:
    """Count inpatient stays by length of stay in days, capped at ``max_los_days``.

    The summary statistics, repeated on every row, use the uncapped lengths.
    """
    stays_df = claims["visit_occurrence"].filter(f"visit_concept_id = {INPATIENT}")
    los = F.datediff(
        read_date(stays_df, "visit_end_date"), read_date(stays_df, "visit_start_date")
    )
    return (
        with_summary(count_values(stays_df.withColumn("days", los), "days"))
        .select("*", *aliased_exprs(total_stays="sum(weight) OVER ()"))
        .filter("value IS NOT NULL")
        .groupBy(
            *aliased_exprs(los_days=f"least(value, {max_los_days})"),
            "total_stays",
            *aliased_exprs(
                mean_days="mean", median_days="median", max_days="max_value"
            ),
        )
        .agg(*aliased_exprs(stays="sum(weight)"))
        .select(
            "los_days",
            "stays",
            "total_stays",
            F.try_divide("total_stays", row_count(claims["person"])).alias(
                "stays_per_member"
            ),
            "mean_days",
            "median_days",
            "max_days",
        )
    )


def top_care_sites(visits_df: DataFrame, size: int = 15) -> DataFrame:
    """Return the top care sites by visit count. Share denominators include null-site visits."""
    sites_df = visits_df.groupBy("care_site_id").agg(*aliased_exprs(visits="count(*)"))
    totals_df = sites_df.agg(
        F.expr("struct(sum(visits) AS visits, count(care_site_id) AS sites)")
    )
    # Sort the null site last instead of filtering first, so the ranking and totals share one scan.
    sort_keys = [F.isnull("care_site_id"), F.desc("visits"), "care_site_id"]
    return (
        top_rows(sites_df, sort_keys, size, "site_rank")
        .filter("care_site_id IS NOT NULL")
        .withColumn("overall", totals_df.scalar())
        .selectExpr(
            "care_site_id",
            "site_rank",
            "visits",
            "visits / overall.visits AS visit_share",
            "sum(visits) OVER (ORDER BY site_rank) / overall.visits AS cumulative_share",
            "overall.sites AS distinct_sites",
        )
    )


def commonest_values(
    rows: DataFrame, column: str, size: int, list_name: str
) -> DataFrame:
    """Return the ``size`` most frequent non-null values of ``column``, breaking ties by value."""
    counts_df = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(*aliased_exprs(list_name=quoted(list_name), item_value=column))
        .agg(*aliased_exprs(row_count="count(*)"))
    )
    return top_rows(counts_df, [F.desc("row_count"), "item_value"], size, "item_rank")


def count_by_disease_family(
    conditions_df: DataFrame, families: Sequence[str] = KEY_CHRONIC_CONDITIONS
) -> DataFrame:
    """Count claim lines, codes and members per chronic family and overall (``any_chronic``)."""
    ranges = [(quoted(name), *CHRONIC_CODE_RANGES[name]) for name in families]
    categories = [
        category for _, low, high in ranges for category in range(low, high + 1)
    ]
    cases = (
        f"WHEN category BETWEEN {low} AND {high} THEN {name}"
        for name, low, high in ranges
    )
    counts_df = (
        conditions_df.selectExpr("person_id", "condition_source_value AS code")
        .filter(code_prefix("code").isin(categories))
        .groupBy("person_id", "code")
        .count()
        .withColumn("category", code_prefix("code"))
        .selectExpr(
            "*", f"explode(array(CASE {' '.join(cases)} END, 'any_chronic')) AS family"
        )
        .groupBy("family")
        .agg(
            *aliased_exprs(
                row_count="sum(count)",
                distinct_codes="count(DISTINCT code)",
                members="count(DISTINCT person_id)",
            )
        )
    )
    family_rows = [(name,) for name in (*families, "any_chronic")]
    families_df = create_local_df(
        conditions_df.sparkSession, family_rows, "family string"
    )
    return families_df.join(counts_df, "family", "left").fillna(0)


def _death_reports(claims: Tables) -> DataFrame:
    """Count death ``reports`` per member and year, with the age reached in that year if known."""
    deaths_df = claims["death"]
    return (
        deaths_df.withColumn("day", read_date(deaths_df, "death_date"))
        .groupBy("person_id", format_year("day").alias("year"))
        .agg(*aliased_exprs(reports="count(*)"))
        .join(
            claims["person"].select("person_id", "year_of_birth"), "person_id", "left"
        )
        .selectExpr(
            "person_id", "year", "reports", "int(int(year) - year_of_birth) AS age"
        )
    )


def deaths_by_year(claims: Tables) -> DataFrame:
    """Summarize deaths, mortality and age at death by year, including ``unknown`` and ``all``."""
    reports_df = _death_reports(claims)
    aggs = aliased_exprs(
        deaths="coalesce(sum(reports), 0)",
        distinct_members="count(DISTINCT person_id)",
        mean_age="sum(age * reports) / sum(if(age IS NULL, NULL, reports))",
        min_age="min(age)",
        max_age="max(age)",
    )
    yearly_df = reports_df.groupBy(
        *aliased_exprs(death_year="coalesce(year, 'unknown')")
    ).agg(*aggs)
    overall_df = reports_df.agg(*aliased_exprs(death_year="'all'"), *aggs)
    mortality = F.try_divide("deaths", row_count(claims["person"])).alias("mortality")
    return union_by_name([yearly_df, overall_df]).select(
        "death_year",
        "deaths",
        "distinct_members",
        mortality,
        "mean_age",
        "min_age",
        "max_age",
    )


def _age_at_death_counts(claims: Tables) -> DataFrame:
    """Return value counts for the ``age_at_death`` feature."""
    return (
        _death_reports(claims)
        .filter("age IS NOT NULL")
        .groupBy(*aliased_exprs(feature="'age_at_death'", value="age"))
        .agg(*aliased_exprs(weight="sum(reports)"))
    )


def age_densities(
    claims: Tables, study: Study = DEFAULT_STUDY, grid_size: int = 200
) -> DataFrame:
    """Estimate density curves for member ``age`` and ``age_at_death``."""
    ages_df = count_feature_values(demographics(claims, study), ["age"])
    curves_df = density_curves(
        union_by_name([ages_df, _age_at_death_counts(claims)]), ["feature"], grid_size
    )
    return curves_df.withColumnsRenamed(
        {"feature": "series", "grid_value": "age_value"}
    )


def bin_raw_measures(claims: Tables) -> DataFrame:
    """Build histograms of the ``RAW_MEASURE_BINS`` measures, which aren't in the feature table."""
    by_member = _non_null_coverage_spans(claims["observation_period"]).groupBy(
        "person_id"
    )
    count_dfs = [
        count_feature_values(
            by_member.agg(*aliased_exprs(covered_days="sum(days)")), ["covered_days"]
        ),
        count_feature_values(
            build_member_features(claims, ["procedures"]), ["procedures"]
        ),
        _age_at_death_counts(claims),
    ]
    return left_closed_histogram(union_by_name(count_dfs), RAW_MEASURE_BINS)

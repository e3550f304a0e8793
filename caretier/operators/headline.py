"""Compute eleven headline metrics for a claims dataset and compare them with a member sample."""

from pyspark.sql import DataFrame

from caretier.functions.sql import aliased_exprs
from caretier.operators.claims_profile import to_metric_rows
from caretier.operators.distributions import describe
from caretier.operators.frames import Tables
from caretier.operators.id_summary import summarize_ids
from caretier.operators.ranking import assign_splits_by_hash
from caretier.runtime import materialize
from caretier.vocabulary import KEY_CHRONIC_CONDITIONS

HEADLINE_TABLES = ("person", "visit_occurrence", "condition_occurrence", "death")


def headline_figures(per_id: DataFrame) -> DataFrame:
    """Compute person count, mortality, visits and condition rows per person, and chronic prevalence.

    ``per_id`` is the output of ``summarize_ids`` for the ``HEADLINE_TABLES``.
    """
    flag_exprs = {name: name for name in KEY_CHRONIC_CONDITIONS}
    flag_exprs["any_chronic"] = f"greatest({', '.join(KEY_CHRONIC_CONDITIONS)})"
    sum_exprs = {
        "deaths": "sum(death_rows)",
        "condition_rows": "sum(condition_occurrence_rows)",
        **{name: f"sum(person_rows * {flag})" for name, flag in flag_exprs.items()},
    }
    # Aggregate the other totals alongside the visit counts to avoid a second pass for the median.
    visit_histogram = per_id.groupBy(*aliased_exprs(value="visit_occurrence_rows"))
    visit_histogram = visit_histogram.agg(
        *aliased_exprs(weight="sum(person_rows)", **sum_exprs)
    )
    return to_metric_rows(
        describe(visit_histogram, **{name: f"sum({name})" for name in sum_exprs}),
        persons="n",
        mortality_pct="try_divide(100 * deaths, n)",
        visits_mean="mean",
        visits_median="if(n > 0, median, NULL)",
        condition_rows_per_person="try_divide(condition_rows, n)",
        **{f"{name}_pct": f"try_divide(100 * {name}, n)" for name in flag_exprs},
    )


def join_sample_and_full_metrics(
    sample_metrics: DataFrame, full_metrics: DataFrame
) -> DataFrame:
    """Join two sets of metrics on ``metric``, as ``sample_value`` and ``full_value``."""
    sample_df = sample_metrics.withColumnRenamed("metric_value", "sample_value")
    return sample_df.join(
        full_metrics.withColumnRenamed("metric_value", "full_value"), "metric"
    )


def compare_with_sample(claims: Tables, percent: int = 1) -> DataFrame:
    """Compare the headline metrics of a deterministic sample of persons with the full dataset.

    The sample has exactly ``percent`` of the persons, rounded up. The claims are read once.
    """
    per_id = materialize(summarize_ids(claims, distinct=False))
    persons = per_id.filter("person_rows > 0")
    split = assign_splits_by_hash(
        persons, {"sample": f"(n * {percent} + 99) DIV 100"}, rest="rest"
    )
    return join_sample_and_full_metrics(
        *map(headline_figures, (persons.filter(split == "sample"), per_id))
    )

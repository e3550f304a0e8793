"""Exact statistics for integer features, computed from their value counts.

Counts, ages and durations in days have low cardinality regardless of the number of members. A
single aggregation with map-side combining reduces members to ``value`` and ``weight`` rows.
Quantiles, histograms and densities use that small table, so member rows are never sorted or
collected.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs, quoted

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
SUMMARY_COLUMNS = ("n", "mean", "std_dev", "min_value", "max_value")

WHISKER_IQR_MULTIPLIER = 1.5
NEGLIGIBLE_DENSITY = 1e-12


def count_values(
    df: DataFrame, value_expr: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``weight``) by ``group_cols`` and the SQL expression ``value_expr``."""
    return df.groupBy(*group_cols, *aliased_exprs(value=value_expr)).agg(
        *aliased_exprs(weight="count(*)")
    )


def count_feature_values(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``count_values`` to several columns in one pass, keyed by ``feature``."""
    unpivoted_df = df.unpivot(list(group_cols), list(features), "feature", "cell")
    return count_values(unpivoted_df, "bigint(cell)", [*group_cols, "feature"])


def with_summary(
    counts_df: DataFrame,
    group_cols: Sequence[str] = (),
    quantiles: Mapping[str, Fraction] = QUARTILES,
) -> DataFrame:
    """Add each group's ``SUMMARY_COLUMNS`` and ``quantiles`` to all of its value count rows.

    ``std_dev`` is the sample standard deviation. A quantile q is linearly interpolated at the
    zero-based position (n - 1) * q of the sorted values, computed with integer arithmetic.
    Nulls are ignored.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    non_null_weight = "if(value IS NULL, 0, weight)"

    def value_at_sql(position: str) -> str:
        return f"min(if(reached > {position}, value, NULL)) OVER ({partition_by})"

    def quantile_sql(q: Fraction) -> str:
        numerator = f"(n - 1) * {q.numerator}"
        denominator = q.denominator
        lower = value_at_sql(f"{numerator} DIV {denominator}")
        upper = value_at_sql(f"({numerator} + {denominator - 1}) DIV {denominator}")
        return f"{lower} + ({upper} - {lower}) * ({numerator} % {denominator}) / {denominator}"

    base_stats = aliased_exprs(
        reached=f"sum({non_null_weight}) OVER ({partition_by} ORDER BY value)",
        n=f"sum({non_null_weight}) OVER ({partition_by})",
        mean=f"try_divide(sum(double(value) * weight) OVER ({partition_by}), sum({non_null_weight}) OVER ({partition_by}))",
        min_value=f"min(value) OVER ({partition_by})",
        max_value=f"max(value) OVER ({partition_by})",
    )
    derived_stats = aliased_exprs(
        std_dev=f"sqrt(try_divide(sum(weight * pow(value - mean, 2)) OVER ({partition_by}), n - 1))",
        **{name: quantile_sql(q) for name, q in quantiles.items()},
    )
    return counts_df.select("*", *base_stats).select("*", *derived_stats)


def describe(
    counts_df: DataFrame,
    group_cols: Sequence[str] = (),
    quantiles: Mapping[str, Fraction] = QUARTILES,
    **agg_exprs: str,
) -> DataFrame:
    """Return one row per group with its ``with_summary`` statistics and count of ``zeros``.

    Additional SQL aggregates in ``agg_exprs`` can reference the value counts and those statistics.
    """
    summary_exprs = {name: f"max({name})" for name in (*SUMMARY_COLUMNS, *quantiles)}
    summary_exprs["n"] = "coalesce(max(n), 0)"
    return (
        with_summary(counts_df, group_cols, quantiles)
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(
                **summary_exprs, zeros="sum(if(value = 0, weight, 0))", **agg_exprs
            )
        )
    )


def tercile_edges(df: DataFrame, column: str) -> tuple[float, float] | None:
    """Return the tercile cut points of ``column``, or None if the bin edges are not distinct."""
    terciles = {"lower": Fraction(1, 3), "upper": Fraction(2, 3)}
    summary_df = describe(count_values(df, column), quantiles=terciles)
    edges = summary_df.select("min_value", "lower", "upper", "max_value").first()
    return (edges.lower, edges.upper) if len(set(edges)) == len(edges) else None


def box_statistics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, Tukey whiskers and the outlier count for each group."""
    low_fence = f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    high_fence = f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    stats_df = describe(
        counts_df,
        group_cols,
        whisker_low=f"min(if(value >= {low_fence}, least(value, q1), q1))",
        whisker_high=f"max(if(value <= {high_fence}, greatest(value, q3), q3))",
        outliers=f"sum(if(value < {low_fence} OR value > {high_fence}, weight, 0))",
    )
    return stats_df.selectExpr(
        *group_cols,
        "n AS members",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def left_closed_histogram(counts_df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Build a histogram per feature with equal-width, left-closed bins.

    The last bin includes both edges. A constant feature gets a range of width 1 around its value.
    """
    return _histogram(
        counts_df,
        bins,
        bin_of_value="""if(hi = lo, bins DIV 2 + 1,
                           least((value - lo) * bins DIV (hi - lo) + 1, bins))""",
        edge="if(hi = lo, lo + (2 * {k} - bins) / (2 * bins), lo + {k} * (hi - lo) / bins)",
    )


def right_closed_histogram(counts_df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Build a histogram per feature with equal-width, right-closed bins labeled like ``0–6``.

    The first edge is lowered by 0.1% of the range to include the minimum. A constant feature
    gets a range of 0.1% of its value on either side.
    """
    histogram_df = _histogram(
        counts_df,
        bins,
        bin_of_value="""if(hi = lo, (bins + 1) DIV 2,
                           greatest(((value - lo) * bins + hi - lo - 1) DIV (hi - lo), 1))""",
        edge="""CASE WHEN hi = lo THEN lo + greatest(abs(lo), 1) * (2 * {k} - bins) / (1000 * bins)
                     WHEN {k} = 0 THEN lo - (hi - lo) / 1000
                     ELSE lo + {k} * (hi - lo) / bins END""",
    )
    label_expr = "concat(bigint(lower_edge), '–', bigint(upper_edge))"
    return histogram_df.select("*", *aliased_exprs(bin_label=label_expr))


def _histogram(
    counts_df: DataFrame, bins: Mapping[str, int], bin_of_value: str, edge: str
) -> DataFrame:
    """Count members per feature and bin, including empty bins.

    ``bin_of_value`` is SQL for a value's bin number; ``edge`` is a SQL template for edge ``{k}``.
    """
    when_clauses = " ".join(
        f"WHEN {quoted(feature)} THEN {num_bins}" for feature, num_bins in bins.items()
    )
    bin_spec_cols = ["feature", "lo", "hi", "bins"]
    with_bin_spec_df = counts_df.select(
        "*",
        *aliased_exprs(
            lo="min(value) OVER (PARTITION BY feature)",
            hi="max(value) OVER (PARTITION BY feature)",
            bins=f"CASE feature {when_clauses} END",
        ),
    )
    return (
        with_bin_spec_df.groupBy(
            *bin_spec_cols, *aliased_exprs(bin_number=f"int({bin_of_value})")
        )
        .agg(*aliased_exprs(held="sum(weight)"))
        .groupBy(*bin_spec_cols)
        .agg(
            *aliased_exprs(
                held="map_from_entries(collect_list(struct(bin_number, held)))"
            )
        )
        .select("*", *aliased_exprs(bin_number="explode(sequence(1, bins))"))
        .select(
            "feature",
            "bin_number",
            *aliased_exprs(
                lower_edge=edge.format(k="(bin_number - 1)"),
                upper_edge=edge.format(k="bin_number"),
                members="coalesce(held[bin_number], 0)",
            ),
        )
    )


def density_curves(
    counts_df: DataFrame, group_cols: Sequence[str], num_points: int
) -> DataFrame:
    """Estimate Gaussian kernel densities on a uniform grid from each group's minimum to maximum.

    The bandwidth follows Scott's rule. Groups with a single distinct value are omitted.
    """
    grid_df = (
        with_summary(counts_df, group_cols, quantiles={})
        .filter("min_value < max_value")
        .select(
            "*", *aliased_exprs(grid_index=f"explode(sequence(0, {num_points - 1}))")
        )
    )
    kernel_inputs = aliased_exprs(
        grid_value=f"min_value + grid_index * double(max_value - min_value) / {num_points - 1}",
        bandwidth="std_dev * pow(n, -0.2D)",
    )
    kernel = "exp(-pow((grid_value - value) / bandwidth, 2) / 2) / bandwidth"
    density = F.col("density")
    return (
        grid_df.select("*", *kernel_inputs)
        .groupBy(*group_cols, "grid_index", "grid_value", "bandwidth")
        .agg(
            *aliased_exprs(
                density=f"sum(weight / n * {kernel}) / {math.sqrt(math.tau)}D"
            )
        )
        .withColumn(
            "density", F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        )
    )

"""Jobs that publish tables for downstream consumers as CSV, per-split datasets and a SQL table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs, quoted
from caretier.operators.frames import create_local_df, union_by_name
from caretier.plans.inputs import (
    load_member_features,
    load_training_rows,
    training_table_path,
)
from caretier.runtime import map_concurrently, materialize, output_folder
from caretier.schemas import TRAINING_COLUMNS, to_ddl
from caretier.sources import catalog
from caretier.sources.formats import CSV_READ_OPTIONS, save_csv
from caretier.sources.publishing import publish, publish_splits
from caretier.vocabulary import RISK_CLASSES, SPLITS

log = logging.getLogger(__name__)

PUBLISHED_METRICS = {
    "distinct_members": "count(DISTINCT person_id)",
    "null_races": "count_if(race IS NULL)",
    "visits_sum": "coalesce(sum(total_visits), 0)",
}

# Sanity-check queries for the published table. Every column after the two grouping
# columns is a metric.
TABLE_CHECKS = {
    "member_count": """
        SELECT 'all' AS group_value, 'all' AS risk_class,
               count(*) AS n, count(DISTINCT person_id) AS distinct_members
        FROM {table}""",
    "class_counts": """
        SELECT split AS group_value, risk_class, count(*) AS n FROM {table} GROUP BY ALL""",
    "age_band_x_class": """
        SELECT age_band AS group_value, risk_class, count(*) AS n FROM {table} GROUP BY ALL""",
    "high_risk_chronic": """
        SELECT 'all' AS group_value, risk_class, avg(chf) AS chf_rate,
               avg(diabetes) AS diabetes_rate, avg(total_visits) AS mean_visits
        FROM {table} GROUP BY ALL""",
}


def _published_path(spark: SparkSession, out_dir: str | None) -> str:
    return f"{output_folder(spark, out_dir)}/published"


def _load_built_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame | None]:
    """Load the member feature and training tables. A table with missing inputs maps to None."""
    loaders = {
        "member_features": lambda: materialize(load_member_features(spark, data_dir)),
        "training_table": lambda: load_training_rows(spark, data_dir),
    }

    def try_load(loader: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return loader()
        except FileNotFoundError as error:
            log.error("%s", error)
            return None

    return dict(zip(loaders, map_concurrently(spark, try_load, loaders.values())))


def publish_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feature and training tables to separate CSV directories and verify the output."""
    return publish(
        _load_built_tables(spark, data_dir),
        _published_path(spark, out_dir),
        **PUBLISHED_METRICS,
    )


def verify_idempotent_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish twice to a scratch directory to show that a rerun overwrites rather than appends."""
    tables = _load_built_tables(spark, data_dir)
    publish_dir = _published_path(spark, None)
    publish(tables, publish_dir)
    return publish(tables, publish_dir, **PUBLISHED_METRICS)


def external_table_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the training CSV, register it as an external table, and run ``TABLE_CHECKS``."""
    publish_dir = _published_path(spark, out_dir)
    path = training_table_path(publish_dir)
    save_csv(load_training_rows(spark, data_dir), path)
    database = database or catalog.database_for(publish_dir)
    catalog.create_database(spark, database, publish_dir)
    table_name = catalog.register_table(
        spark,
        database,
        "training_table",
        path,
        to_ddl(TRAINING_COLUMNS),
        "csv",
        CSV_READ_OPTIONS,
    )

    def run_query(query_name: str) -> DataFrame:
        wide_df = spark.sql(TABLE_CHECKS[query_name].format(table=table_name))
        long_df = wide_df.unpivot(
            ["group_value", "risk_class"], None, "metric", "value"
        )
        return long_df.selectExpr(
            f"{quoted(query_name)} AS query_name",
            "group_value",
            "risk_class",
            "metric",
            "double(value) AS metric_value",
        )

    return union_by_name(map(run_query, TABLE_CHECKS))


def split_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each split as a separate CSV dataset and return a summary by split and risk class."""
    splits_dir = f"{output_folder(spark, out_dir)}/splits"
    datasets = publish_splits(load_training_rows(spark, data_dir), splits_dir)
    total_exprs = {
        "members": "count(*)",
        "visits_sum": "sum(total_visits)",
        "conditions_sum": "sum(distinct_conditions)",
    }
    split_stats = (
        union_by_name(datasets.values())
        .groupBy("split", "risk_class")
        .agg(
            *aliased_exprs(
                **total_exprs,
                min_person_id="min(person_id)",
                max_person_id="max(person_id)",
            )
        )
    )
    group_keys = [
        (split, risk_class) for split in SPLITS for risk_class in RISK_CLASSES
    ]
    keys_df = create_local_df(spark, group_keys, "split string, risk_class string")
    report = materialize(
        keys_df.join(split_stats, keys_df.columns, "left").fillna(0, list(total_exprs))
    )
    log.info(
        "rows per split: %s", dict(report.groupBy("split").sum("members").collect())
    )
    return report

"""Jobs that ingest the training table into the feature store and verify the stored records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.plans.inputs import load_training_rows
from caretier.runtime import materialize, output_folder
from caretier.sources import catalog
from caretier.sources.feature_store import FeatureGroup
from caretier.sources.tables import read_table

log = logging.getLogger(__name__)

# Epoch seconds. A fixed default keeps repeated loads identical.
DEFAULT_EVENT_TIME = 1_700_000_000.0

RECONCILED_COLUMNS = ("risk_class", "split", "total_visits")

RECORD_COUNTS_SQL = """
    SELECT split, risk_class, count(*) AS records FROM {table} GROUP BY split, risk_class
    UNION ALL
    SELECT 'all', 'all', count(*) FROM {table}"""


def _group_folder(out_dir: str) -> str:
    return f"{out_dir}/feature_group"


def load_feature_group(
    table: DataFrame, out_dir: str, event_time: float = DEFAULT_EVENT_TIME
) -> FeatureGroup:
    """Recreate the feature group in ``out_dir`` and ingest ``table`` into it."""
    group = FeatureGroup.recreate(_group_folder(out_dir), like=table)
    group.put(table, event_time)
    return group


def feature_store_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    event_time: float = DEFAULT_EVENT_TIME,
) -> DataFrame:
    """Recreate the member feature group from the training table and return its records."""
    table = load_training_rows(spark, data_dir)
    return load_feature_group(
        table, output_folder(spark, out_dir), event_time
    ).history()


def verify_idempotent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch feature group twice to show that reloading creates no duplicates."""
    table = load_training_rows(spark, data_dir)
    out_dir = output_folder(spark)
    load_feature_group(table, out_dir)
    return load_feature_group(table, out_dir).history()


def get_current_with_version_counts(group: FeatureGroup) -> DataFrame:
    """Return each member's current record with the number of ``versions`` in their history."""
    version_counts = (
        group.history().groupBy("person_id").agg(*aliased_exprs(versions="count(*)"))
    )
    return group.current().join(version_counts, "person_id")


def feature_store_put(
    spark: SparkSession, data_dir: str, out_dir: str, event_time: float
) -> DataFrame:
    """Add the training table to the existing feature group at ``event_time``, preserving history."""
    group = FeatureGroup.open(spark, _group_folder(out_dir))
    group.put(load_training_rows(spark, data_dir), event_time)
    return get_current_with_version_counts(group)


def reconcile(group: FeatureGroup, members: DataFrame, source: DataFrame) -> DataFrame:
    """Look up the stored record for each of ``members`` and flag whether it matches ``source``."""
    values_sql = f"struct({', '.join(RECONCILED_COLUMNS)})"
    expected_df = source.select("person_id", *aliased_exprs(expected=values_sql))
    matches_source = aliased_exprs(
        matches_source=f"if(found, {values_sql}, NULL) <=> expected"
    )
    return (
        group.lookup(members)
        .join(expected_df, "person_id", "left")
        .select(
            "person_id", "found", *RECONCILED_COLUMNS, "event_time", *matches_source
        )
    )


def feature_store_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the store, look up every person, and reconcile the results with the training table."""
    table = load_training_rows(spark, data_dir)
    group = load_feature_group(table, output_folder(spark, out_dir))
    reconciled_df = materialize(
        reconcile(group, read_table(spark, data_dir, "person"), table)
    )
    log.info(
        "%d lookups differ from the source",
        reconciled_df.filter("NOT matches_source").count(),
    )
    return reconciled_df


def feature_store_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the store, register it as a SQL table, and count its records by split and class."""
    out_dir = output_folder(spark, out_dir)
    group = load_feature_group(load_training_rows(spark, data_dir), out_dir)
    database = database or catalog.database_for(out_dir)
    catalog.create_database(spark, database, out_dir)
    return spark.sql(
        RECORD_COUNTS_SQL.format(table=group.register(database, "member_records"))
    )

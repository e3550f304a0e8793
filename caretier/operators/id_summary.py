"""Claims aggregates per person ID, from which all member-level profiles are derived."""

from pyspark.sql import DataFrame

from caretier.functions.codes import code_prefix, disease_family_flags
from caretier.functions.sql import aliased_exprs
from caretier.operators.features import condition_counts, drug_counts
from caretier.operators.frames import Tables, union_by_name
from caretier.vocabulary import CHRONIC_CODE_RANGES


def summarize_ids(claims: Tables, distinct: bool = True) -> DataFrame:
    """Return one row per ``person_id`` in any table, whether enrolled, unknown or null.

    Each row has a ``<table>_rows`` count for every table with a ``person_id`` column, plus chronic
    condition flags. ``distinct`` adds ``distinct_conditions`` and ``distinct_drugs``, which require
    a larger shuffle. Each table is scanned once and aggregated before the union.
    """

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        count_column, flag_exprs = f"{name}_rows", {}
        if distinct and name == "drug_exposure":
            return drug_counts(df).withColumnRenamed("drug_exposures", count_column)
        if distinct and name == "condition_occurrence":
            return condition_counts(df).withColumnRenamed(
                "condition_rows", count_column
            )
        if name == "condition_occurrence":
            df = df.withColumn("category", code_prefix("condition_source_value"))
            df = df.withColumns(disease_family_flags("category", CHRONIC_CODE_RANGES))
            flag_exprs = {family: f"max({family})" for family in CHRONIC_CODE_RANGES}
        return df.groupBy("person_id").agg(
            *aliased_exprs(**{count_column: "count(*)"}, **flag_exprs)
        )

    summaries = union_by_name(
        aggregate_table(*entry)
        for entry in claims.items()
        if "person_id" in entry[1].columns
    )
    agg_exprs = {
        name: f"coalesce(max({name}), 0)"
        for name in summaries.drop("person_id").columns
    }
    return summaries.groupBy("person_id").agg(*aliased_exprs(**agg_exprs))

"""Baseline profiles of the train split, used to validate live requests."""

from pyspark.sql import DataFrame, SparkSession

from caretier.models.encoding import Encoding
from caretier.operators import baseline
from caretier.operators.frames import filter_splits
from caretier.plans.inputs import load_numeric_train_rows, load_training_rows
from caretier.runtime import output_folder, run_concurrently
from caretier.sources.formats import save_json, save_matrix, save_parquet


def monitoring_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the encoded train split and suggest constraints for live traffic."""
    baseline_dir = f"{output_folder(spark, out_dir)}/baseline"
    train_df = filter_splits(load_training_rows(spark, data_dir), "train")
    encoding = Encoding.fit(train_df)
    encoded = encoding.encode(train_df)
    feature_names = encoding.feature_names
    statistics, _ = run_concurrently(
        spark,
        lambda: save_json(
            baseline.vector_statistics(encoded, feature_names),
            f"{baseline_dir}/statistics",
        ),
        lambda: save_matrix(
            encoded, f"{baseline_dir}/train_matrix", len(feature_names)
        ),
    )
    save_json(
        statistics.select("feature", *baseline.CONSTRAINT_COLUMNS),
        f"{baseline_dir}/constraints",
    )
    return statistics


def baseline_quantile_sketch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a quantile sketch of each numeric train feature and return the estimated quantiles."""
    sketches = baseline.build_quantile_sketches(
        load_numeric_train_rows(spark, data_dir)
    )
    saved_sketches = save_parquet(
        sketches, f"{output_folder(spark, out_dir)}/baseline/sketches"
    )
    return baseline.quantiles_from_sketches(saved_sketches)

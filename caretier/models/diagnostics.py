"""Tree model diagnostics: split-count feature importance and loss per boosting round."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.sql import aliased_exprs
from caretier.models.learners import Boosted, Logistic
from caretier.models.risk_model import RiskModel, SavedModel
from caretier.operators.frames import filter_splits, union_by_name, top_rows

CURVE_SPLITS = ("train", "validation")


def _read_tree_nodes(spark: SparkSession, saved_model: SavedModel) -> DataFrame:
    """Read all tree nodes of a saved model. MLlib stores them as Parquet, numbered in pre-order."""
    return union_by_name(
        spark.read.parquet(f"{path}/data").selectExpr(
            f"{part_index} AS part",
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.leftChild < 0 AS is_leaf",
            "nodeData.prediction",
            "nodeData.split.featureIndex AS feature_index",
        )
        for part_index, path in enumerate(saved_model.part_paths)
    )


def top_features_by_split_count(
    spark: SparkSession, model_dir: str, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` features used in the most splits of a saved tree model."""
    saved_model = SavedModel.at(spark, model_dir)
    if isinstance(saved_model.learner, Logistic):
        raise ValueError("a logistic model has no splits to count")
    feature_name = F.get(
        F.lit(saved_model.encoding.feature_names), F.col("feature_index")
    )
    split_counts_df = (
        _read_tree_nodes(spark, saved_model)
        .where("NOT is_leaf")
        .groupBy(feature_name.alias("feature"))
        .agg(*aliased_exprs(split_count="count(*)"))
    )
    top_df = top_rows(
        split_counts_df, [F.desc("split_count"), "feature"], top_n, "importance_rank"
    )
    return top_df.select("importance_rank", "feature", "split_count")


def _leaf_contributions(nodes_df: DataFrame, model: RiskModel) -> np.ndarray:
    """Return each leaf's contribution to its class's log-odds, indexed by class, tree and leaf.

    The array size depends on the number of rounds and the tree depth, not on the data volume.
    """
    leaves_pdf = nodes_df.where("is_leaf").toArrow().to_pandas().sort_values("node")
    leaf_indices = leaves_pdf.groupby(["part", "tree"]).cumcount()
    tree_weights = np.array([part.treeWeights for part in model.parts])
    leaf_values = np.zeros((*tree_weights.shape, leaf_indices.max() + 1))
    leaf_values[leaves_pdf["part"], leaves_pdf["tree"], leaf_indices] = leaves_pdf[
        "prediction"
    ]
    # MLlib's margin is half the log-odds.
    return 2 * leaf_values * tree_weights[:, :, None]


def _with_leaf_indices(
    encoded_df: DataFrame, model: RiskModel, columns: list[str]
) -> DataFrame:
    """Add one array column per class with the row's leaf index in each of that class's trees."""
    df = encoded_df.withColumn("vector", array_to_vector("features"))
    for part, column in zip(model.parts, columns):
        params = {
            part.leafCol: column,
            part.rawPredictionCol: "",
            part.probabilityCol: "",
        }
        df = part.transform(df, params).drop("prediction")
    return df.withColumns({column: vector_to_array(column) for column in columns})


def loss_by_round(df: DataFrame, model_dir: str) -> DataFrame:
    """Compute a saved boosted model's mean train and validation log loss after each round.

    A single pass finds each member's leaf in every tree. Cumulative sums of the leaf values then
    give the staged predictions for all rounds, and each task emits only its summed losses.
    """
    spark = df.sparkSession
    model = RiskModel.load(spark, model_dir)
    if not isinstance(model.learner, Boosted):
        raise ValueError("only a boosted model has a loss curve")
    logits = _leaf_contributions(
        _read_tree_nodes(spark, SavedModel.at(spark, model_dir)), model
    )
    tree_ids = np.arange(logits.shape[1])
    leaf_columns = [f"leaves_{index}" for index in range(len(logits))]

    def sum_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split, split_pdf in batch.groupby("split"):
                leaf_ids = (
                    np.stack(split_pdf[column]).astype(int) for column in leaf_columns
                )
                contributions = [
                    values[tree_ids, ids] for values, ids in zip(logits, leaf_ids)
                ]
                log_probs = -np.logaddexp(0, -np.cumsum(contributions, axis=2))
                true_logp = log_probs[
                    split_pdf["label_index"].to_numpy(), np.arange(len(split_pdf))
                ]
                losses = (np.logaddexp.reduce(log_probs) - true_logp).sum(axis=0)
                sums = {
                    "boosting_round": tree_ids + 1,
                    "members": len(split_pdf),
                    "loss": losses,
                }
                yield pd.DataFrame({"split": split, **sums})

    def sum_sql(column: str, split: str) -> str:
        return f"sum({column}) FILTER (WHERE split = '{split}')"

    counts = {
        f"n_{split}": f"coalesce({sum_sql('members', split)}, 0)"
        for split in CURVE_SPLITS
    }
    mean_losses = {
        f"{split}_log_loss": f"{sum_sql('loss', split)} / {sum_sql('members', split)}"
        for split in CURVE_SPLITS
    }
    return (
        _with_leaf_indices(
            model.encoding.encode(filter_splits(df, *CURVE_SPLITS)), model, leaf_columns
        )
        .select("split", "label_index", *leaf_columns)
        .mapInPandas(
            sum_losses, "split string, boosting_round int, members bigint, loss double"
        )
        .groupBy("boosting_round")
        .agg(*aliased_exprs(**counts, **mean_losses))
    )

"""A fitted classifier bundled with its feature encoding."""

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from caretier.functions.sql import aliased_exprs
from caretier.functions.tiers import most_likely_tier
from caretier.models.encoding import Encoding
from caretier.models.learners import Examples, Learner, learner_from_description
from caretier.operators.frames import filter_splits
from caretier.runtime import map_concurrently
from caretier.sources import files
from caretier.vocabulary import PROBABILITY_COLUMNS


@dataclass(frozen=True)
class SavedModel:
    """Metadata for a saved model, available without loading its MLlib submodels."""

    learner: Learner
    encoding: Encoding
    part_paths: list[str]

    @classmethod
    def at(cls, spark: SparkSession, model_dir: str) -> "SavedModel":
        """Read the model metadata from ``model_dir``."""
        metadata = files.read_json_file(spark, f"{model_dir}/model.json")
        return cls(
            learner_from_description(metadata),
            Encoding.load(spark, f"{model_dir}/encoding.json"),
            [f"{model_dir}/{part}" for part in metadata["parts"]],
        )


@dataclass(frozen=True)
class RiskModel:
    """Predicts risk tier probabilities for members in a batch or streaming DataFrame."""

    learner: Learner
    encoding: Encoding
    parts: list[Model]

    @classmethod
    def fit(cls, df: DataFrame, learner: Learner) -> "RiskModel":
        """Fit the encoding and the model on the train split of a training table."""
        train_df = filter_splits(df, "train")
        encoding = Encoding.fit(train_df)
        examples = Examples.of(
            encoding.encode(train_df), learner.task_cost, learner.most_tasks
        )
        return cls(learner, encoding, learner.fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        """Load a saved model."""
        saved_model = SavedModel.at(spark, model_dir)
        parts = map_concurrently(
            spark, saved_model.learner.part_type.load, saved_model.part_paths
        )
        return cls(saved_model.learner, saved_model.encoding, parts)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the submodels and encoding, then the metadata that makes the model loadable."""
        parts = {f"part-{index}": part for index, part in enumerate(self.parts)}
        map_concurrently(
            spark,
            lambda name: parts[name].write().overwrite().save(f"{model_dir}/{name}"),
            parts,
        )
        self.encoding.save(spark, f"{model_dir}/encoding.json")
        metadata = {**self.learner.describe(), "parts": list(parts)}
        files.write_document(spark, f"{model_dir}/model.json", metadata)

    def score(self, members_df: DataFrame) -> DataFrame:
        """Add ``features``, the three probabilities and ``predicted_risk`` to member rows."""
        return self.score_vectors(
            members_df.withColumn("features", self.encoding.vector())
        )

    def score_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Add the three probabilities and ``predicted_risk`` to rows that have ``features``."""
        df = encoded_df.withColumn("vector", array_to_vector("features"))
        output_cols = [f"output_{index}" for index in range(len(self.parts))]
        for part, column in zip(self.parts, output_cols):
            params = {
                part.probabilityCol: column,
                part.rawPredictionCol: "",
                part.predictionCol: "",
            }
            df = part.transform(df, params).withColumn(column, vector_to_array(column))
        probability_exprs = dict(
            zip(PROBABILITY_COLUMNS, self.learner.combine(output_cols))
        )
        scored_df = df.select(*encoded_df.columns, *aliased_exprs(**probability_exprs))
        return scored_df.withColumn("predicted_risk", most_likely_tier())

"""Hyperparameters and MLlib training logic for the three model families."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.runtime import map_concurrently, materialize
from caretier.vocabulary import RISK_CLASSES

CLASS_INDEXES = range(len(RISK_CLASSES))

MAX_ROWS_PER_TASK = 100_000
SPLIT_CANDIDATES = 256
MAX_TREE_DEPTH = 30

# A forest partitions its rows across this many tasks, then scales out by fitting subforests.
TASKS_PER_SUBFOREST = 4
# MLlib adds the partition index to the seed, so nearby seeds would repeat the same random draws.
SUBFOREST_SEED_STEP = 1_000_003

# PCA projection is quadratic in the feature count; above this it costs more than the passes saved.
MAX_PCA_INPUTS = 500
# Drop a principal component if its variance is below this fraction of the L2 penalty. The same
# fraction then bounds the standard deviation of its possible contribution to the log-odds.
MIN_VARIANCE_RATIO = 1e-6


def _validate_depth(depth: int) -> None:
    if not 1 <= depth <= MAX_TREE_DEPTH:
        raise ValueError(
            f"max_depth must be from 1 to {MAX_TREE_DEPTH}, which is MLlib's limit"
        )


@dataclass(frozen=True)
class Examples:
    """Prepared training data (``label`` and ``vector`` columns) and its row count per class."""

    rows: DataFrame
    class_sizes: list[int]

    @classmethod
    def of(
        cls, encoded_df: DataFrame, task_cost: int, max_tasks: float = math.inf
    ) -> "Examples":
        """Repartition, sort and materialize encoded rows for training.

        Training makes hundreds of passes. With a per-task startup and merge overhead equal to
        ``task_cost`` rows, a pass is fastest with ``sqrt(row_count / task_cost)`` partitions.
        ``max_tasks`` is exceeded only when needed to respect ``MAX_ROWS_PER_TASK``.

        Row order depends only on ``person_id``, so seeded sampling is deterministic across
        clusters and when a task is retried after executor loss.
        """
        counts_by_label = dict(encoded_df.groupBy("label_index").count().collect())
        class_sizes = [counts_by_label.get(index, 0) for index in CLASS_INDEXES]
        if not any(class_sizes):
            raise ValueError("there are no train rows to fit a model on")
        target_partitions = min(math.sqrt(sum(class_sizes) / task_cost), max_tasks)
        num_partitions = math.ceil(
            max(target_partitions, sum(class_sizes) / MAX_ROWS_PER_TASK)
        )
        # Label metadata gives every model three outputs, even if the train split lacks a class.
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(RISK_CLASSES)}}
        prepared_df = (
            encoded_df.repartition(num_partitions, "person_id")
            .sortWithinPartitions("person_id")
            .select(
                F.col("label_index")
                .cast("double")
                .alias("label", metadata=label_metadata),
                array_to_vector("features").alias("vector"),
            )
        )
        return cls(materialize(prepared_df), class_sizes)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.rows.first().vector)


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for model families. Fitting produces one or more MLlib submodels (parts)."""

    kind: ClassVar[str]
    part_type: ClassVar[type[Model]]
    task_cost: ClassVar[int] = 4_000
    most_tasks: ClassVar[float] = math.inf

    seed: int = 42

    @abstractmethod
    def fit(self, examples: Examples) -> list[Model]:
        """Fit and return the MLlib submodels."""

    def combine(self, output_cols: Sequence[str]) -> list[str]:
        """Build SQL for each class probability from the submodels' probability columns."""
        (column,) = output_cols
        return [f"{column}[{index}]" for index in CLASS_INDEXES]

    def describe(self) -> dict[str, Any]:
        """Serialize the model family and hyperparameters for ``learner_from_description``."""
        return {"model": self.kind, "hyperparameters": asdict(self)}


def _fit_in_pca_basis(estimator: LogisticRegression, examples: Examples) -> Model:
    """Fit on PCA-decorrelated features and map the model back to the original feature space.

    Rotation preserves both the loss and the L2 penalty, so the optimum is unchanged. Components
    with near-zero variance are dropped because MLlib's scaling would amplify their rounding errors.
    """
    pca = PCA(k=examples.width, inputCol="vector", outputCol="rotated")
    selector = VarianceThresholdSelector(
        featuresCol="rotated",
        outputCol="varying",
        varianceThreshold=MIN_VARIANCE_RATIO * estimator.getRegParam(),
    )
    projection = Pipeline(stages=[pca, selector]).fit(examples.rows)
    pca_model, selector_model = projection.stages
    if not selector_model.selectedFeatures:
        return estimator.fit(examples.rows)
    model = estimator.fit(
        projection.transform(examples.rows), {estimator.featuresCol: "varying"}
    )
    weights = (
        model.coefficientMatrix.toArray()
        @ pca_model.pc.toArray()[:, selector_model.selectedFeatures].T
    )
    coefficients = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    # MLlib only creates models by fitting. Equal bounds fix the solution without any iterations.
    bound_params = {
        estimator.lowerBoundsOnCoefficients: coefficients,
        estimator.upperBoundsOnCoefficients: coefficients,
        estimator.lowerBoundsOnIntercepts: model.interceptVector,
        estimator.upperBoundsOnIntercepts: model.interceptVector,
    }
    return estimator.fit(examples.rows, bound_params)


@dataclass(frozen=True)
class Logistic(Learner):
    """Multinomial logistic regression on unscaled features.

    Minimizes the summed log loss plus the L2 penalty ``sum(weights ** 2) / (2 * inverse_penalty)``.

    Count features are correlated and each one-hot group sums to 1, so some directions are
    constrained mostly by the penalty and a direct fit can take hundreds of passes. Datasets that
    need more than one task are therefore fitted in the PCA basis, which takes a few dozen.
    """

    kind = "logistic"
    part_type = LogisticRegressionModel

    inverse_penalty: float = 1.0
    max_iterations: int = 5000
    tolerance: float = 1e-9

    def fit(self, examples: Examples) -> list[Model]:
        estimator = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            # MLlib regularizes the mean loss, so divide the strength by the row count.
            regParam=1 / (self.inverse_penalty * examples.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        is_single_class = max(examples.class_sizes) == examples.size
        if (
            is_single_class
            or examples.size <= self.task_cost
            or examples.width > MAX_PCA_INPUTS
        ):
            return [estimator.fit(examples.rows)]
        return [_fit_in_pca_basis(estimator, examples)]


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest with balanced class weights.

    MLlib limits tree depth to 30, so there is no option for unlimited depth.

    Each task builds and shuffles a histogram for every node, however few of the node's rows it
    holds. A large forest is therefore split into subforests that are fitted concurrently, each
    on all rows in a few tasks, with a subset of the trees and its own seed.
    """

    kind = "forest"
    part_type = RandomForestClassificationModel
    task_cost = 250
    most_tasks = TASKS_PER_SUBFOREST

    trees: int = 300
    max_depth: int = 6
    min_leaf_rows: int = 5

    def __post_init__(self) -> None:
        _validate_depth(self.max_depth)

    def fit(self, examples: Examples) -> list[Model]:
        class_size = F.get(F.lit(examples.class_sizes), F.col("label").cast("int"))
        class_weight = examples.size / len(RISK_CLASSES) / class_size
        weighted_df = examples.rows.withColumn("weight", class_weight)
        target_tasks = math.sqrt(examples.size / self.task_cost)
        tree_counts = self._grove_sizes(
            min(math.ceil(target_tasks / self.most_tasks), self.trees)
        )

        def fit_subforest(index: int) -> Model:
            estimator = RandomForestClassifier(
                featuresCol="vector",
                weightCol="weight",
                numTrees=tree_counts[index],
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                featureSubsetStrategy="sqrt",
                maxBins=SPLIT_CANDIDATES,
                # Cache node IDs to avoid sending all trees to every task on each pass.
                cacheNodeIds=True,
                seed=self.seed + index * SUBFOREST_SEED_STEP,
            )
            return estimator.fit(weighted_df)

        return map_concurrently(
            weighted_df.sparkSession, fit_subforest, range(len(tree_counts))
        )

    def combine(self, output_cols: Sequence[str]) -> list[str]:
        if len(output_cols) == 1:
            return super().combine(output_cols)
        subforests = list(zip(self._grove_sizes(len(output_cols)), output_cols))
        weighted_sums = (
            " + ".join(
                f"{num_trees} * {column}[{index}]" for num_trees, column in subforests
            )
            for index in CLASS_INDEXES
        )
        return [f"({total}) / {self.trees}" for total in weighted_sums]

    def _grove_sizes(self, num_subforests: int) -> list[int]:
        return [
            len(range(index, self.trees, num_subforests))
            for index in range(num_subforests)
        ]


@dataclass(frozen=True)
class Boosted(Learner):
    """Gradient-boosted trees on log loss, with one tree per class and boosting round.

    MLlib's GBTClassifier is binary only, so three one-vs-rest models are fitted concurrently,
    one per tier, and their probabilities are normalized to sum to 1.
    """

    kind = "boosted"
    part_type = GBTClassificationModel
    task_cost = 25_000

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    min_leaf_rows: int = 5
    row_sampling: float = 0.8
    column_sampling: float = 0.8

    def __post_init__(self) -> None:
        _validate_depth(self.max_depth)

    def fit(self, examples: Examples) -> list[Model]:
        def fit_one_vs_rest(class_index: int) -> Model:
            estimator = GBTClassifier(
                featuresCol="vector",
                labelCol="in_class",
                maxIter=self.rounds,
                stepSize=self.learning_rate,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                subsamplingRate=self.row_sampling,
                featureSubsetStrategy=str(float(self.column_sampling)),
                maxBins=SPLIT_CANDIDATES,
                seed=self.seed,
            )
            df = examples.rows.selectExpr(
                "vector", f"double(label = {class_index}) AS in_class"
            )
            return estimator.fit(df)

        return map_concurrently(
            examples.rows.sparkSession, fit_one_vs_rest, CLASS_INDEXES
        )

    def combine(self, output_cols: Sequence[str]) -> list[str]:
        total = " + ".join(f"{column}[1]" for column in output_cols)
        return [f"{column}[1] / ({total})" for column in output_cols]


LEARNERS = {
    learner_cls.kind: learner_cls for learner_cls in (Logistic, Forest, Boosted)
}

CHAMPION = Boosted(learning_rate=0.05)

SWEEP = {
    "logistic-c1": Logistic(),
    "forest-d16-l5": Forest(max_depth=16),
    "boosted-e01-d6-w5": Boosted(),
    "boosted-e005-d6-w5": CHAMPION,
    "boosted-e01-d8-w1": Boosted(max_depth=8, min_leaf_rows=1),
}


def learner_from_description(description: Mapping[str, Any]) -> Learner:
    """Reconstruct a learner from the output of ``Learner.describe``."""
    return LEARNERS[description["model"]](**description["hyperparameters"])

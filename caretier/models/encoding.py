"""Feature encoding: converts training rows to the numeric vectors used by all models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretier.functions.sql import array_sql, quoted
from caretier.functions.tiers import tier_index
from caretier.operators.frames import filter_splits
from caretier.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from caretier.sources import files

MAX_LEVELS_SETTING = "spark.caretier.maxLevels"
DEFAULT_MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Encoding:
    """Encodes rows as unscaled numeric features followed by one-hot categorical features."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, max_levels: int | None = None) -> "Encoding":
        """Collect the distinct category levels in ``df``, sorted by code point.

        Raises:
            ValueError: If there are more than ``max_levels`` levels, which usually means a column
                holds IDs or free text by mistake. Levels are never dropped. The limit defaults to
                the session's ``spark.caretier.maxLevels`` (10,000 if unset), so one setting
                applies to every job.
        """
        if max_levels is None:
            conf = df.sparkSession.conf
            max_levels = int(conf.get(MAX_LEVELS_SETTING, str(DEFAULT_MAX_LEVELS)))
        levels_df = (
            df.unpivot([], list(CATEGORICAL_INPUTS), "input", "level")
            .dropna()
            .distinct()
        )
        level_rows = levels_df.take(max_levels + 1)
        if len(level_rows) > max_levels:
            raise ValueError(
                f"more than {max_levels} category levels; see {MAX_LEVELS_SETTING}"
            )
        return cls(
            {
                name: sorted(level for column, level in level_rows if column == name)
                for name in CATEGORICAL_INPUTS
            }
        )

    @classmethod
    def fit_on_train(cls, df: DataFrame) -> "Encoding":
        """Fit on the train split only, to avoid data leakage from the other splits."""
        return cls.fit(filter_splits(df, "train"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load a saved encoding."""
        return cls(files.read_json_file(spark, path)["levels"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels and the ordered feature names as JSON."""
        content = {"feature_names": self.feature_names, "levels": self.levels}
        files.write_document(spark, path, content)

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order; one-hot features are named ``<column>_<level>``."""
        return [
            *NUMERIC_INPUTS,
            *(f"{column}_{level}" for column, level in self._marks()),
        ]

    def vector(self) -> Column:
        """Build the feature vector as an array of doubles. Unseen levels encode as all zeros."""
        one_hot = (f"{column} <=> {quoted(level)}" for column, level in self._marks())
        return F.expr(
            array_sql(f"double({expr})" for expr in (*NUMERIC_INPUTS, *one_hot))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode training rows as ``person_id``, ``split``, ``label_index`` and ``features``."""
        label = tier_index("risk_class").alias("label_index")
        return df.select("person_id", "split", label, self.vector().alias("features"))

    def _marks(self) -> list[tuple[str, str]]:
        return [
            (name, level) for name in CATEGORICAL_INPUTS for level in self.levels[name]
        ]

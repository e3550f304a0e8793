"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier uses a text's words and the probabilities predicted by earlier classifiers; see Read
et al., "Classifier Chains for Multi-label Classification" (2011). Training uses out-of-fold
probabilities to avoid leakage, so they are no more accurate than they will be at inference time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import (
    to_list_array,
    to_numpy_columns,
    lookup_sorted,
    lengths_to_offsets,
    parent_row_indices,
    hash64,
)
from caretier.llm.common.frames import (
    select_document_texts,
    checkpoint_and_clean_shuffles,
)
from caretier.llm.common.tasks import make_text_udf
from caretier.llm.common.words import WordIndex
from caretier.operators.frames import union_by_name
from caretier.runtime import map_concurrently, materialize

# Word prefixes of these byte lengths are also features, to match inflected and compound forms.
STEM_BYTES = (4, 5, 6, 7, 8)

_EXAMPLES_PER_TASK = 5_000
_FEATURE_FILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ChainClassifier:
    """A linear classifier with a weight for each text feature and each earlier category's score."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a chain, which uses at most ``max_examples`` labeled documents.

    Each classifier selects the features most positively associated with its label, with a
    chi-square of at least ``min_chi_square``. It minimizes the summed log loss plus an L2 term,
    ``penalty`` times half the squared weights. Examples are weighted by the inverse square root of
    their class frequency, which helps rare categories without causing too many false positives.
    """

    max_examples: int = 10_000
    folds: int = 3
    features_per_category: int = 500
    min_chi_square: float = 20.0
    penalty: float = 1.0
    iterations: int = 50
    seed: int = 0


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and stem, ignoring case and non-alphanumerics."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = WordIndex(
        normalized,
        lambda byte: (byte >= 0x80) | (byte - 0x61 < 26) | (byte - 0x30 < 10),
    )
    hashes = np.column_stack(
        [words.hashes(), *(hash64(words.stems(n)) for n in STEM_BYTES)]
    )
    is_present = words.lengths[:, None] >= (1, *STEM_BYTES)
    return parent_row_indices(words.counts).repeat(is_present.sum(axis=1)), hashes[
        is_present
    ].view(np.int64)


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> list[ChainClassifier]:
    """Fit one classifier for each 0/1 column of ``labels``, in the order of ``categories``.

    The training sample is the labeled documents with the lowest id hashes. A null label excludes a
    document from that category only, and conflicting labels resolve to 1. A category with a single
    class always predicts that class, and one with no examples predicts 0.
    """
    spark = docs.sparkSession
    steps = range(len(categories))
    folds = range(settings.folds)
    examples = _sample_examples(docs, labels, categories, settings)
    count_exprs = [
        F.count_if((F.col("fold") == fold) & (F.col("labels")[step] == label))
        for step in steps
        for fold in folds
        for label in (0, 1)
    ]
    label_totals = examples.agg(F.array(*count_exprs)).first()[0]
    feature_counts = examples.withColumn("feature", F.explode("features")).groupBy(
        "feature"
    )
    feature_counts = feature_counts.agg(
        F.array(*count_exprs).alias("tallies"), F.count("*").alias("examples")
    )
    feature_counts = checkpoint_and_clean_shuffles(
        feature_counts.filter(F.col("examples") > 1)
    )

    def select_features(step: int, held_out: int | None) -> list[int]:
        count_offsets = [
            2 * (step * len(folds) + fold) for fold in folds if fold != held_out
        ]
        return _select_chi_square_features(
            feature_counts, label_totals, count_offsets, settings
        )

    # No classifier consumes the last category's scores, so it needs no out-of-fold models.
    model_keys = [(step, None) for step in steps] + list(product(steps[:-1], folds))
    selected_features = dict(
        zip(
            model_keys,
            map_concurrently(spark, lambda key: select_features(*key), model_keys),
        )
    )
    used_features = F.lit(
        np.unique(np.array(sum(selected_features.values(), [0]), np.int64))
    )
    filtered_features = F.array_intersect("features", used_features).cast(
        "array<string>"
    )
    examples = examples.withColumn("features", filtered_features)
    num_partitions = math.ceil(settings.max_examples / _EXAMPLES_PER_TASK)

    chain = []
    for step, category in enumerate(categories):
        examples = materialize(examples.repartition(num_partitions))
        fit = partial(
            _fit_classifier, examples, category, step, selected_features, settings
        )
        (classifier, _), *fold_results = map_concurrently(
            spark, fit, [f for s, f in model_keys if s == step]
        )
        chain.append(classifier)
        if fold_results:
            examples = union_by_name(predictions for _, predictions in fold_results)
    return chain


def score_toxicity(
    docs: DataFrame, chain: Sequence[ChainClassifier], threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and, for each category, ``<category>_score`` and a ``<category>`` flag.

    The flag is true when the score is at least ``threshold``. The full text is used, and each
    distinct word counts once regardless of text length. Null and empty texts are scored as having
    no words. All rows are scored, including duplicates and null ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_chain = spark.sparkContext.broadcast(list(chain))
    score_udf = make_text_udf(
        spark,
        lambda texts: _predict_probabilities(broadcast_chain.value, texts),
        "array<double>",
    )
    scored = docs.select("doc_id", score_udf(_to_valid_utf8("text")).alias("scores"))
    columns = []
    for step, classifier in enumerate(chain):
        probability = F.col("scores")[step]
        flag = probability >= threshold
        columns += [
            probability.alias(f"{classifier.category}_score"),
            flag.alias(classifier.category),
        ]
    return scored.select("doc_id", *columns)


def _to_valid_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample labeled documents and return their ``fold``, ``labels`` and distinct ``features``."""

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        rows, features = extract_word_features(texts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        feature_sets = [
            pc.unique(text_features)
            for text_features in np.split(features, offsets[1:-1])
        ]
        return to_list_array(
            pa.concat_arrays(feature_sets), list(map(len, feature_sets))
        )

    texts = select_document_texts(docs)
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    label_exprs = (
        F.max(F.col(name).cast("boolean")).cast("double") for name in categories
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    doc_labels = doc_labels.agg(F.array(*label_exprs).alias("labels")).filter(
        F.exists("labels", F.isnotnull)
    )
    sample = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_hash)
        .limit(settings.max_examples)
    )
    features_udf = make_text_udf(
        docs.sparkSession, extract_distinct_features, "array<long>"
    )
    examples = texts.join(F.broadcast(sample), "doc_id").distinct()
    fold = F.pmod(F.xxhash64(sample_hash), F.lit(settings.folds)).alias("fold")
    return checkpoint_and_clean_shuffles(
        examples.select(
            fold, "labels", features_udf(_to_valid_utf8("text")).alias("features")
        )
    )


def _select_chi_square_features(
    feature_counts: DataFrame,
    label_totals: list[int],
    count_offsets: list[int],
    settings: ChainSettings,
) -> list[int]:
    """Select the top features for label 1 by chi-square, using the counts at ``count_offsets``."""
    n_negative, n_positive = (
        sum(label_totals[offset + label] for offset in count_offsets)
        for label in (0, 1)
    )
    negative_freq, positive_freq = (
        sum(F.col("tallies")[offset + label].cast("double") for offset in count_offsets)
        for label in (0, 1)
    )
    association = positive_freq * n_negative - negative_freq * n_positive
    doc_freq = negative_freq + positive_freq
    marginal_product = (
        doc_freq * (n_negative + n_positive - doc_freq) * n_negative * n_positive
    )
    chi_square = F.try_divide(
        association * association * (n_negative + n_positive), marginal_product
    )
    top_features = feature_counts.filter(
        (association > 0) & (chi_square >= settings.min_chi_square)
    )
    top_features = top_features.orderBy(chi_square.desc(), "feature").limit(
        settings.features_per_category
    )
    return sorted(row.feature for row in top_features.select("feature").collect())


def _fit_classifier(
    examples: DataFrame,
    category: str,
    step: int,
    chosen: dict[tuple, list[int]],
    settings: ChainSettings,
    held_out: int | None,
) -> tuple[ChainClassifier, DataFrame]:
    """Fit a classifier excluding the ``held_out`` fold and return it with that fold's scored rows."""
    features = chosen[step, held_out]
    earlier_score_cols = [f"score_{earlier_step}" for earlier_step in range(step)]
    label = F.col("labels")[step]
    is_held_out = F.col("fold").eqNullSafe(F.lit(held_out))
    is_training = ~is_held_out & label.isNotNull()
    train_size, positive_rate = (
        examples.filter(is_training).agg(F.count("*"), F.avg(label)).first()
    )
    if positive_rate in (None, 0, 1):
        classifier = ChainClassifier(
            category,
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(step),
            40 if positive_rate else -40,
        )
        return classifier, examples.filter(is_held_out).withColumn(
            f"score_{step}", F.lit(positive_rate or 0.0)
        )

    # The empty string never occurs as a feature; it only keeps the vocabulary non-empty.
    vocabulary = ["", *map(str, features)]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "features", "words")
    assembler = VectorAssembler(
        inputCols=["words", *earlier_score_cols], outputCol="inputs"
    )
    inputs = assembler.transform(vectorizer.transform(examples))
    class_weight = F.pow(
        2 * F.when(label == 1, positive_rate).otherwise(1 - positive_rate), -0.5
    )
    model = LogisticRegression(
        featuresCol="inputs",
        weightCol="emphasis",
        regParam=settings.penalty / train_size,
        standardization=False,
        maxIter=settings.iterations,
    ).fit(
        inputs.filter(is_training).withColumns(
            {"label": label, "emphasis": class_weight}
        )
    )
    weights, earlier_weights = np.split(
        model.coefficients.toArray()[1:], [len(features)]
    )
    classifier = ChainClassifier(
        category,
        np.array(features, np.int64),
        weights,
        earlier_weights,
        model.intercept,
    )
    score = vector_to_array("probability")[1].alias(f"score_{step}")
    return classifier, model.transform(inputs.filter(is_held_out)).select(
        *examples.columns, score
    )


def _predict_probabilities(chain: list[ChainClassifier], texts: pa.Array) -> pa.Array:
    model_features = np.concatenate([classifier.features for classifier in chain])
    feature_filter = np.zeros(_FEATURE_FILTER_SIZE, bool)
    feature_filter[model_features & (_FEATURE_FILTER_SIZE - 1)] = True
    rows, features = extract_word_features(texts)
    candidates = pa.table({"row": rows, "feature": features}).filter(
        feature_filter[features & (_FEATURE_FILTER_SIZE - 1)]
    )
    candidates = candidates.group_by(
        candidates.column_names, use_threads=False
    ).aggregate([])
    rows, features = to_numpy_columns(candidates, "row", "feature")
    scores = np.zeros((len(texts), len(chain)))
    for step, classifier in enumerate(chain):
        weights = np.append(classifier.weights, 0)[
            lookup_sorted(classifier.features, features)
        ]
        margin = (
            np.bincount(rows, weights, len(texts))
            + scores[:, :step] @ classifier.earlier_weights
        )
        scores[:, step] = (1 + np.tanh((margin + classifier.intercept) / 2)) / 2
    return to_list_array(scores.ravel(), np.full(len(texts), len(chain)))

"""Document toxicity scoring using ordinal regression on hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column
from tradeloom.llm.batches import to_list_array, map_slices
from tradeloom.llm.documents import text_or_empty
from tradeloom.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from tradeloom.llm.word_features import FEATURE_BITS, extract_word_features
from tradeloom.plans.workspace import scratch_tables

# Pseudo-count of average examples used to shrink each feature's mean grade towards the global mean.
TARGET_MEAN_SMOOTHING = 5

_SPARSE_FEATURES_SCHEMA = "cells array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularisation settings for training.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Features whose mean grade is at
    least ``min_z`` standard errors from the global mean are ranked by z-score, and the top ``max_features`` are kept.
    ``top_grade_steps`` is for labels coarser than the target scale, such as binary labels: it splits the highest
    grade into that many quantile bins, using the scores from an initial fit.
    """

    max_examples: int = 20_000
    max_features: int = 8192
    min_z: float = 4.0
    ridge: float = 1e-4
    top_grade_steps: int = 1


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per hashed feature, shared across all grade thresholds. Grade 0 means clean."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        feature_mask = np.zeros(1 << FEATURE_BITS, bool)
        feature_mask[self.features] = True
        matrix = extract_word_features(texts, feature_mask)
        scores = matrix._replace(
            columns=np.searchsorted(self.features, matrix.columns)
        ).times(self.weights)
        return -np.diff(
            exceedance_probabilities(scores, self.thresholds),
            axis=1,
            prepend=1,
            append=0,
        )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``expected_severity``, the most likely ``grade``, ``toxic_probability`` and a ``toxic`` flag.

    A text is toxic if the probability of a grade above 0 is at least ``threshold``. Ties resolve to the lower grade.
    Null and empty texts score the same as texts with no selected features. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        probs = model.grade_probabilities(texts)
        toxic_prob = probs[:, model.grades > 0].sum(axis=1)
        return [
            probs @ model.grades,
            model.grades[probs.argmax(axis=1)],
            toxic_prob,
            toxic_prob >= threshold,
        ]

    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return map_slices(docs, "text", score_batch, schema, keep)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, preserving the input schema."""
    names = [
        "text" if name.lower() == "text" else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        score_toxicity(docs.toDF(*names), model, threshold)
        .filter(~F.col("toxic"))
        .select(names)
        .toDF(*docs.columns)
    )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Train a model on documents joined on ``doc_id`` to the non-negative integer grades in ``labels``.

    Null labels are ignored. Examples are deduplicated by id and by text, keeping the highest grade on conflict.
    With fewer than two distinct grades, the model always predicts the only grade, or 0 if there are no examples.
    """
    with scratch_tables(docs.sparkSession) as store:
        examples = store(
            _build_training_examples(docs, labels, grade_col, training.max_examples)
        )
        features, scales = _select_features(
            examples.select("grade", F.inline("cells")), training
        )
        filtered = map_slices(
            examples,
            "cells",
            partial(_filter_sparse_features, features),
            _SPARSE_FEATURES_SCHEMA,
            ["example", "grade"],
        )
        train_table = filtered.toArrow().sort_by("example")

    # Scale each feature by its effect size so that informative features are penalised less.
    feature_lists = train_table["cells"].combine_chunks()
    entries = feature_lists.flatten()
    rows = feature_lists.value_parent_indices().to_numpy()
    columns = np.searchsorted(features, entries.field("feature").to_numpy())
    matrix = SparseRows(
        len(train_table),
        rows,
        columns,
        entries.field("value").to_numpy() * scales[columns],
    )
    grades, thresholds, weights = _fit(
        matrix, len(features), train_table["grade"].to_numpy(), training
    )
    return SeverityModel(grades, thresholds, features, weights * scales)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, limit: int
) -> DataFrame:
    """Return the hash (``example``), ``grade`` and sparse features (``cells``) of up to ``limit`` distinct texts."""
    valid = (
        labels.select("doc_id", as_column(grade_col).cast("int").alias("grade"))
        .dropna()
        .filter(F.col("grade") >= 0)
    )
    sample = (
        valid.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.withColumn("example", F.xxhash64(text_or_empty()))
    deduplicated = _first_row_per_key(
        _first_row_per_key(texts, "doc_id", F.asc("example")),
        "example",
        F.desc("grade"),
    )
    return map_slices(
        deduplicated,
        "text",
        _extract_sparse_features,
        _SPARSE_FEATURES_SCHEMA,
        ["example", "grade"],
    )


def _first_row_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Return the first row per key. Spark also applies the limit before the shuffle, so hot keys do not cause skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def _extract_sparse_features(texts: pa.Array) -> list[pa.Array]:
    matrix = extract_word_features(texts)
    fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
    return [to_list_array(entries, np.bincount(matrix.rows, minlength=len(texts)))]


def _filter_sparse_features(features: np.ndarray, lists: pa.Array) -> list[pa.Array]:
    """Filter each example's sparse entries to the selected ``features``."""
    entries = lists.flatten()
    row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    is_selected = np.isin(entries.field("feature").to_numpy(), features)
    return [
        to_list_array(
            entries.filter(is_selected),
            np.bincount(row_ids[is_selected], minlength=len(lists)),
        )
    ]


def _select_features(
    entries: DataFrame, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features in ascending order, and their smoothed absolute deviations from the mean grade."""
    mean, stddev = entries.agg(F.avg("grade"), F.stddev_pop("grade")).first()
    if not stddev:
        return np.empty(0, int), np.empty(0)
    deviation = F.abs(F.sum("grade") - mean * F.count("*"))
    count = F.count("*")
    scored = entries.groupBy("feature").agg(
        (deviation / (count + TARGET_MEAN_SMOOTHING)).alias("lean"),
        (deviation / F.sqrt(count) / stddev).alias("z"),
    )
    selected = (
        scored.filter(F.col("z") >= training.min_z)
        .orderBy(F.desc("z"), "feature")
        .limit(training.max_features)
    )
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["lean"].to_numpy()


def _fit(
    matrix: SparseRows, n_features: int, labels: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, ...]:
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return np.array([labels.max(initial=0)]), np.empty(0), np.zeros(n_features)
    weights, thresholds = fit_ordinal(matrix, n_features, levels, training.ridge)
    if training.top_grade_steps > 1:
        scores = matrix.times(weights)
        is_top_grade = labels == grades[-1]
        bin_edges = np.quantile(
            scores[is_top_grade],
            np.arange(1, training.top_grade_steps) / training.top_grade_steps,
        )
        grades, levels = np.unique(
            labels + is_top_grade * np.searchsorted(bin_edges, scores),
            return_inverse=True,
        )
        weights, thresholds = fit_ordinal(matrix, n_features, levels, training.ridge)
    return grades, thresholds, weights

"""A document quality classifier trained on graded ratings, using ordinal regression on hashed text features.

The model is fitted on a bounded sample of the rated documents. Scoring covers the full text of every row; it
broadcasts 4 MB of weights and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    size,
    when,
    xxhash64,
)

from route_adherence.llm.batches import (
    limit_batch_size,
    from_lists,
    parent_indices,
    to_lists,
)
from route_adherence.llm.frames import select_texts
from route_adherence.llm.ordinal import fit_cumulative_link
from route_adherence.llm.text_features import BUCKETS, SparseFeatures, featurize
from route_adherence.operators.ordering import first_per_group
from route_adherence.sources.scratch import materialize

MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_ENTRIES = 4_000_000


@dataclass(frozen=True)
class QualityModel:
    """Shared weights, the ascending ``grades`` seen in training, and a threshold for each grade but the lowest."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def rate(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Predict the text quality of every row, including duplicates and rows with null ids.

        A text that is null or has no words scores 0 and is never kept. A model fitted without any ratings
        returns null grades and probabilities, and keeps all texts that contain words.

        Returns:
            ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and
            ``kept`` (whether that probability is at least ``min_probability``).
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_size(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "raw": _score_texts(batch["text"], weights.value),
                    }
                )

        scored_df = select_texts(docs).mapInArrow(
            score_batches, "doc_id long, raw double"
        )
        score = coalesce("raw", lit(0.0))
        expected_grade = lit(self.grades[0] if self.grades else None).cast("double")
        for prev_grade, grade in zip(self.grades, self.grades[1:]):
            expected_grade += (grade - prev_grade) * self._tail(score, grade)
        return scored_df.select(
            "doc_id",
            score.alias("score"),
            expected_grade.alias("expected_grade"),
            self._tail(score, min_grade).alias("tail_probability"),
            coalesce(
                col("raw") >= self._least_score(min_grade, min_probability), lit(False)
            ).alias("kept"),
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``rate`` marks as ``kept``, preserving all columns."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        min_score = self._least_score(min_grade, min_probability)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in limit_batch_size(batches):
                yield batch.filter(
                    pc.greater_equal(
                        _score_texts(batch["text"], weights.value), min_score
                    )
                )

        typed_df = docs.withColumn("text", col("text").cast("string"))
        return typed_df.mapInArrow(filter_batches, typed_df.schema)

    def _threshold(self, min_grade: int) -> float:
        """Return the score at which the probability of ``min_grade`` or better is 0.5."""
        return (-math.inf, *self.thresholds, math.inf)[
            sum(grade < min_grade for grade in self.grades)
        ]

    def _least_score(self, min_grade: int, min_probability: float) -> float:
        if not 0 < min_probability < 1:
            raise ValueError("min_probability must lie between 0 and 1")
        return self._threshold(min_grade) + math.log(
            min_probability / (1 - min_probability)
        )

    def _tail(self, score: Column, min_grade: int) -> Column:
        return when(
            lit(bool(self.grades)), 1 / (1 + exp(self._threshold(min_grade) - score))
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_docs: int = MAX_TRAINING_DOCS,
    max_entries: int = MAX_TRAINING_ENTRIES,
    penalty: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to a seeded sample of the rated documents. The sample does not depend on partitioning.

    Args:
        docs: ``doc_id`` and ``text``. Rows are deduplicated by ``doc_id``.
        ratings: ``doc_id`` and an integer ``grade``, where higher is better. Ratings with nulls or no matching
            document are ignored. If a document has several ratings, the lowest is used.
        max_docs: Maximum number of documents in the sample.
        max_entries: Sampling also stops once this many non-zero features are reached. Together with ``max_docs``,
            this bounds training memory, at about 50 bytes per entry.
        penalty: Strength of the ridge penalty.
        seed: Random seed for sampling.
    """
    texts = select_texts(docs)
    valid_ratings = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("long")
    ).dropna()
    doc_grades = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sort_cols = ["draw", "doc_id"]
    sampled_grades = materialize(
        doc_grades.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy(*sort_cols)
        .limit(max_docs)
    )
    examples = first_per_group(
        texts.join(broadcast(sampled_grades), "doc_id"), ["doc_id"], [xxhash64("text")]
    )
    schema = (
        "doc_id long, grade long, draw long, buckets array<int>, values array<float>"
    )
    examples = materialize(examples.mapInArrow(_with_features, schema))

    sizes = (
        examples.select(*sort_cols, size("buckets").alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    if not len(sizes):
        return QualityModel(np.zeros(BUCKETS, np.float32), (), ())
    cutoff_index = min(
        np.searchsorted(np.cumsum(sizes["entries"].to_numpy()), max_entries),
        len(sizes) - 1,
    )
    sample = (
        examples.filter(col("draw") <= sizes["draw"][cutoff_index].as_py())
        .toArrow()
        .sort_by("doc_id")
    )
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) == 1:
        return QualityModel(np.zeros(BUCKETS, np.float32), (int(grades[0]),), ())
    (buckets, splits), (values, _) = from_lists(sample["buckets"]), from_lists(
        sample["values"]
    )
    weights, thresholds = fit_cumulative_link(
        SparseFeatures(buckets, values, splits), labels, penalty
    )
    return QualityModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the score of each text, or null if it has no words."""
    buckets, values, splits = featurize(texts)
    scores = np.bincount(parent_indices(splits), values * weights[buckets], len(texts))
    return pa.array(scores, pa.float64(), mask=np.diff(splits) == 0)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        buckets, values, splits = featurize(batch["text"])
        keys = batch.select(["doc_id", "grade", "draw"])
        yield keys.append_column("buckets", to_lists(buckets, splits)).append_column(
            "values", to_lists(values, splits)
        )

"""Predict the probability that a planned visit will be missed.

Each factor is target-encoded with its historical miss rate, smoothed towards the overall rate, and
fed to a logistic regression. Only information available before the visit is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    hour,
    lit,
    ln,
    weekday,
    xxhash64,
)

from route_adherence.functions.text import fast_strip
from route_adherence.operators.areas import sum_by_area
from route_adherence.operators.joins import hot_keys_among, lazy_hot_keys, lookup
from route_adherence.sources import files
from route_adherence.sources.readers import create_local_df
from route_adherence.sources.schemas import LONG, TEXT, schema
from route_adherence.sources.scratch import materialize
from route_adherence.sources.writers import write_table

FACTORS = ("time_of_week", "team", "person", "store")

# Each rate is smoothed with a prior of this many visits at the overall rate.
PRIOR_VISITS = 10

# Features are rounded to multiples of this value for training.
FEATURE_STEP = 0.1

_LEVEL_STATS_FIELDS = {"level": LONG, "visits": LONG, "misses": LONG}


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression and its per-factor tables of historical ``visits`` and ``misses`` by hashed ``level``."""

    records: Mapping[str, DataFrame]
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, history: DataFrame, path: str) -> RiskModel:
        """Train on eligible visits with known outcomes and save the model to ``path``."""
        visits = history.select("missed", *_hash_factor_levels())
        write_table(
            _count_levels(visits),
            files.join_path(path, "records"),
            partition_by="factor",
        )
        level_stats = _read_level_stats(history.sparkSession, path)
        # Without this bound, leave-one-out encoding of a single-level factor would leak the label.
        lower_bounds = Matrices.dense(1, len(FACTORS), [0.0] * len(FACTORS))
        regression = LogisticRegression(
            weightCol="count",
            regParam=1e-4,
            tol=1e-4,
            lowerBoundsOnCoefficients=lower_bounds,
        ).fit(
            _build_training_set(_with_features(visits, level_stats, leave_own_out=True))
        )
        regression.write().overwrite().save(files.join_path(path, "regression"))
        return cls(level_stats, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model saved by ``train``."""
        return cls(
            _read_level_stats(spark, path),
            LogisticRegressionModel.load(files.join_path(path, "regression")),
        )

    def score(self, visits: DataFrame, *output_cols: Column | str) -> DataFrame:
        """Return ``output_cols`` and ``risk`` for classified visits. Unseen names and stores are treated as average."""
        columns = visits.select(*output_cols).columns
        weights = zip(
            FACTORS, self.regression.coefficients.toArray().tolist(), strict=True
        )
        log_odds = sum(
            (col(factor) * weight for factor, weight in weights),
            lit(self.regression.intercept),
        )
        features = _with_features(
            visits.select(*output_cols, *_hash_factor_levels()), self.records
        )
        return features.select(*columns, (1 / (1 + exp(-log_odds))).alias("risk"))


def forecast_by_area(
    model: RiskModel, upcoming: DataFrame, area_map: DataFrame
) -> DataFrame:
    """Forecast completed visits by summing completion probabilities for each area and day with planned visits."""
    scored = model.score(upcoming, "supervisor", "visit_date", "planned", "done")
    expected = scored.withColumn("forecast_done", 1 - col("risk"))
    return sum_by_area(
        expected, area_map, ["visit_date"], ["planned", "done", "forecast_done"]
    ).filter("planned > 0")


def _hash_factor_levels() -> list[Column]:
    hour_of_week = weekday("visit_date") * 24 + hour("visit_ts")
    values = (hour_of_week, "supervisor", fast_strip("collaborator"), "customer_code")
    return [
        xxhash64(value).alias(factor)
        for factor, value in zip(FACTORS, values, strict=True)
    ]


def _count_levels(visits: DataFrame) -> DataFrame:
    levels = visits.unpivot("missed", list(FACTORS), "factor", "level")
    counts = levels.groupBy("factor", "level").agg(
        count("*").alias("visits"), F.sum("missed").alias("misses")
    )
    # Placeholder rows match no visit, but ensure each factor's partition exists even when the history is empty.
    placeholders = [(factor, None, 0, 0) for factor in FACTORS]
    return counts.union(
        create_local_df(
            visits.sparkSession,
            placeholders,
            schema(factor=TEXT, **_LEVEL_STATS_FIELDS),
        )
    )


def _read_level_stats(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each factor's partition separately, so small ones can be broadcast regardless of the others' size."""
    reader = spark.read.schema(schema(**_LEVEL_STATS_FIELDS))
    return {
        factor: reader.parquet(files.join_path(path, "records", f"factor={factor}"))
        for factor in FACTORS
    }


def _with_features(
    visits: DataFrame,
    level_stats: Mapping[str, DataFrame],
    *,
    leave_own_out: bool = False,
) -> DataFrame:
    """Encode each factor level as the log odds ratio of its miss rate to the overall miss rate.

    Training uses leave-one-out encoding; otherwise rare levels would look like perfect predictors.
    """
    (overall_rate,) = (
        level_stats["time_of_week"]
        .selectExpr("(sum(misses) + 1) / (sum(visits) + 2)")
        .first()
    )
    misses = col("misses")
    completed = col("visits") - col("misses")
    if leave_own_out:
        misses = misses - col("missed")
        completed = completed - (1 - col("missed"))
    odds_ratio = (misses / overall_rate + PRIOR_VISITS) / (
        completed / (1 - overall_rate) + PRIOR_VISITS
    )
    feature = coalesce(ln(odds_ratio), lit(0.0))
    levels = visits
    for factor, stats in level_stats.items():
        # In training, the level stats already count these same visits, so reuse them to find hot keys.
        hot_keys = (
            partial(hot_keys_among, stats, "level", "visits")
            if leave_own_out
            else lazy_hot_keys(levels, factor)
        )
        joined = lookup(
            visits,
            stats.withColumnRenamed("level", factor),
            factor,
            "left",
            hot=hot_keys,
        )
        visits = joined.withColumn(factor, feature).drop("visits", "misses")
    return visits


def _build_training_set(features: DataFrame) -> DataFrame:
    """Build the weighted training set. Rounding bounds its distinct rows, keeping iterations cheap at any scale."""
    rounding_exprs = [
        f"bigint(rint({factor} / {FEATURE_STEP}D)) AS {factor}" for factor in FACTORS
    ]
    rounded = features.selectExpr(*rounding_exprs, "missed")
    # Add one neutral example per class, so the fit is defined even if a class is missing from the history.
    neutral = create_local_df(
        features.sparkSession,
        [[0] * len(FACTORS) + [missed] for missed in (0, 1)],
        rounded.schema,
    )
    weighted = materialize(rounded.union(neutral).groupBy(*rounded.columns).count())
    vector = array_to_vector(array(*[col(factor) * FEATURE_STEP for factor in FACTORS]))
    return weighted.select(
        vector.alias("features"), col("missed").alias("label"), "count"
    )

"""Query entry points that run the models on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from route_adherence.dataset import Dataset
from route_adherence.models import effects, rebalancing, risk, segments, stand_ins
from route_adherence.models.risk import RiskModel
from route_adherence.sources.scratch import new_folder


def collaborator_store_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collaborator's visit completion rate, both raw and adjusted for store difficulty."""
    return effects.fit_adjusted_rates(Dataset(spark, data_dir).eligible)


def missed_visit_risk(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 2, 1)
) -> DataFrame:
    """Return the outcome and predicted risk of visits from ``cutoff`` on, using a saved model of earlier visits."""
    history, holdout = _split_at_cutoff(Dataset(spark, data_dir), cutoff)
    path = new_folder(spark, "risk-model")
    RiskModel.train(history, path)
    model = RiskModel.load(spark, path)
    return model.score(
        holdout, "visit_id", "visit_ts", "collaborator", expr("NOT is_done AS missed")
    )


def area_adherence_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 2, 16)
) -> DataFrame:
    """Compare actual and forecast completed visits per area and day from ``cutoff`` on, training on earlier days."""
    dataset = Dataset(spark, data_dir)
    history, holdout = _split_at_cutoff(dataset, cutoff)
    return risk.forecast_by_area(
        RiskModel.train(history, new_folder(spark, "risk-model")),
        holdout,
        dataset.area_map,
    )


def collaborator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster collaborators into four segments by visit behaviour."""
    return segments.cluster_collaborators(Dataset(spark, data_dir).classified)


def stand_in_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three colleagues to cover each collaborator's route."""
    return stand_ins.recommend_stand_ins(Dataset(spark, data_dir).eligible)


def route_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a collaborator for each store to balance workloads within each area."""
    dataset = Dataset(spark, data_dir)
    return rebalancing.rebalance(dataset.eligible, dataset.area_map)


def _split_at_cutoff(dataset: Dataset, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("visit_date") < cutoff
    return dataset.eligible.filter(is_before_cutoff), dataset.eligible.filter(
        ~is_before_cutoff
    )

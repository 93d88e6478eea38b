"""Estimate each collaborator's reliability, controlling for store difficulty.

Visit completion is modelled as mean + collaborator effect + store effect, fitted by least
squares with a ridge penalty. Given the collaborator effects, each store effect has a closed form.
Substituting it leaves one linear equation per collaborator. The system is solved by preconditioned
conjugate gradients, using the Chronopoulos and Gear (1989) variant that needs one pass per iteration.
All vectors stay distributed; only scalars such as dot products are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from route_adherence.functions.measures import sum_columns
from route_adherence.operators.joins import HotKeys, lazy_hot_keys, lookup
from route_adherence.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)
from route_adherence.stores.routes import filter_route_stops

# Absolute tolerance, so that the fit can converge even when a rate is close to zero.
NEGLIGIBLE_ERROR = 1e-7


def fit_adjusted_rates(
    eligible: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.005,
    max_steps: int = 200,
) -> DataFrame:
    """Return each collaborator's visit completion rate, both raw and adjusted to average store difficulty.

    ``penalty`` acts like adding that many average visits to every collaborator and store. The fit
    stops once every rate is guaranteed to be within relative ``tolerance`` of the exact solution.
    """
    pair_counts, overall = materialize_with_metrics(
        filter_route_stops(eligible)
        .groupBy("collaborator", "customer_code")
        .agg(*sum_columns("visit_count", "done")),
        mean=expr("coalesce(sum(done) / sum(visit_count), 0)"),
    )
    rate = col("effect") + overall["mean"]
    state = prev_state = _init_solver_state(pair_counts, overall["mean"], penalty)
    hot_keys = {
        key: lazy_hot_keys(pair_counts, key)
        for key in ("collaborator", "customer_code")
    }
    prev_rho = prev_alpha = None
    for _ in range(max_steps):
        state, metrics = materialize_with_metrics(
            _with_response(state, pair_counts, hot_keys, penalty),
            size=expr("sum(residual * probe)"),
            curvature=expr("sum(response * probe)"),
            # The system is diagonally dominant, so this bounds the error of every effect.
            error=expr("coalesce(max(abs(residual) / dominance), 0)"),
            allowed=greatest(F.min(F.abs(rate)) * tolerance, lit(NEGLIGIBLE_ERROR)),
        )
        drop_materialized(prev_state)
        prev_state = state
        if metrics["error"] <= metrics["allowed"]:
            return state.select(
                "collaborator", "visit_count", "raw_rate", rate.alias("adjusted_rate")
            )
        rho = metrics["size"]
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (
            metrics["curvature"] - (beta * rho / prev_alpha if prev_alpha else 0.0)
        )
        state = _update_solver_state(state, alpha, beta)
        prev_rho = rho
        prev_alpha = alpha
    raise RuntimeError(f"the effects did not converge in {max_steps} steps")


def _init_solver_state(
    pair_counts: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Build one row per collaborator with a zero effect, the initial residual and the equation's constant terms."""
    centered_done = col("done") - col("visit_count") * mean
    stores = pair_counts.groupBy("customer_code").agg(
        F.sum(centered_done).alias("store_surplus"),
        (F.sum("visit_count") + penalty).alias("store_weight"),
    )
    visit_share = col("visit_count") / col("store_weight")
    return (
        lookup(pair_counts, stores, "customer_code", stored=True)
        .groupBy("collaborator")
        .agg(
            *sum_columns("visit_count"),
            (F.sum("done") / F.sum("visit_count")).alias("raw_rate"),
            F.sum(centered_done - visit_share * col("store_surplus")).alias("residual"),
            (F.sum(col("visit_count") * (1 - visit_share)) + penalty).alias("diagonal"),
            ((F.sum(visit_share) + 1) * penalty).alias("dominance"),
        )
        .selectExpr("*", "0D AS effect", "0D AS direction", "0D AS direction_response")
        .transform(materialize)
    )


def _with_response(
    state: DataFrame,
    pair_counts: DataFrame,
    hot_keys: Mapping[str, Callable[[], HotKeys]],
    penalty: float,
) -> DataFrame:
    """Add ``probe`` (the preconditioned residual) and ``response`` (the system matrix times ``probe``)."""
    state = state.withColumn("probe", col("residual") / col("diagonal"))
    stores = (
        lookup(
            pair_counts,
            state.select("collaborator", "probe"),
            "collaborator",
            hot=hot_keys["collaborator"],
        )
        .groupBy("customer_code")
        .agg(
            (expr("sum(visit_count * probe)") / (F.sum("visit_count") + penalty)).alias(
                "store_probe"
            )
        )
    )
    store_corrections = (
        lookup(
            pair_counts,
            stores,
            "customer_code",
            no_larger_than=pair_counts,
            hot=hot_keys["customer_code"],
        )
        .groupBy("collaborator")
        .agg(expr("sum(visit_count * store_probe) AS absorbed"))
    )
    response = (col("visit_count") + penalty) * col("probe") - col("absorbed")
    return (
        store_corrections.join(state, "collaborator")
        .withColumn("response", response)
        .drop("absorbed")
    )


def _update_solver_state(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    direction = col("probe") + col("direction") * beta
    response = col("response") + col("direction_response") * beta
    return state.withColumns(
        {
            "direction": direction,
            "direction_response": response,
            "effect": col("effect") + direction * alpha,
            "residual": col("residual") - response * alpha,
        }
    )

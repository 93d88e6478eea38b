"""Latency between a visit and its sync to the database, which determines how early the morning run can start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
)

from route_adherence.functions.dates import seconds
from route_adherence.operators.areas import join_areas
from route_adherence.operators.joins import weighted_sums

# A KLL sketch of this size has a rank error below 0.1%. Querying it at this many points
# adds up to 0.2% more.
SKETCH_SIZE = 4000
POINTS = 500


def estimate_delay_quantiles(
    visits: DataFrame, area_map: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return each area's exact count of timestamped visits and approximate delay percentiles ``p<N>`` in seconds.

    Quantile sketches do not support weights, but each duplicate ``area_map`` row counts its visits
    again. The per-supervisor sketches are therefore merged by area and weight, then queried at
    evenly spaced ranks, and the resulting points are weighted.
    """
    delay = seconds(col("synced_ts") - col("visit_ts")).cast("double")
    supervisor_sketches = (
        visits.filter("visit_ts IS NOT NULL AND synced_ts IS NOT NULL")
        .groupBy("supervisor")
        .agg(
            count("*").alias("mass"),
            kll_sketch_agg_double(delay, SKETCH_SIZE).alias("sketch"),
        )
    )
    ranks = ", ".join(f"{point / POINTS}D" for point in range(1, POINTS + 1))
    points = (
        join_areas(supervisor_sketches, area_map)
        .groupBy("area", "weight")
        .agg(
            *weighted_sums("mass"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        .repartition("area")
        .selectExpr(
            "area",
            "mass",
            f"explode(kll_sketch_get_quantile_double(sketch, array({ranks}))) AS delay",
        )
    )
    delay_window = Window.partitionBy("area").orderBy("delay")
    mass_sums = {
        "mass_so_far": F.sum("mass").over(
            delay_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "all_mass": F.sum("mass").over(
            delay_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    quantiles = [
        expr(f"min(delay) FILTER (WHERE mass_so_far / all_mass >= {p / 100}D) AS p{p}")
        for p in percentiles
    ]
    return (
        points.withColumns(mass_sums)
        .groupBy("area")
        .agg(expr(f"sum(mass) div {POINTS} AS visit_count"), *quantiles)
    )

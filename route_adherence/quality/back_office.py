"""Impact of back-office corrections on adherence, used to spot teams whose metrics are raised retroactively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from route_adherence.dataset import Dataset
from route_adherence.functions.dates import month_start
from route_adherence.functions.measures import COUNT_COLUMNS, pct
from route_adherence.ingest.corrections import DELETE, get_latest_changes
from route_adherence.operators.joins import lookup


def correction_impact(data: Dataset) -> DataFrame:
    """Compare monthly adherence per supervisor before and after merging the pending changes."""
    columns = ["supervisor", "visit_date", *COUNT_COLUMNS]
    changed_ids = data.visit_changes.groupBy("visit_id").agg(
        lit(True).alias("is_changed")
    )
    recorded_visits = lookup(
        data.eligible.select("visit_id", *columns),
        changed_ids,
        "visit_id",
        "left",
        stored=True,
    )
    upserts = data.eligible_among(
        get_latest_changes(data.visit_changes).filter(col("op") != DELETE)
    )
    versions = recorded_visits.selectExpr(
        *columns, "true AS recorded", "is_changed IS NULL AS corrected"
    ).union(upserts.selectExpr(*columns, "false", "true"))
    states = ("recorded", "corrected")
    agg_exprs = [
        expr(f"sum(if({state}, {name}, 0)) AS {state}_{name}")
        for state in states
        for name in COUNT_COLUMNS
    ]
    return (
        versions.groupBy("supervisor", month_start())
        .agg(*agg_exprs)
        .withColumns(
            {
                f"{state}_pct": pct(f"{state}_done", f"{state}_planned")
                for state in states
            }
        )
        .withColumn(
            "pct_change",
            (col("corrected_pct") - col("recorded_pct")).cast("decimal(10,2)"),
        )
    )

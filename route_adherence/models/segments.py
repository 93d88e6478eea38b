"""Segment collaborators by visit behaviour for coaching."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from route_adherence.functions.visits import LOCATED_CHECKIN, off_route
from route_adherence.operators.eligibility import filter_named_collaborators
from route_adherence.sources.scratch import materialize_with_count


def cluster_collaborators(
    classified: DataFrame,
    num_segments: int = 4,
    min_visits: int = 20,
    num_runs: int = 2,
) -> DataFrame:
    """Cluster collaborators by their completion, GPS check-in and off-route rates.

    Runs k-means ``num_runs`` times and keeps the model with the lowest training cost. Segments are
    numbered by ascending completion rate, so that labels are comparable across runs.
    """
    conditions = {
        "done_share": col("is_done"),
        "gps_share": col("checkin_type") == LOCATED_CHECKIN,
        "off_route_share": off_route(),
    }
    shares = [
        (count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    stats = (
        filter_named_collaborators(classified)
        .groupBy("collaborator")
        .agg(F.count("*").alias("rows"), *shares)
    )
    collaborators, count = materialize_with_count(
        stats.filter(col("rows") >= min_visits).drop("rows")
    )
    if not count:
        return collaborators.withColumn("segment", lit(0))

    features = collaborators.withColumn("features", array_to_vector(array(*conditions)))
    models = [
        KMeans(k=num_segments, seed=seed, tol=1e-3).fit(features)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *collaborators.columns, labels[col("prediction")].alias("segment")
    )

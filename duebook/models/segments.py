"""Cluster owners by workload, completion rate and overdue rate."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from duebook.functions.tasks import is_done, is_overdue
from duebook.storage.scratch import materialize


def segment_owners(
    tasks: DataFrame, as_of: date, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each owner a k-means `segment`, numbered in ascending order of workload.

    The task count is log-transformed and all three features are standardised so that none dominates.
    """
    owners = materialize(
        tasks.groupBy("owner_id").agg(
            count("*").alias("task_count"),
            (count_if(is_done()) / count("*")).alias("done_share"),
            (count_if(is_overdue(as_of)) / count("*")).alias("overdue_share"),
        )
    )
    features = [log("task_count"), F.col("done_share"), F.col("overdue_share")]
    stats = owners.agg(
        *[struct(avg(c), stddev_pop(c), F.max(c) > F.min(c)) for c in features]
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return owners.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / std if has_variance else lit(0.0)
        for col, (mean, std, has_variance) in zip(features, stats)
    ]
    points = owners.withColumn("features", array_to_vector(array(*scaled)))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        points
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *owners.columns, get(segment_ids, "prediction").alias("segment")
    )

"""K-means clustering of importers by their import shares in each product chapter."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.flows import sum_trade_by
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.workspace import materialize

CHAPTERS = 100

_MAX_ATTEMPTS = 20


def importer_types(imports: DataFrame, n_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return the ``cluster`` and the ``distance`` to its centroid for each year and importer.

    There are exactly ``n_clusters`` non-empty clusters, or one per distinct profile if there are fewer.
    """
    by_chapter = F.map_from_entries(
        F.collect_list(F.struct(F.col("chapter").cast("int"), "trade_value"))
    )
    markets = (
        sum_trade_by(imports, "year", "importer", "chapter")
        .groupBy("year", "importer")
        .agg(F.sum("trade_value").alias("trade_value"), by_chapter.alias("chapters"))
    )
    # Round so that mathematically equal profiles compare equal despite floating-point error.
    profile = f"transform(sequence(0, {CHAPTERS - 1}), c -> rint(coalesce(chapters[c], 0) / trade_value * 1e13) / 1e13)"
    profiles = materialize(
        markets.selectExpr("year", "importer", "trade_value", f"{profile} AS profile")
    )

    assigned = _assign_clusters(profiles, n_clusters, seed)
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("mean")
    )
    sq_dist = "aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0d, (total, square) -> total + square)"
    return assigned.join(centroids, "cluster").selectExpr(
        "year", "importer", "trade_value", "cluster", f"sqrt({sq_dist}) AS distance"
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    sample = sorted(
        profile
        for (profile,) in profiles.select("profile").distinct().take(n_clusters + 1)
    )
    if len(sample) <= n_clusters:
        cluster_ids = literal_frame(
            profiles.sparkSession,
            enumerate(sample),
            "cluster int, profile array<double>",
        )
        return profiles.join(cluster_ids, "profile")
    points = profiles.withColumn("features", array_to_vector("profile"))
    # k-means can leave a cluster empty, so retry with different initial centroids.
    for attempt in range(_MAX_ATTEMPTS):
        kmeans = KMeans(predictionCol="cluster", k=n_clusters, seed=seed + attempt)
        model = (
            kmeans.setInitSteps(2 + attempt).setMaxIter(300).setTol(1e-9).fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(points).drop("features")
    raise ArithmeticError(
        f"k-means left a cluster empty in all {_MAX_ATTEMPTS} attempts"
    )

"""Cluster locations by climate using k-means on three standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.documents import load_model_json, save_model_json
from skyledger.operators.frames import cached

FEATURES = ("mean_temperature", "stddev_temperature", "frost_share")
MIN_READINGS = 30

# Features that agree to this many decimals differ only by floating-point error.
_DECIMALS = 9
_SEEDS = range(10)


def compute_climate_features(readings: DataFrame) -> DataFrame:
    """Compute climate features for each location with at least ``MIN_READINGS`` readings."""
    temperature = F.col("temperature")
    return (
        readings.groupBy("location_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg(temperature).alias("mean_temperature"),
            F.stddev_pop(temperature).alias("stddev_temperature"),
            F.avg((temperature < 0).cast("int")).alias("frost_share"),
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def train_clusters(features: DataFrame, model_dir: str, n_clusters: int = 5) -> None:
    """Fit and save the feature scaling and ``n_clusters`` cluster centres.

    With at most ``n_clusters`` distinct points, each point becomes a centre.
    """
    moments = features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaling = {
        name: {"mean": mean or 0.0, "deviation": deviation or 0.0}
        for name, (mean, deviation) in zip(FEATURES, moments)
    }
    with cached(
        features.groupBy(_standardise_features(scaling).alias("features")).count()
    ) as points:
        centres = [row.features for row in points.take(n_clusters + 1)]
        if len(centres) > n_clusters:
            centres = _fit_kmeans(points, n_clusters)
    model = {"scaling": scaling, "centres": centres}
    save_model_json(features.sparkSession, model_dir, "model", model)


def assign_clusters(features: DataFrame, model_dir: str) -> DataFrame:
    """Assign each location to its nearest saved centre.

    The added ``group_id`` is the smallest ``location_id`` in the cluster.
    """
    model = load_model_json(features.sparkSession, model_dir, "model")
    point = _standardise_features(model["scaling"])

    def squared_distance(centre: Column) -> Column:
        return sum(
            F.pow(point[axis] - centre[axis], 2) for axis in range(len(FEATURES))
        )

    centres = F.lit(model["centres"]).cast("array<array<double>>")
    assigned = features.withColumn(
        "distances", F.transform(centres, squared_distance)
    ).withColumn("centre", F.array_position("distances", F.array_min("distances")))
    group_ids = assigned.groupBy("centre").agg(F.min("location_id").alias("group_id"))
    return assigned.join(F.broadcast(group_ids), "centre").select(
        *features.columns, "group_id"
    )


def _standardise_features(scaling: dict[str, dict[str, float]]) -> Column:
    def standardise(name: str, mean: float, deviation: float) -> Column:
        if deviation < 10**-_DECIMALS:
            return F.lit(0.0)
        return F.round((F.col(name) - mean) / deviation, _DECIMALS)

    return F.array(*[standardise(name, **scaling[name]) for name in FEATURES])


def _fit_kmeans(points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit k-means and return the centres, retrying with a new seed if any cluster is empty."""
    vectors = points.withColumn("features", array_to_vector("features"))
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, weightCol="count", seed=seed, maxIter=300, tol=1e-3
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(f"found no {n_clusters} non-empty groups")

"""Cluster clients by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from primaledger.functions.numbers import is_finite
from primaledger.operators.cleaning import clean_enriched, has_client
from primaledger.operators.filters import filter_without_pushdown
from primaledger.operators.summaries import row_count, total_amount
from primaledger.sources.tables import read_ledger
from primaledger.workspace import materialize

AS_OF = date(2024, 12, 31)
# Stop once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def build_purchase_profiles(records: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each named client's purchase count `n`, `total` and `recency_days` up to `as_of`."""
    is_purchase = is_finite(col("amount")) & (col("amount") > 0)
    return (
        filter_without_pushdown(
            records, has_client() & is_purchase & (col("registered_on") <= as_of)
        )
        .groupBy("client")
        .agg(
            row_count(),
            total_amount(),
            datediff(lit(as_of), F.max("registered_on")).alias("recency_days"),
        )
    )


def segment_clients(profiles: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means `segment`, numbered from 0 in ascending order of spend.

    The features are recency, log purchase count and log total, each standardised. The model is
    trained on all distinct feature vectors, weighted by their client counts.
    """
    profiles = materialize(profiles)
    features = [col("recency_days").cast("double"), log("n"), log("total")]
    scales = profiles.agg(*map(_scaling_stats, features)).first()
    if not any(scale.deviation for scale in scales):
        return profiles.withColumn("segment", lit(0))

    scaled_features = array(*map(_standardise, features, scales))
    vectorised = profiles.withColumn("features", array_to_vector(scaled_features))
    weighted = profiles.groupBy(scaled_features.alias("point")).agg(
        count("*").alias("clients")
    )
    train = materialize(weighted).withColumn("features", array_to_vector("point"))
    k = min(k, train.count())
    kmeans = KMeans(
        k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS, weightCol="clients"
    )
    model = kmeans.fit(train)
    cluster_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(vectorised).select(
        *profiles.columns, segment.alias("segment")
    )


def _scaling_stats(feature: Column) -> Column:
    """Compute the feature's `mean` and standard `deviation` (null for a constant feature)."""
    stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature))
    return struct(avg(feature).alias("mean"), stddev.alias("deviation"))


def _standardise(feature: Column, scale: Row) -> Column:
    return (feature - scale.mean) / scale.deviation if scale.deviation else lit(0.0)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ledger's clients into five segments as of the end of 2024."""
    return segment_clients(
        build_purchase_profiles(clean_enriched(read_ledger(spark, data_dir)))
    )

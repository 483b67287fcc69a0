"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.customers import compute_rfm_measures


def cluster_customers(
    lines: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM measures and k-means `cluster`.

    The measures are long-tailed and have different units, so they are log-transformed and standardized first.
    """
    customers = compute_rfm_measures(lines)
    rfm_cols = ("recency_days", "frequency", "monetary")
    # Spark's k-means fails with fewer than two distinct points.
    if customers.select(*rfm_cols).distinct().limit(2).count() < 2:
        return customers.withColumn("cluster", F.lit(0))
    log_features = F.array(*(F.log1p(name) for name in rfm_cols))
    features_df = customers.withColumn("logarithms", array_to_vector(log_features))
    features_df = (
        StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(
        k=num_clusters, seed=seed, tol=1e-2, maxIter=40, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).select(*customers.columns, "cluster")

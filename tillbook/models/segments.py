"""Segment buyers using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.reports.buyers import compute_buyer_totals
from tillbook.scratch import materialize

# The fit converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
MAX_PASSES = 100


def segment_buyers(facts: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each buyer's recency, purchase count, positive spend and ``segment``.

    Segments are numbered from 0 in ascending order of centroid spend. Segments with similar spend
    that differ only in recency or frequency can swap numbers between runs.
    """
    positive_value = F.greatest("event_value_in_usd", F.lit(0.0))
    buyers_df = compute_buyer_totals(facts, F.sum(positive_value)).withColumnRenamed(
        "spend", "value_usd"
    )
    features = [
        F.col("recency_days").cast("double"),
        F.log("purchases"),
        F.log1p("value_usd"),
    ]
    scaled_df = buyers_df.withColumn(
        "point", _standardise_features(buyers_df, features)
    )

    # Many buyers share a feature vector, so fit on the distinct vectors weighted by count.
    points_df = materialize(scaled_df.groupBy("point").count(), "points")
    if len(points_df.take(2)) < 2:
        return buyers_df.withColumn("segment", F.lit(0))
    vector_cols = {"features": array_to_vector("point")}
    k_means = KMeans(
        k=num_segments, weightCol="count", seed=seed, tol=TOLERANCE, maxIter=MAX_PASSES
    )
    model = k_means.fit(points_df.withColumns(vector_cols))

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    clustered_df = model.transform(scaled_df.withColumns(vector_cols))
    return clustered_df.select(*buyers_df.columns, segment.alias("segment"))


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    moments = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(features, moments)
        )
    )

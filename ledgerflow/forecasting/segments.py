"""Customer segmentation by billing frequency, billed amount and late payment rate."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from ledgerflow.functions.money import total
from ledgerflow.functions.settlement import is_late
from ledgerflow.model.entities import DUE_DATES
from ledgerflow.sources.scratch import materialize
from ledgerflow.staging.overview import latest_rows


def segment_customers(
    due_dates: DataFrame, *, due_before: date, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers by k-means on standardised billed amount, item count and late payment rate.

    Segment 0 has the lowest billed amount. `due_before` should be early enough for lateness to be known.
    """
    profiles_df = materialize(
        latest_rows(due_dates, DUE_DATES)
        .filter((col("amount") > 0) & (col("due_date") < due_before))
        .groupBy("customer_sage_id")
        .agg(
            count("*").alias("items"),
            total("amount").alias("billed"),
            count_if(is_late()).alias("late_items"),
        )
    )
    features = [log1p("billed"), log1p("items"), col("late_items") / col("items")]
    customer_count, means, stddevs = profiles_df.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if customer_count == 0:
        return profiles_df.withColumn("segment", lit(0))

    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    features_df = profiles_df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(sorted_clusters), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles_df.columns, segment.cast("int").alias("segment")
    )

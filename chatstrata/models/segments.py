"""Segment contacts by message volume and messaging behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions.content import has_attachments, is_outgoing
from chatstrata.functions.text import recover_text
from chatstrata.operators.links import aggregate_by_contact, count_measure
from chatstrata.schemas import CONTACT_KEY, MESSAGE_KEY
from chatstrata.sinks.scratch import materialize

FEATURES = ["log_messages", "outgoing_share", "readable_share", "attachment_share"]


def contact_features(archives: Archives) -> DataFrame:
    """Compute the ``FEATURES`` columns for every contact that has messages."""
    flags = {
        "outgoing": is_outgoing(),
        "readable": recover_text().isNotNull(),
        "attachment": has_attachments(),
    }
    messages_df = archives.messages.select(
        *MESSAGE_KEY, *(flag.alias(name) for name, flag in flags.items())
    )
    totals_df = aggregate_by_contact(
        archives,
        messages_df,
        total=count_measure(),
        **{name: count_measure(F.col(name)) for name in flags},
    )
    shares = [(F.col(name) / F.col("total")).alias(f"{name}_share") for name in flags]
    return totals_df.select(
        *CONTACT_KEY, F.log1p("total").alias("log_messages"), *shares
    )


def cluster_contacts(
    archives: Archives, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each contact's features and its ``segment``, assigned by k-means on the standardized features."""
    contacts_df = materialize(contact_features(archives))
    feature_stats = contacts_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    nonconstant_features = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not nonconstant_features:
        return contacts_df.withColumn("segment", F.lit(0))

    standardized = F.array(
        *((F.col(name) - mean) / stddev for name, mean, stddev in nonconstant_features)
    )
    vectors_df = contacts_df.withColumn("features", array_to_vector(standardized))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    ).fit(vectors_df)
    return model.transform(vectors_df).drop("features")

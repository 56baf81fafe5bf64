"""Statistics on mentions and link targets in rich text, which may not appear in the plain text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.functions.addresses import address
from chatstrata.functions.text import extract_link_hosts
from chatstrata.operators.rich_text import extract_attributes
from chatstrata.scaling.joins import skew_join


def mentioned_contacts(messages: DataFrame, handles: DataFrame) -> DataFrame:
    """Count mentions per archive and address, and find the most frequent display name for each.

    Archives store no names, so ``usual_name`` is often the only way to identify an address; ties go to the name that
    sorts first. ``handle_id`` is the smallest handle id with that address, or null if the archive has none.
    """
    address_key = ["archive_id", "address"]
    name = F.nullif(F.regexp_replace("run_text", r"^[\s@]+|(?<!\s)\s+$", ""), F.lit(""))
    name_counts = (
        extract_attributes(messages)
        .filter(F.col("kind") == "mention")
        .groupBy("archive_id", address("value").alias("address"), name.alias("name"))
        .count()
        .dropna(subset="address")
    )
    top_name = F.min(F.struct(F.col("name").isNull(), -F.col("count"), "name"))["name"]
    mentions = name_counts.groupBy(address_key).agg(
        F.sum("count").alias("mention_count"), top_name.alias("usual_name")
    )
    handle_ids = handles.groupBy("archive_id", address("id").alias("address")).agg(
        F.min("handle_id").alias("handle_id")
    )
    return skew_join(mentions, handle_ids, address_key, "left")


def link_targets(messages: DataFrame) -> DataFrame:
    """Count links per target host, classified by their display text.

    A link is *plain* if its text contains the target host, *disguised* if it contains only other hosts, and
    *labelled* if it contains no host. Searching message text finds only plain links.
    """
    text_hosts = F.coalesce(extract_link_hosts("run_text"), F.array())
    link_type = F.when(F.array_contains(text_hosts, F.col("host")), "plain").when(
        F.size(text_hosts) > 0, "disguised"
    )
    return (
        extract_attributes(messages)
        .filter(F.col("kind") == "link")
        .withColumn("host", F.get(extract_link_hosts("value"), 0))
        .dropna(subset="host")
        .withColumn("look", link_type.otherwise("labelled"))
        .groupBy("host")
        .agg(
            *(
                F.count_if(F.col("look") == name).alias(f"{name}_count")
                for name in ("plain", "labelled", "disguised")
            ),
            F.count_distinct("archive_id").alias("archive_count"),
        )
    )

"""Phrase search, word frequencies and link statistics over recovered message text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.archives import Archives
from chatstrata.functions import content, dates
from chatstrata.functions.basics import ascii_lower, is_non_empty
from chatstrata.functions.text import extract_link_hosts, recover_text, extract_words
from chatstrata.operators import links
from chatstrata.scaling import ordering
from chatstrata.scaling.joins import SALT, find_hot_keys, replicate_for_salts, with_salt
from chatstrata.scaling.ranking import top_per_group
from chatstrata.scaling.substrings import join_on_substrings
from chatstrata.schemas import (
    ARCHIVE_KEY,
    CHAT_KEY,
    CONTACT_KEY,
    MESSAGE_KEY,
    MESSAGE_ORDER,
)
from chatstrata.session import parallelism
from chatstrata.sinks.scratch import materialize


def get_watch_terms(watch_terms: DataFrame, kind: str) -> DataFrame:
    """Return ``term_id`` and ``term`` for the watch terms of one kind: ``contact``, ``text`` or ``address``."""
    return watch_terms.filter(F.col("term_kind") == kind).select("term_id", "term")


def find_phrase_matches(
    messages: DataFrame, phrases: DataFrame, key: list[str] = MESSAGE_KEY
) -> DataFrame:
    """Return one row per phrase (``term_id``, ``term``) and message whose recovered text contains it.

    Matching is literal and case-insensitive for ASCII only. ``key`` lists the columns that uniquely identify a row
    of ``messages``. Positions are 1-based code point offsets; occurrences are non-overlapping.
    """
    patterns = phrases.filter(is_non_empty("term")).select(
        "term_id", "term", F.array(ascii_lower("term")).alias("pieces")
    )
    texts = messages.select(*key, "date", ascii_lower(recover_text()).alias("haystack"))
    text = F.col("haystack")
    phrase = F.col("pieces")[0]
    matched_bytes = F.octet_length(text) - F.octet_length(F.replace(text, phrase))
    return join_on_substrings(texts, patterns, key).select(
        "term_id",
        *key,
        "term",
        F.position(phrase, text).cast("long").alias("first_position"),
        (matched_bytes / F.octet_length(phrase)).cast("long").alias("occurrences"),
        dates.readable_date().alias("readable_date"),
    )


def passages(archives: Archives, phrases: DataFrame, context: int = 2) -> DataFrame:
    """Return each matching message with the ``context`` messages before and after it in its chat.

    Adjacent or overlapping passages are merged; ``passage_no`` numbers them within the chat.
    """
    hit_ids = (
        find_phrase_matches(archives.messages, phrases)
        .select(MESSAGE_KEY)
        .distinct()
        .withColumn("is_hit", F.lit(True))
    )
    messages = ordering.slice_large_groups(
        archives.messages.select(*MESSAGE_KEY, "date"), ARCHIVE_KEY, MESSAGE_ORDER
    )
    flagged = links.get_chat_messages(
        archives, messages.join(hit_ids, MESSAGE_KEY, "left").fillna({"is_hit": False})
    )
    numbered = materialize(
        ordering.with_window_columns(
            flagged, CHAT_KEY, MESSAGE_ORDER, seq=ordering.position()
        )
    )

    seq, last_hit = F.col("seq"), F.col("last_hit")
    is_passage_start = last_hit.isNull() | (seq - last_hit > 2 * context + 1)
    hits = ordering.with_window_columns(
        numbered.filter("is_hit"),
        CHAT_KEY,
        ["seq"],
        last_hit=ordering.preceding_max(seq),
    )
    hits = ordering.with_window_columns(
        hits, CHAT_KEY, ["seq"], passage_no=ordering.running_count(is_passage_start)
    )
    # Exclude the range already covered by the previous hit's context to avoid duplicate rows.
    context_range = F.sequence(
        F.greatest(seq - context, last_hit + context + 1), seq + context
    )
    display_messages = archives.messages.select(
        *MESSAGE_KEY,
        content.is_outgoing().alias("outgoing"),
        content.display_text().alias("display_text"),
    )
    return (
        hits.select(*CHAT_KEY, "passage_no", F.explode(context_range).alias("seq"))
        .join(numbered, [*CHAT_KEY, "seq"])
        .join(display_messages, MESSAGE_KEY)
        .withColumn("readable_date", dates.readable_date())
        .select(
            *CHAT_KEY,
            "seq",
            "message_id",
            "passage_no",
            "is_hit",
            "outgoing",
            "readable_date",
            "display_text",
        )
    )


def find_distinctive_words(archives: Archives, limit: int = 5) -> DataFrame:
    """Return each contact's most frequent words, excluding those used by over half of the archive's contacts.

    Per-contact counts are shuffled once by archive, with large archives salted by word. That partitioning is
    reused to count contacts per word, filter out common words and prune each contact's list to its top words.
    """
    texts = archives.messages.select(
        *MESSAGE_KEY, recover_text().alias("extracted_text")
    )
    by_word = {"word": F.explode(extract_words("extracted_text"))}
    word_counts = materialize(
        links.aggregate_by_contact(
            archives, texts, by_word, explodes=True, occurrences=links.count_measure()
        )
    )
    contacts_per_archive = word_counts.groupBy(ARCHIVE_KEY).agg(
        F.count_distinct("handle_id").alias("speakers")
    )
    hot_keys = find_hot_keys(word_counts, ARCHIVE_KEY)
    partition_key = [*ARCHIVE_KEY, SALT]
    distinctive_words = (
        with_salt(word_counts, hot_keys, "word")
        .repartition(parallelism(word_counts.sparkSession), *partition_key)
        .withColumn(
            "contact_count",
            F.count("*").over(Window.partitionBy(*partition_key, "word")),
        )
        .join(replicate_for_salts(contacts_per_archive, hot_keys), partition_key)
        .filter(2 * F.col("contact_count") <= F.col("speakers"))
    )
    ranked = top_per_group(
        distinctive_words, CONTACT_KEY, [F.desc("occurrences"), "word"], limit
    )
    return ranked.select(*CONTACT_KEY, "rank", "word", "occurrences", "contact_count")


def find_frequent_words(
    messages: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / support_denominator``.

    Counts are exact. Map-side aggregation limits the shuffle to each task's distinct words.
    """
    texts = messages.select(recover_text().alias("extracted_text"))
    counts = materialize(
        texts.select(F.explode(extract_words("extracted_text")).alias("word"))
        .groupBy("word")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(
        "word", F.col("count").alias("count_estimate"), total.alias("total_words")
    ).filter(F.col("count_estimate") * support_denominator >= F.col("total_words"))


def aggregate_linked_hosts(messages: DataFrame) -> DataFrame:
    """Return the link, message and archive counts and the first-seen date for each linked web host."""
    texts = messages.select(
        *MESSAGE_KEY,
        F.when(dates.has_valid_date(), F.col("date")).alias("date"),
        recover_text().alias("extracted_text"),
    )
    return (
        texts.select(
            *MESSAGE_KEY,
            "date",
            F.explode(extract_link_hosts("extracted_text")).alias("host"),
        )
        .groupBy("host", *MESSAGE_KEY, "date")
        .count()
        .groupBy("host")
        .agg(
            F.sum("count").alias("link_count"),
            F.count("*").alias("message_count"),
            F.count_distinct("archive_id").alias("archive_count"),
            F.min("date").alias("first_date"),
        )
    )

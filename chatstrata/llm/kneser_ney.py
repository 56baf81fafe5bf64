"""Interpolated Kneser-Ney smoothing of character n-grams, with one model per language.

A model is a table of n-grams. It is either broadcast as sorted hash arrays or, if too large to broadcast, queried
with Spark joins. Both paths produce the same surprisals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.llm.texts import hash_rows
from chatstrata.scaling.joins import skew_join
from chatstrata.sinks.scratch import materialize

# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
_ALPHABET_SIZE = 1 << 17
_DEFAULT_DISCOUNT = 0.75
_MIN_PROBABILITY = float(np.finfo(float).tiny)

# Sorted hashes and their corresponding values.
LookupTable = tuple[np.ndarray, np.ndarray]


def smooth_counts(counts: DataFrame, order: int) -> DataFrame:
    """Build smoothed n-grams of every order from the ``seen`` counts per ``gram`` and ``lang``.

    Each n-gram gets a discounted ``probability`` and the ``back_off`` weight its context gives the next lower order.
    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding characters).
    """
    counts_by_order = counts.withColumn(
        "n", F.explode(F.sequence(F.lit(2), F.lit(order)))
    )
    continuation_counts = (
        counts_by_order.select(F.right("gram", "n").alias("longer"), "lang")
        .distinct()
        .groupBy(F.substring("longer", 2, order).alias("gram"), "lang")
        .count()
    )
    ngrams = (
        counts.withColumnRenamed("seen", "count")
        .unionByName(continuation_counts)
        .withColumn("n", F.length("gram"))
    )

    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discount = F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(
        _DEFAULT_DISCOUNT
    )
    # Small enough to broadcast: one row per language and order.
    discounts = ngrams.groupBy("lang", "n").agg(discount.alias("discount"))
    # Window partitions are bounded: a context has at most one row per letter.
    context_window = Window.partitionBy(F.left("gram", F.col("n") - 1), "lang")
    context_total = F.sum("count").over(context_window)
    return ngrams.join(F.broadcast(discounts), ["lang", "n"]).select(
        "lang",
        "gram",
        ((F.col("count") - F.col("discount")) / context_total).alias("probability"),
        (F.count("*").over(context_window) * F.col("discount") / context_total).alias(
            "back_off"
        ),
    )


def build_model_lookups(
    ngrams: pa.Table, order: int
) -> tuple[LookupTable, LookupTable]:
    """Build one language's lookup tables: probabilities by n-gram and back-off weights by context."""
    code_points = to_code_points(ngrams["gram"], order)
    return (
        build_sorted_lookup(code_points, ngrams["probability"].to_numpy()),
        build_sorted_lookup(code_points[:, :-1], ngrams["back_off"].to_numpy()),
    )


def to_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    """Encode each n-gram as a row of code points, left-padded with zeros, which do not affect its hash."""
    padded = "".join(pc.utf8_lpad(ngrams, order, "\0").to_pylist())
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, order)


def decode_code_points(ngrams: np.ndarray) -> pa.Array:
    """Decode each row of code points into a string."""
    strings = pa.array(ngrams.view(f"<U{ngrams.shape[1]}").ravel(), pa.string())
    # Arrow returns a ChunkedArray when the NumPy strings exceed 16 MB.
    return strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings


def build_sorted_lookup(code_points: np.ndarray, values: np.ndarray) -> LookupTable:
    """Build a lookup table keyed by the hash of each row of code points. Duplicate rows must have equal values."""
    hashes, first_indices = np.unique(hash_rows(code_points), return_index=True)
    return hashes, values[first_indices]


def find(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into ``keys`` and a match flag for each hash. ``keys`` must be sorted and non-empty."""
    indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return indices, keys[indices] == hashes


def surprisals(
    ngrams: np.ndarray, tables: list[tuple[LookupTable, LookupTable]]
) -> Iterator[np.ndarray]:
    """Yield, per language, the negative log probability of each n-gram's last character given its context."""
    hashes_by_order = [
        [
            np.unique(hash_rows(part), return_inverse=True)
            for part in (ngrams[:, start:], ngrams[:, start:-1])
        ]
        for start in reversed(range(ngrams.shape[1]))
    ]
    for probability_table, back_off_table in tables:
        probability = 1 / _ALPHABET_SIZE
        for (ngram_hashes, ngram_indices), (
            context_hashes,
            context_indices,
        ) in hashes_by_order:
            back_off_term = (
                _look_up(back_off_table, context_hashes, 1.0)[context_indices]
                * probability
            )
            probability = (
                _look_up(probability_table, ngram_hashes, 0.0)[ngram_indices]
                + back_off_term
            )
        yield -np.log(np.maximum(probability, _MIN_PROBABILITY))


def compute_surprisals_by_join(
    query_ngrams: DataFrame, ngrams: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Use joins to compute ``surprisals``, sorted by language, for each distinct ``gram`` in ``query_ngrams``."""
    query_ngrams = materialize(query_ngrams.select("gram").distinct())
    probabilities = None
    for length in range(1, order + 1):
        context = F.left("gram", F.lit(length - 1)).alias("context")
        suffixes = query_ngrams.select(
            F.right("gram", F.lit(length)).alias("gram")
        ).distinct()
        suffixes = suffixes.select(
            "gram", context, F.substring("gram", 2, order).alias("shorter")
        )
        if probabilities is None:
            terms = suffixes.withColumns(
                {
                    "lang": F.explode(F.lit(languages)),
                    "chance": F.lit(1 / _ALPHABET_SIZE),
                }
            )
        else:
            terms = skew_join(
                suffixes,
                probabilities.withColumnRenamed("gram", "shorter"),
                ["shorter"],
            )
        order_ngrams = ngrams.filter(F.length("gram") == length)
        terms = skew_join(
            terms,
            order_ngrams.select(context, "lang", "back_off").distinct(),
            ["context", "lang"],
            "left",
        )
        terms = terms.join(order_ngrams.drop("back_off"), ["gram", "lang"], "left")
        interpolated = F.coalesce("probability", F.lit(0.0)) + F.coalesce(
            "back_off", F.lit(1.0)
        ) * F.col("chance")
        probabilities = terms.select("gram", "lang", interpolated.alias("chance"))
    surprisal = -F.log(F.greatest("chance", F.lit(_MIN_PROBABILITY)))
    by_language = F.sort_array(
        F.collect_list(F.struct("lang", surprisal.alias("surprisal")))
    )
    return probabilities.groupBy("gram").agg(
        by_language["surprisal"].alias("surprisals")
    )


def _look_up(table: LookupTable, hashes: np.ndarray, default: float) -> np.ndarray:
    keys, values = table
    indices, found = find(keys, hashes)
    return np.where(found, values[indices], default)

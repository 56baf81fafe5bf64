"""Join texts to the search terms they contain, without comparing every text with every term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chatstrata.scaling.joins import skew_join
from chatstrata.session import MAX_DIRECT_NEEDLES
from chatstrata.sinks.scratch import materialize

_NGRAM_LENGTHS = (0, 1, 2, 4, 8)


def join_on_substrings(
    texts_df: DataFrame,
    terms_df: DataFrame,
    text_key: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``texts_df`` to the search terms whose ``pieces`` all occur in its ``haystack``.

    ``texts_df`` has the string column ``haystack`` and one row per ``text_key``. ``terms_df`` has the string
    array ``pieces`` and no duplicate rows. ``scope`` lists the join keys shared by both sides; a term
    is matched only within its scope. The result has the columns of both sides.
    """
    max_direct_terms = MAX_DIRECT_NEEDLES.read(texts_df.sparkSession)
    if not scope:
        json_terms = [
            row[0]
            for row in terms_df.select(F.to_json(F.struct("*"))).take(
                max_direct_terms + 1
            )
        ]
        if len(json_terms) > max_direct_terms:
            return _join_via_ngram_index(texts_df, terms_df, text_key, scope)
        terms_literal = F.from_json(
            F.lit(f"[{','.join(json_terms)}]"), ArrayType(terms_df.schema)
        )
        return texts_df.select(
            "*",
            F.inline(
                F.filter(terms_literal, lambda term: _contains_all(term["pieces"]))
            ),
        )

    large_scopes_df = (
        terms_df.groupBy(*scope)
        .count()
        .filter(F.col("count") > max_direct_terms)
        .drop("count")
    )
    if large_scopes_df.isEmpty():
        return _join_within_scope(texts_df, terms_df, scope)
    texts_df = materialize(texts_df)
    direct_matches_df = _join_within_scope(
        texts_df, skew_join(terms_df, large_scopes_df, scope, "left_anti"), scope
    )
    large_scope_texts_df, large_scope_terms_df = (
        skew_join(df, large_scopes_df, scope, "left_semi")
        for df in (texts_df, terms_df)
    )
    return direct_matches_df.unionByName(
        _join_via_ngram_index(
            large_scope_texts_df, large_scope_terms_df, text_key, scope
        )
    )


def _contains_all(substrings: Column) -> Column:
    return F.forall(substrings, lambda substring: F.col("haystack").contains(substring))


def _join_within_scope(
    texts_df: DataFrame, terms_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    return skew_join(texts_df, terms_df, scope).filter(_contains_all(F.col("pieces")))


def _extract_ngrams(text: Column, length: Column) -> Column:
    """Extract all n-grams of ``length`` characters. A regex lookahead takes linear time; ``substring`` is quadratic."""
    return F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%d}))", length), 1)


def _join_via_ngram_index(
    texts_df: DataFrame,
    terms_df: DataFrame,
    text_key: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Use an inverted index to compare each search term only with texts that contain its rarest n-gram.

    A term with no ``pieces`` uses the empty n-gram, which matches every text.
    """
    max_substring_length = F.coalesce(
        F.array_max(F.transform("pieces", F.length)), F.lit(0)
    )
    ngram_length = F.array_max(
        F.filter(
            F.lit(list(_NGRAM_LENGTHS)), lambda length: length <= max_substring_length
        )
    )
    terms_with_length_df = terms_df.withColumn("_length", ngram_length)
    term_ngrams = F.flatten(
        F.transform(
            F.array_append("pieces", ""),
            lambda substring: _extract_ngrams(substring, F.col("_length")),
        )
    )
    term_ngrams_df = terms_with_length_df.select(
        *terms_df.columns, F.explode(F.array_distinct(term_ngrams)).alias("_gram")
    )

    ngram_key = [*scope, "_gram"]
    lengths = [
        row[0]
        for row in terms_with_length_df.select("_length")
        .distinct()
        .take(len(_NGRAM_LENGTHS))
    ]
    text_ngrams = F.concat(
        *(_extract_ngrams(F.col("haystack"), F.lit(length)) for length in lengths)
    )
    text_ngrams_df = texts_df.select(
        *text_key, F.explode(F.array_distinct(text_ngrams)).alias("_gram")
    )
    postings_df = materialize(
        skew_join(
            text_ngrams_df,
            term_ngrams_df.select(ngram_key).distinct(),
            ngram_key,
            "left_semi",
        )
    )

    frequencies_df = skew_join(
        term_ngrams_df,
        postings_df.groupBy(ngram_key).agg(F.count("*").alias("_texts")),
        ngram_key,
        "left",
    )
    rarest_ngrams_df = frequencies_df.groupBy(terms_df.columns).agg(
        F.min(F.struct("_texts", "_gram"))["_gram"].alias("_gram")
    )
    candidates_df = skew_join(postings_df, rarest_ngrams_df, ngram_key).drop("_gram")
    return skew_join(candidates_df, texts_df, text_key).filter(
        _contains_all(F.col("pieces"))
    )

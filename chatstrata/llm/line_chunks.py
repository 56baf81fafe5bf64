"""Removing runs of lines that recur anywhere in a corpus, with built-in functions only.

A line that occurs only once is part of no repeat, so only the runs of recurring lines are cut into chunks. A rolling
hash goes over the line hashes of a run, and a chunk ends where it has a local minimum. That depends on the
neighbouring lines alone, so a passage is cut the same way wherever it stands. Minima are never adjacent: chunks have
two lines or more, and three on average.

Chunks settle the bulk of a long repeat, comparing each byte once. But cuts differ near the ends of a run, so they can
miss a short passage or the edge of a long one. The lines they leave over are matched by overlapping probes: the
shortest removable passages that begin or end at each line. Any repeated passage is covered by the probes inside it.
A long line is also a probe on its own.

Lines, chunks and probes are counted as hashes. Only those whose fingerprint recurs have their bytes compared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatstrata.llm.columns import (
    bind,
    stash_columns,
    get_stashed_name,
    restore_columns,
)
from chatstrata.scaling.joins import apply_bloom_filter, skew_join
from chatstrata.sinks.scratch import materialize

# A line of more words than this is a passage in itself. Shorter ones, such as headings, go only as part of one.
MAX_SHORT_LINE_WORDS = 50

_ROW_KEY = ("chunk_doc", "chunk_row")
_POSITION_KEY = (*_ROW_KEY, "first_line")
_SPAN_KEY = (*_POSITION_KEY, "n_lines")


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove from ``text`` every passage that also begins earlier, by ``doc_id`` and then by line.

    A passage is two lines or more, or one line of over ``MAX_SHORT_LINE_WORDS`` words between ASCII white space.

    Returns every row, with ``removed`` (the ``first_line``, from 0, and ``n_lines`` of each unbroken stretch of
    removed lines) and ``n_removed_lines``. Lines end at line feeds. The rolling hash covers ``window`` lines, which
    does not affect the result. Passages shorter than ``min_bytes`` recur by chance, and stay.

    Null and empty texts are unchanged, long texts are processed whole, and a text that loses all its
    lines becomes empty. Null ids come first. Rows that are equal in all columns count as one document; other rows
    that share an id are ordered by a hash. An empty table gives no rows. Other columns stay unless a result has
    their name.
    """
    if not 1 <= window < 64:
        raise ValueError("window must be between 1 and 63")
    rows = stash_columns(documents)
    doc_id, text = (
        F.col(get_stashed_name(documents, name)) for name in ("doc_id", "text")
    )

    # This key needs every column. So comparing the probes and cutting the texts share one shuffle of the documents.
    content = F.xxhash64(*(F.col(name).cast("string") for name in rows.columns))
    same_row = doc_id.eqNullSafe(F.col("chunk_doc")) & (content == F.col("chunk_row"))

    def confirmed(suspects: DataFrame, holders: DataFrame) -> DataFrame:
        occurrences = holders.join(_group_spans_by_row(suspects), same_row).select(
            *_ROW_KEY, F.inline(_extract_span_bytes(text))
        )
        firsts = (
            occurrences.groupBy("bytes")
            .agg(F.min(F.struct(*_SPAN_KEY)).alias("first"))
            .select("first.*")
        )
        return suspects.join(
            firsts, ["chunk_row", "first_line", "n_lines"], "left_anti"
        )

    identified = rows.select(
        doc_id.alias("chunk_doc"), content.alias("chunk_row"), text.alias("text")
    )
    lines = materialize(_find_repeated_lines(identified))
    chunks = _find_candidate_spans(
        _chunks(lines, window, min_bytes).withColumn("undecided", F.lit(True))
    )
    with_chunks = apply_bloom_filter(
        rows.withColumn("chunk_row", content), chunks, ["chunk_row"]
    ).drop("chunk_row")
    repeated_chunks = materialize(confirmed(chunks, with_chunks))
    probes = _find_candidate_spans(
        _probes(_flag_undecided_lines(lines, repeated_chunks), min_bytes)
    )
    repeats = _group_spans_by_row(
        _merge_spans(repeated_chunks.unionByName(confirmed(probes, rows)))
    )

    removed = F.coalesce("spans", F.array())
    return restore_columns(
        rows.join(repeats, same_row, "left"),
        documents,
        text=F.when(F.col("spans").isNull(), text).otherwise(_remove_spans(text)),
        removed=removed,
        n_removed_lines=F.aggregate(
            removed, F.lit(0).cast("long"), lambda total, span: total + span["n_lines"]
        ),
    )


def _find_repeated_lines(texts: DataFrame) -> DataFrame:
    """The number, ``hash``, ``size`` and ``is_long`` of each ``line`` that recurs, once per distinct row."""

    def measured(line: Column) -> Column:
        is_long = line.rlike(rf"\A(?:\s*+\S++){{{MAX_SHORT_LINE_WORDS + 1}}}")
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.octet_length(line).alias("size"),
            is_long.alias("is_long"),
        )

    numbered = F.posexplode(F.transform(F.split("text", "\n"), measured)).alias(
        "line", "measured"
    )
    lines = materialize(
        texts.select(*_ROW_KEY, numbered).select(*_ROW_KEY, "line", "measured.*")
    )
    place = F.xxhash64("chunk_row", "line")
    recurring = (
        lines.groupBy("hash")
        .agg((F.min(place) != F.max(place)).alias("recurs"))
        .filter("recurs")
    )
    return skew_join(lines, recurring, ["hash"], "left_semi").distinct()


def _chunks(lines: DataFrame, window: int, min_bytes: int) -> DataFrame:
    """The span and the fingerprint of each chunk that could be removed. All steps share one shuffle by row."""
    line, rolling = F.col("line"), F.col("rolling")
    in_row = Window.partitionBy(*_ROW_KEY).orderBy(line)
    in_run = Window.partitionBy(*_ROW_KEY, "run").orderBy(line)
    before, last = (F.lag(rolling, steps).over(in_run) for steps in (2, 1))
    # No cut leaves a single line at either end of a run.
    follows_cut = (
        (last < before) & (last <= rolling) & F.lead(line).over(in_run).isNotNull()
    )
    return (
        lines.withColumn("run", line - F.row_number().over(in_row))
        .withColumn(
            "rolling",
            _rolling_hash(
                [F.lag("hash", age, 0).over(in_run) for age in range(1, window)]
            ),
        )
        .withColumn("begins", last.isNull() | follows_cut)
        .withColumn("first_line", F.max(F.when(F.col("begins"), line)).over(in_run))
        .groupBy(*_POSITION_KEY)
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            (F.sum(F.col("size") + 1) - 1).alias("n_bytes"),
            F.bit_xor(F.xxhash64(line - F.col("first_line"), "hash")).alias(
                "fingerprint"
            ),
        )
        .filter((F.col("n_lines") > 1) & (F.col("n_bytes") >= min_bytes))
        .drop("n_bytes")
    )


def _rolling_hash(earlier: list[Column]) -> Column:
    """The cyclic polynomial hash of a line's ``hash`` and those of the ``earlier`` lines, nearest first."""
    rotated = (
        F.shiftleft(h, age).bitwiseOR(F.shiftrightunsigned(h, 64 - age))
        for age, h in enumerate(earlier, 1)
    )
    return reduce(lambda mixed, other: mixed.bitwiseXOR(other), rotated, F.col("hash"))


def _flag_undecided_lines(lines: DataFrame, removed: DataFrame) -> DataFrame:
    """The lines, marked ``undecided`` unless they lie in one of the ``removed`` chunks."""
    numbers = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    gone = removed.select(
        "chunk_row", F.explode(numbers).alias("line"), F.lit(False).alias("undecided")
    )
    return lines.join(gone.hint("merge"), ["chunk_row", "line"], "left").fillna(
        {"undecided": True}
    )


def _probes(lines: DataFrame, min_bytes: int) -> DataFrame:
    """The span and the fingerprint of each probe, and whether any of its lines is ``undecided``."""
    line, width = F.col("line"), F.col("size") + 1
    in_row = Window.partitionBy(*_ROW_KEY).orderBy(line)
    run = Window.partitionBy(*_ROW_KEY, "run")
    by_start = run.orderBy("start")
    by_end = run.orderBy("end")
    own = F.struct("line", "hash", "start", "end", "undecided")
    members = F.col("members")
    first = members[0]
    last = F.element_at(members, -1)

    def two_or_more(reach: str, *pair: Column | str) -> Column:
        return F.when(F.size(reach) > 1, F.col(reach)).otherwise(
            F.array_compact(F.array(*pair))
        )

    shortest = F.array(
        two_or_more("ahead", own, "next"),
        two_or_more("behind", "previous", own),
        F.array(own),
    )
    return (
        lines.withColumns(
            {
                "run": line - F.row_number().over(in_row),
                "end": F.sum(width).over(in_row),
            }
        )
        .withColumn("start", F.col("end") - width)
        .withColumns(
            {
                "ahead": F.collect_list(own).over(
                    by_start.rangeBetween(0, max(min_bytes, 0))
                ),
                "next": F.lead(own).over(by_start),
                "behind": F.collect_list(own).over(
                    by_end.rangeBetween(-max(min_bytes, 0), 0)
                ),
                "previous": F.lag(own).over(by_end),
            }
        )
        .select(*_ROW_KEY, "is_long", F.explode(shortest).alias("members"))
        .filter(
            ((F.size(members) > 1) | F.col("is_long"))
            & (last["end"] - first["start"] - 1 >= min_bytes)
        )
        .select(
            *_ROW_KEY,
            first["line"].alias("first_line"),
            F.size(members).alias("n_lines"),
            F.xxhash64(members["hash"]).alias("fingerprint"),
            F.array_contains(members["undecided"], True).alias("undecided"),
        )
        .distinct()
    )


def _find_candidate_spans(spans: DataFrame) -> DataFrame:
    """All spans of each fingerprint that has an ``undecided`` span after its first."""
    spans = materialize(spans)
    span = F.struct(*_SPAN_KEY)
    recurs = F.max(F.when(F.col("undecided"), span)) > F.min(span)
    recurring = (
        spans.groupBy("fingerprint").agg(recurs.alias("recurs")).filter("recurs")
    )
    return materialize(
        skew_join(spans, recurring, ["fingerprint"], "left_semi").select(*_SPAN_KEY)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """One span for each stretch of spans that overlap or touch."""
    first, end = F.col("first_line"), F.col("end")
    in_row = Window.partitionBy(*_ROW_KEY).orderBy(first, end)
    reached = F.max(end).over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("end", first + F.col("n_lines"))
        .withColumn("begins", F.coalesce(first > reached, F.lit(True)))
        .withColumn("first_line", F.max(F.when(F.col("begins"), first)).over(in_row))
        .groupBy(*_POSITION_KEY)
        .agg((F.max(end) - first).alias("n_lines"))
    )


def _group_spans_by_row(chunks: DataFrame) -> DataFrame:
    """The spans grow with the corpus, and the size of their files says little about that. They are never broadcast."""
    spans = F.sort_array(F.collect_list(F.struct("first_line", "n_lines")))
    return chunks.groupBy(*_ROW_KEY).agg(spans.alias("spans")).hint("merge")


def _extract_span_bytes(text: Column) -> Column:
    def occurrence(lines: Column, span: Column) -> Column:
        joined = _concat_lines(lines, span["first_line"], span["n_lines"])
        place = (span[name].alias(name) for name in ("first_line", "n_lines"))
        return F.struct(*place, joined.cast("binary").alias("bytes"))

    return bind(
        F.split(text, "\n"),
        lambda lines: F.transform("spans", lambda span: occurrence(lines, span)),
    )


def _remove_spans(text: Column) -> Column:
    def gap_before(lines: Column, place: Column) -> Column:
        previous = F.get("spans", place - 1)
        first = F.coalesce(previous["first_line"] + previous["n_lines"], F.lit(0))
        return _slice_lines(
            lines,
            first,
            F.coalesce(F.get("spans", place)["first_line"], F.size(lines)) - first,
        )

    places = F.sequence(F.lit(0), F.size("spans"))
    gaps = bind(
        F.split(text, "\n"),
        lambda lines: F.transform(places, lambda place: gap_before(lines, place)),
    )
    return F.array_join(F.flatten(gaps), "\n")


def _concat_lines(lines: Column, first: Column, count: Column) -> Column:
    return F.concat_ws("\n", _slice_lines(lines, first, count))


def _slice_lines(lines: Column, first: Column, count: Column) -> Column:
    """Like ``slice``, but that copies the whole array on every call, which is quadratic for a text of many lines."""
    return F.transform(
        F.array_repeat(first, count), lambda start, step: lines[start + step]
    )

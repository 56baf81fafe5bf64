"""Main text extraction from web pages using a minimum cut.

Each block of a page is a graph node. A classifier's log-odds that the block is content become its capacity to the
source, or to the sink if negative. Edges between adjacent blocks, and between blocks that share a parent element,
penalize differing labels. The maximum flow then gives the minimum-cost labelling of the whole page, so a short
line inside an article is kept and a long one inside a menu is dropped.

The classifier sums a markup score and a text feature score. The latter comes from a logistic regression trained
on blocks with explicit markup, which generalizes to pages without markup cues.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstrata.llm.columns import stash_columns, restore_columns
from chatstrata.llm.html_blocks import (
    APART,
    ARTICLE,
    FURNITURE,
    HEADER,
    LIKELY_CONTENT,
    UNMARKED,
    Block,
    parse_blocks,
)
from chatstrata.llm.texts import map_texts

# Order: intercept, log2 length, link density in tenths, sentence-end flag, heading flag. Also used to start training.
DEFAULT_WEIGHTS = (-7.0, 1.0, -0.5, 1.0, 1.5)

_MARKUP_LOG_ODDS = {
    UNMARKED: 0,
    LIKELY_CONTENT: 3,
    ARTICLE: 6,
    HEADER: -16,
    FURNITURE: -16,
    APART: -16,
}
# If the markup identifies a large enough share of a page's text as content, penalize the blocks outside it.
_OUTSIDE_ODDS, _FAIR_SHARE = -6, 0.15
# Cap the text score so that only link density can outweigh explicit markup.
_MAX_TEXT_ODDS, _MAX_LINK_ODDS = 4, 5
# Shorter blocks without links depend less on their own text features and more on their neighbours.
_FULL_CONFIDENCE_CHARS = 100
_NEIGHBOUR_ODDS, _SIBLING_ODDS = 3, 1
_CAPACITY_SCALE = 10

_PRIOR_STRENGTH = 10.0
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»)')


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 5000
) -> tuple[float, ...]:
    """Fit weights for ``extract_main_text`` on about ``sample_pages`` pages, sampled by ``page_id``.

    Article blocks are positive examples; blocks in menus, footers and similar regions are negative. Class weights
    are balanced. Returns ``DEFAULT_WEIGHTS`` if either class has no examples, as with an empty table.
    """

    def extract_labelled_features(batch: pa.Array) -> pa.Array:
        labels = {ARTICLE: 1, HEADER: 0, FURNITURE: 0, APART: 0}
        rows = [
            [
                [labels[block.region], *_extract_features(block)]
                for block in parse_blocks(page)
                if block.region in labels
            ]
            for page in batch.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    sample = pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < sample_pages
    )
    blocks = sample.select(
        map_texts("html", extract_labelled_features, "array<array<int>>").alias(
            "blocks"
        )
    )
    # Safe to collect: the features are a few small integers, so there are at most a few thousand distinct examples.
    example_counts = sorted(
        blocks.select(F.explode("blocks").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    )
    if len({example[0] for example, _ in example_counts}) < 2:
        return DEFAULT_WEIGHTS
    examples, counts = (
        np.array(column) for column in zip(*example_counts, strict=True)
    )
    totals = np.bincount(examples[:, 0], counts)
    return _fit_logistic_regression(
        examples[:, 1:], examples[:, 0], counts * totals.min() / totals[examples[:, 0]]
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``text``, the content blocks of the whole ``html`` joined by blank lines, and its length ``n_chars``.

    ``n_blocks`` and ``n_content_blocks`` count the parsed and retained blocks. Null or empty html and pages without
    content yield empty text. Ties between labellings are resolved by retaining the fewest blocks. Rows are processed
    independently, regardless of id or duplicates, and an empty table yields no rows. Other columns are preserved
    unless a result column has the same name.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([_extract_page(page, weights) for page in batch.to_pylist()])

    extracted = stash_columns(
        pages,
        main=map_texts(
            "html", extract_batch, "n_blocks long, n_content_blocks long, text string"
        ),
    )
    return restore_columns(
        extracted,
        pages,
        text=F.col("main.text"),
        n_chars=F.length("main.text").cast("long"),
        n_blocks=F.col("main.n_blocks"),
        n_content_blocks=F.col("main.n_content_blocks"),
    )


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of a minimum cut.

    ``terminal_capacities`` holds each node's capacity from the source, or its negated capacity to the sink, and
    ``edges`` are undirected. Each node sends its supply along shortest augmenting paths. Once it cannot reach any
    demand, no node reachable from it ever will, so those nodes join the source side and are never searched again.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    source_side: set[int] = set()
    for start in range(len(supply)):
        while supply[start] > 0 and start not in source_side:
            predecessors = {start: start}
            queue = deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and neighbour not in source_side
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment_path(predecessors, queue[0], supply, residual)
            else:
                source_side.update(predecessors)
    return source_side


def _augment_path(
    predecessors: dict[int, int],
    end: int,
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
    supply[start] -= flow
    supply[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow


def _extract_page(page: str, weights: Sequence[float]) -> dict[str, int | str]:
    blocks = parse_blocks(page)
    markup_log_odds = _get_markup_log_odds(blocks)
    capacities = [
        round(
            _CAPACITY_SCALE
            * (markup_log_odds[block.region] + _compute_text_log_odds(block, weights))
        )
        for block in blocks
    ]
    content = [
        blocks[i].text
        for i in sorted(
            find_min_cut_source_side(capacities, _build_smoothness_edges(blocks))
        )
    ]
    return {
        "n_blocks": len(blocks),
        "n_content_blocks": len(content),
        "text": "\n\n".join(content),
    }


def _get_markup_log_odds(blocks: Sequence[Block]) -> dict[int, int]:
    char_counts = dict.fromkeys(_MARKUP_LOG_ODDS, 0)
    for block in blocks:
        char_counts[block.region] += max(len(block.text) - block.link_chars, 0)
    threshold = _FAIR_SHARE * (
        char_counts[UNMARKED] + char_counts[LIKELY_CONTENT] + char_counts[ARTICLE]
    )
    content_region = next(
        (
            region
            for region in (ARTICLE, LIKELY_CONTENT)
            if char_counts[region] > threshold
        ),
        UNMARKED,
    )
    return _MARKUP_LOG_ODDS | dict.fromkeys(
        range(UNMARKED, content_region), _OUTSIDE_ODDS
    )


def _extract_features(block: Block) -> tuple[int, ...]:
    length = len(block.text)
    link_tenths = min(round(10 * block.link_chars / length), 10)
    return (
        1,
        length.bit_length(),
        link_tenths,
        int(block.text.endswith(_SENTENCE_TERMINATORS)),
        int(block.heading),
    )


def _compute_text_log_odds(block: Block, weights: Sequence[float]) -> float:
    log_odds = sum(
        weight * feature
        for weight, feature in zip(weights, _extract_features(block), strict=True)
    )
    link_density = 0 if block.heading else min(block.link_chars / len(block.text), 1)
    confidence = max(
        min(len(block.text) / _FULL_CONFIDENCE_CHARS, 1) ** 0.5, link_density
    )
    return confidence * min(
        max(log_odds, -_MAX_TEXT_ODDS - _MAX_LINK_ODDS * link_density), _MAX_TEXT_ODDS
    )


def _build_smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block, weighted by tree proximity, and to its previous sibling.

    Edges only connect blocks in the same markup region, so they skip over an advert between two paragraphs.
    """
    last_sibling: dict[tuple[int, int], int] = {}
    for index, block in enumerate(blocks):
        if index and blocks[index - 1].region == block.region:
            yield index - 1, index, _CAPACITY_SCALE * _NEIGHBOUR_ODDS // max(
                block.distance, 2
            )
        sibling_key = block.container, block.region
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, _CAPACITY_SCALE * _SIBLING_ODDS
        last_sibling[sibling_key] = index


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Return the maximum a posteriori (MAP) weights under a Gaussian prior centred on the defaults.

    Steps use a fixed bound on the Hessian (Böhning and Lindsay, 1988), so unlike Newton steps they cannot overshoot.
    """
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _PRIOR_STRENGTH * np.eye(len(DEFAULT_WEIGHTS))
    weights, step = np.array(DEFAULT_WEIGHTS), np.inf
    while np.abs(step).max() > 1e-5:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (
            sample_weights * (labels - predicted)
        ) - _PRIOR_STRENGTH * (weights - DEFAULT_WEIGHTS)
        step = np.linalg.solve(hessian_bound, gradient)
        weights += step
    return tuple(weights.round(3).tolist())

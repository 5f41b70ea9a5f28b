"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line ratios are smoothed with a Gaussian kernel and split into a high and a low cluster. The
high-ratio lines locate the content. Their entire enclosing element is extracted, so that an article
keeps its headings and short paragraphs.

Link text is excluded from the ratios, as is anything the markup identifies as boilerplate, such as menus,
ads and comments: ratios alone cannot distinguish user comments from article text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from exportlake.llm import columns
from exportlake.llm.html_lines import HEADING_TAGS, Container, Line, extract_lines
from exportlake.llm.workers import prepare_workers

_SIGMA, _RADIUS = 1.0, 3
_GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / _SIGMA) ** 2)
_WEIGHT_OUTSIDE_DECLARED_MAIN = 0.1
_MENU_LINK_DENSITY = 0.6
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply `main_text` to `html` without a shuffle, returning `page_id`, `url`, `text` and `n_chars`.

    Null or empty HTML and pages without content produce empty text. Long and malformed pages are parsed in
    full. Each input row produces one output row, including duplicates and rows with a null id or URL. Other
    columns are ignored, and empty input produces empty output.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    extracted = pages.select(
        "page_id", "url", main_text_udf(columns.readable_text("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return a page's main content, one block per line.

    Character references are decoded and whitespace is collapsed. If regions tie, the first is selected.
    """
    lines = extract_lines(html)
    weighted_chars = np.array([_weighted_char_count(line) for line in lines])
    if not weighted_chars.any():
        return ""
    ratios = weighted_chars / [max(line.tags, 1) for line in lines]
    smoothed = np.convolve(ratios, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        _RADIUS:-_RADIUS
    ]
    is_dense = smoothed >= _cluster_threshold(smoothed[weighted_chars > 0])
    region = _find_main_region(lines, weighted_chars * is_dense)
    return "\n".join(
        lines[line_idx].text for line_idx in region if weighted_chars[line_idx]
    )


def _weighted_char_count(line: Line) -> float:
    """Return a line's weighted count of non-link characters, which is 0 only for menus and other boilerplate."""
    is_menu = (
        line.link_chars > _MENU_LINK_DENSITY * len(line.text)
        and line.block not in _PROSE_TAGS
    )
    if is_menu or line.is_furniture:
        return 0.0
    char_count = max(len(line.text) - line.link_chars, 1)
    return (
        char_count
        if line.is_declared_main
        else char_count * _WEIGHT_OUTSIDE_DECLARED_MAIN
    )


def _cluster_threshold(ratios: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the low centroid fixed at zero."""
    high_cluster = ratios
    while len(
        next_cluster := high_cluster[high_cluster >= high_cluster.mean() / 2]
    ) < len(high_cluster):
        high_cluster = next_cluster
    return high_cluster.min()


def _find_main_region(lines: list[Line], dense_chars: np.ndarray) -> Sequence[int]:
    """Return the line indices of the container with the most dense text and siblings of the same tag and class."""
    scores = Counter()
    for line, char_count in compress(zip(lines, dense_chars, strict=True), dense_chars):
        scores[_find_enclosing_container(line)] += char_count
    best = max(scores, key=scores.get)
    if best.parent is None:
        return _find_dense_text_runs(lines, dense_chars)

    tag, classes = best.kind
    if classes:
        selected = [
            container
            for container in scores
            if (container.kind, container.parent) == (best.kind, best.parent)
        ]
    else:
        selected = [best.parent if tag == "section" and best.parent.parent else best]
    start = min(container.first for container in selected)
    end = max(container.end for container in selected)
    has_title_before = (
        start > 0 and lines[start - 1].block == "h1" and lines[start].block != "h1"
    )
    return range(start - has_title_before, end)


def _find_enclosing_container(line: Line) -> Container:
    """Return the line's enclosing article, or else the nearest container that is not a single-line wrapper."""
    container = line.container
    if container.article:
        return container.article
    is_wrapper = (
        container.end - container.first == 1 and line.block == container.kind[0]
    )
    return (
        container.parent
        if is_wrapper and container.parent and container.parent.parent
        else container
    )


def _find_dense_text_runs(lines: list[Line], dense_chars: np.ndarray) -> list[int]:
    """Return the line indices of runs containing dense text, for content directly in the page body.

    Runs end at boilerplate lines and at containers without dense text.
    """
    dense_containers = {line.container for line in compress(lines, dense_chars)}

    def is_content_line(line_idx: int) -> bool:
        return (
            lines[line_idx].container in dense_containers
            and _weighted_char_count(lines[line_idx]) > 0
        )

    runs = (list(run) for _, run in groupby(range(len(lines)), is_content_line))
    return [line_idx for run in runs if dense_chars[run].any() for line_idx in run]

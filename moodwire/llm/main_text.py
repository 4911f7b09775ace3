"""Extract the main text of web pages using Content Extraction via Tag Ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's text-to-tag ratio. Link text does not count, nor do lines marked up as boilerplate such as
   menus, adverts and comments.
2. Smooth the ratios with a Gaussian kernel, so that dense neighbours raise a line's score.
3. Find a per-page threshold between sparse and dense lines with 2-means clustering.
4. Select the region with the most dense text, and every region with a dense line in the same <main> (or else the same
   parent). Other regions need a minimum share of its dense text. Regions are kept whole, including their short lines.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from moodwire import runtime
from moodwire.llm import blocks
from moodwire.llm.html_lines import Line, extract_lines

SIGMA_LINES = 1.0

# Weight applied to the ratios of lines outside the page's <article> or <main>, if it has one.
_OUTSIDE_LANDMARK_WEIGHT = 0.1
# A region outside the best region's scope needs this fraction of the best region's dense text to count as content.
_MIN_REGION_SHARE = 0.3
_MAX_CLUSTERING_STEPS = 20


def smooth(values: np.ndarray, sigma: float = SIGMA_LINES) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means boundary with one centroid fixed at zero, so that a content-only page is not split."""
    threshold = values.mean() / 2
    for _ in range(_MAX_CLUSTERING_STEPS):
        threshold, previous = values[values >= threshold].mean() / 2, threshold
        if threshold == previous:
            break
    return threshold


def select_content_lines(lines: list[Line], sigma: float = SIGMA_LINES) -> list[Line]:
    """Return the lines of the content regions in document order."""
    n_chars = np.array(
        [
            0 if line.is_furniture else len(line.text) - line.n_link_chars
            for line in lines
        ]
    )
    if not n_chars.any():
        return []
    landmarks = np.array([line.landmark for line in lines])
    weights = np.where(
        landmarks < landmarks[n_chars > 0].max(), _OUTSIDE_LANDMARK_WEIGHT, 1
    )
    ratios = smooth(
        weights * np.log1p(n_chars / np.array([max(line.n_tags, 1) for line in lines])),
        sigma,
    )
    text_indices = np.flatnonzero(n_chars)
    dense_indices = text_indices[
        ratios[text_indices] >= cluster_threshold(ratios[text_indices])
    ]

    landmark = landmarks[dense_indices].max()
    dense_chars = Counter()
    for i in dense_indices[landmarks[dense_indices] == landmark]:
        dense_chars[lines[i].region] += n_chars[i]
    best_region, max_chars = dense_chars.most_common(1)[0]
    in_scope = _regions_in_scope(lines, best_region)
    content_regions = {
        region
        for region, size in dense_chars.items()
        if region in in_scope or size >= _MIN_REGION_SHARE * max_chars
    }
    content_indices = [
        i for i, line in enumerate(lines) if line.region in content_regions
    ]
    first = content_indices[0]
    while first and lines[first - 1].is_heading and not lines[first - 1].n_link_chars:
        first -= 1
    return [
        line
        for line in lines[first : content_indices[-1] + 1]
        if line.landmark == landmark and _is_prose(line)
    ]


def _regions_in_scope(lines: list[Line], region: int) -> set[int]:
    """Return the regions within a region's enclosing <main>, falling back to its parent container.

    At page level, no element separates content from site boilerplate, so the nearest link lists act as boundaries.
    """
    line_indices = [i for i, line in enumerate(lines) if line.region == region]
    first, last, depth = (
        line_indices[0],
        line_indices[-1],
        max(lines[i].scope_depth for i in line_indices),
    )
    while first and (
        lines[first].shared_depth >= depth
        if depth
        else not _is_link_list(lines[first - 1])
    ):
        first -= 1
    for line in lines[last + 1 :]:
        if line.shared_depth < depth if depth else _is_link_list(line):
            break
        last += 1
    return {line.region for line in lines[first : last + 1]}


def _is_link_list(line: Line) -> bool:
    return 2 * line.n_link_chars > len(line.text) and not (
        line.is_heading or line.is_paragraph
    )


def _is_prose(line: Line) -> bool:
    return not (line.is_furniture or _is_link_list(line))


def main_text(html: Column | str, sigma: float = SIGMA_LINES) -> Column:
    """Return a page's content blocks joined by blank lines, or an empty string if it is null or has no content."""

    def extract(pages: pa.Array) -> pa.Array:
        lines_per_page = (
            select_content_lines(extract_lines(page), sigma)
            for page in pages.to_pylist()
        )
        return pa.array(
            ["\n\n".join(line.text for line in lines) for lines in lines_per_page],
            pa.string(),
        )

    return blocks.map_texts(html, extract, "string")


def extract_main_text(pages: DataFrame, sigma: float = SIGMA_LINES) -> DataFrame:
    """Extract the main ``text`` and its length ``n_chars`` for each row of ``page_id``, ``url`` and ``html``.

    Malformed HTML is parsed on a best-effort basis; as in a browser, unterminated tags and comments are dropped.
    Duplicate rows each produce an output row, and null ids and URLs are passed through.
    """
    pages = runtime.spread(pages.select("page_id", "url", "html"))
    texts = pages.select("page_id", "url", main_text("html", sigma).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))

"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

Each line is scored by its characters per tag. The scores are smoothed with a Gaussian kernel, which raises the score
of a short line between paragraphs, and split into two clusters by a threshold. Lines in the upper cluster identify
the content regions. These regions are then expanded to the boundaries of their containing elements, because a
threshold alone would drop the headline and short closing lines.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeway.llm.corpus import annotate, map_text_batches
from lakeway.llm.html_blocks import Element, Line, parse_html_lines

SMOOTHING_SIGMA = 1.0
# Outside paragraphs and headings, lines with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.8

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements that are part of a larger text and never form a region of their own.
_CONTENT_PART_TAGS = _PROSE_TAGS | frozenset(
    "caption dd dl dt figcaption figure header hgroup li ol ul".split()
)


def extract_main_text(
    pages: DataFrame, html: str = "html", smoothing: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    The remaining blocks are joined with a space in document order. ``smoothing`` is the kernel's standard deviation.

    Null pages and pages without main text produce an empty string. Pages are parsed in full, even if long or
    malformed, and text that spans several containers is preserved. Rows are processed independently, so duplicate
    rows get identical results. Existing columns with the output names are overwritten; others are preserved.
    """
    return annotate(
        pages,
        map_text_batches(
            partial(_extract_batch, smoothing), "text string, n_chars bigint", html
        ),
    )


def _extract_batch(smoothing: float, pages: pa.Array) -> dict:
    texts = [
        extract_page_text(page.decode(errors="replace"), smoothing)
        for page in pages.cast(pa.binary()).to_pylist()
    ]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def extract_page_text(html: str, smoothing: float = SMOOTHING_SIGMA) -> str:
    """Extract the main text of a single page."""
    lines, elements = parse_html_lines(html)
    is_boilerplate = _boilerplate_mask(elements)
    candidate_mask = [
        not is_boilerplate[line.element] and not _is_navigation(line, elements)
        for line in lines
    ]
    if not any(candidate_mask):
        return ""
    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 1) for line in lines])
        * candidate_mask
    )
    ratios = np.log1p(char_counts / np.array([max(line.tags, 1) for line in lines]))
    smoothed = gaussian_smooth(ratios, smoothing) * candidate_mask
    threshold = cluster_threshold(smoothed)
    region_mask = _content_region_mask(
        lines, elements, char_counts * (smoothed >= threshold), ratios >= threshold
    )
    return " ".join(
        line.text
        for line, is_candidate, in_region in zip(lines, candidate_mask, region_mask)
        if is_candidate and in_region
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split with the lower centroid fixed at zero.

    Fixing that centroid prevents a page that is all content from being split in the middle.
    """
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)
    return descending[explained.argmax()]


def _is_navigation(line: Line, elements: list[Element]) -> bool:
    return (
        line.link_chars > MAX_LINK_DENSITY * len(line.text)
        and elements[line.element].tag not in _PROSE_TAGS
    )


def _boilerplate_mask(elements: list[Element]) -> list[bool]:
    """Return a mask of the elements that are part of the page's boilerplate.

    Wrappers around the main element or an article's headline are exempt even if their markup suggests boilerplate,
    such as a form around the whole page. An article's own header is still boilerplate, except for that headline.
    """
    enclosing_article = [0]
    wrappers = {0}
    headlines = set()
    for index, element in enumerate(elements[1:], 1):
        enclosing_article.append(
            index if element.tag == "article" else enclosing_article[element.parent]
        )
        is_headline = element.tag == "h1" and enclosing_article[index] and not headlines
        if is_headline:
            headlines.add(index)
        if is_headline or element.tag == "main":
            ancestor = enclosing_article[index] if is_headline else index
            while ancestor not in wrappers:
                wrappers.add(ancestor)
                ancestor = elements[ancestor].parent
    mask = [False]
    for index, element in enumerate(elements[1:], 1):
        is_exempt = index in wrappers or index in headlines
        mask.append(not is_exempt and (element.furniture or mask[element.parent]))
    return mask


def _content_region_mask(
    lines: list[Line],
    elements: list[Element],
    content_chars: np.ndarray,
    dense_mask: np.ndarray,
) -> list[bool]:
    """Return a mask of the lines that fall within a content region.

    A region is either an article or all containers with the same parent, tag and classes. Containers without classes
    are grouped only if each has content. Bare text that is not in ``dense_mask``, such as a label between two
    sections, gets its score from neighbouring lines and does not add a region. If no region has a headline, the last
    headline before the highest-scoring region is included.
    """
    containers = [0]
    for index, element in enumerate(elements[1:], 1):
        outer = containers[element.parent]
        containers.append(
            outer
            if element.tag in _CONTENT_PART_TAGS or elements[outer].tag == "article"
            else index
        )

    def region_key(index: int) -> tuple[int, str, str]:
        return elements[index].parent, elements[index].tag, elements[index].classes

    scores: Counter[tuple[int, str, str]] = Counter()
    for line, n_chars in zip(lines, content_chars.tolist()):
        scores[region_key(containers[line.element])] += n_chars
    content_containers = {
        containers[line.element]
        for line, n_chars in zip(lines, content_chars)
        if n_chars
    }
    # Prefer an explicit article element with content, even if another region is longer.
    best_region = max(
        scores,
        key=lambda region: (
            region[1] == "article" and scores[region] > 0,
            scores[region],
        ),
    )
    regions = {best_region} | {
        region_key(containers[line.element])
        for line, n_chars, is_dense in zip(lines, content_chars, dense_mask)
        if n_chars and (is_dense or elements[line.element].tag in _CONTENT_PART_TAGS)
    }
    if best_region[1] == "article":
        regions = {region for region in regions if region[1] == "article"}

    # An ancestor of the best region may span the whole page, so include its own lines without expanding it.
    ancestors, ancestor = {0}, best_region[0]
    while ancestor > 0:
        ancestors.add(ancestor)
        ancestor = elements[ancestor].parent
    selected, expanded, in_best = [], [], []
    for index, element in enumerate(elements):
        selected.append(
            region_key(index) in regions
            and (index in content_containers or bool(element.classes))
        )
        in_best.append(
            selected[-1]
            and region_key(index) == best_region
            or index > 0
            and in_best[element.parent]
        )
        expanded.append(
            in_best[-1]
            or selected[-1]
            and index not in ancestors
            or index > 0
            and expanded[element.parent]
        )
    mask = [
        expanded[line.element] or selected[containers[line.element]] for line in lines
    ]
    headlines = [
        i for i, line in enumerate(lines) if elements[line.element].tag == "h1"
    ]
    start = [in_best[line.element] for line in lines].index(True)
    if not any(mask[i] for i in headlines) and (
        preceding_headlines := [i for i in headlines if i < start]
    ):
        mask[preceding_headlines[-1]] = True
    return mask

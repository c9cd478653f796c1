"""Extract the main article text from web pages using text-to-tag ratios.

An event-based parser splits a page into lines, one per text block, without building a DOM tree.
Prose has a high text-to-tag ratio and menus have a low one. The ratios are smoothed with a Gaussian
kernel and clustered into content and non-content (Weninger, Hsu and Han, 2010). The entire region
around the content lines is then retained, so that short paragraphs and headings are not lost.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from gleanery.functions.arrow import nondeterministic_batch_udf, limit_arrow_batch_size
from gleanery.llm.html_lines import Block, Page
from gleanery.llm.tables import sanitize_text_column

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(\d+\ )?(reader\S*\ )?(comments|kommentare|commentaires|comentarios)(\ \(\d+\))?:?
    |\d+\ (comment|reply|replies|responses?)|leave\ a\ (comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)

_HEADING_LEVELS = range(1, 7)
_MIN_MENU_LINES = 2
_MAX_TITLE_DISTANCE = 3
# Multiplier for text marked as main content, applied again if its container has the title.
_HINT_WEIGHT = 5


def extract_main_text(
    pages_df: DataFrame, html_column: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a `text` column with each page's article, one block per line, in document order.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded and whitespace within a block is collapsed to a single space.
    `sigma` is the standard deviation of the smoothing kernel, in lines.

    Null or empty pages and pages without an article produce an empty string. Malformed markup is
    parsed on a best-effort basis. Each row is processed independently and in full, so duplicates
    are preserved and empty input returns no rows. Ties between regions go to the first one. An
    existing `text` column is overwritten.
    """

    def extract_text(html: str) -> str:
        return extract_page_text(html, sigma)

    limit_arrow_batch_size(pages_df.sparkSession)
    return pages_df.withColumn(
        "text",
        nondeterministic_batch_udf(extract_text, StringType())(
            sanitize_text_column(html_column)
        ),
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    weights, title_indices = _markup_hints(page)
    weighted_chars = weights * [line.plain_chars for line in page.lines]
    if not weighted_chars.any():
        return ""
    ratios = weighted_chars / [line.tags for line in page.lines]
    smoothed = np.where(ratios > 0, gaussian_smooth(ratios, sigma), 0)
    region = _find_content_region(
        page, weighted_chars * (smoothed >= content_threshold(smoothed)), title_indices
    )
    lines = (page.lines[idx] for idx in region if weights[idx])
    return "\n".join(line.text for line in lines if line.level or not line.is_links)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def content_threshold(values: np.ndarray) -> float:
    """Return the threshold between two ratio clusters, with the lower centroid fixed at zero."""
    threshold, previous = values.max() / 2, np.inf
    while threshold < previous:
        threshold, previous = values[values >= threshold].mean() / 2, threshold
    return previous


def _markup_hints(page: Page) -> tuple[np.ndarray, list[int]]:
    """Return per-line weights and the indices of candidate title lines.

    Boilerplate gets zero weight. Lines whose markup suggests main content get a higher weight.
    """
    n_lines = len(page.lines)
    levels = np.array([line.level for line in page.lines], int)
    is_links = np.array([line.is_links for line in page.lines], bool)
    is_nested = np.array([not line.holder.is_root for line in page.lines], bool)
    is_main = (
        _count_span_coverage(
            (block.span for block in page.blocks if block.is_main), n_lines
        )
        > 0
    )
    matches_title = _match_page_title(page)
    # A link-only h1 is usually the site name.
    is_title = matches_title | ((levels == 1) & (is_main | ~is_links))

    boilerplate = _find_boilerplate_blocks(
        page, is_title, matches_title if matches_title.any() else is_title
    )
    excluded_spans = [
        *(block.span for block in boilerplate),
        *_find_comment_and_link_sections(page, is_title, is_links),
    ]
    header_spans = (block.span for block in boilerplate if block.is_header)
    # Exempt likely titles from header removal, since the article's own header contains its title.
    is_exempt = (is_main & (levels > 0) & (levels <= 2)) | (matches_title & is_nested)
    is_included = (
        _count_span_coverage(excluded_spans, n_lines)
        == _count_span_coverage(header_spans, n_lines) * is_exempt
    )

    title_indices = np.flatnonzero(is_title & is_included).tolist()
    title_blocks = {page.lines[idx].holder for idx in title_indices}
    title_blocks |= _find_inner_containers(page, title_blocks)
    in_title_block = np.array([line.holder in title_blocks for line in page.lines], int)
    return is_included * _HINT_WEIGHT ** (is_main + in_title_block), title_indices


def _match_page_title(page: Page) -> np.ndarray:
    """Return a line mask for the longest heading matching at least a third of the page title."""
    headings = (line.text for line in page.lines if line.level)
    matches = (
        text
        for text in headings
        if 3 * len(text) >= len(page.title) and text in page.title
    )
    longest = max(matches, key=len, default=None)
    return np.array([line.level and line.text == longest for line in page.lines], bool)


def _find_boilerplate_blocks(
    page: Page, is_title: np.ndarray, is_best_title: np.ndarray
) -> list[Block]:
    """Return the boilerplate blocks, excluding false positives that wrap the article."""
    cum_chars = np.cumsum([0, *(line.plain_chars for line in page.lines)])
    cum_titles = np.cumsum([0, *is_title])
    cum_best_titles = np.cumsum([0, *is_best_title])

    def sum_in_block(prefix_sums: np.ndarray, block: Block) -> int:
        return prefix_sums[block.end] - prefix_sums[block.first]

    candidates = (
        block
        for block in page.blocks
        if block.is_main and sum_in_block(cum_best_titles, block)
    )
    main_block = max(
        candidates, key=lambda block: sum_in_block(cum_chars, block), default=None
    )

    def wraps_article(block: Block) -> bool:
        if (block.is_main and sum_in_block(cum_best_titles, block)) or (
            main_block and block.holds(main_block)
        ):
            return block.tag not in ("aside", "footer", "nav")
        has_most_text = 2 * sum_in_block(cum_chars, block) > cum_chars[-1]
        return (
            has_most_text
            and sum_in_block(cum_titles, block) > 0
            and len(block.span) > _MAX_TITLE_DISTANCE
        )

    return [
        block
        for block in page.blocks
        if block.is_furniture and not wraps_article(block)
    ]


def _find_comment_and_link_sections(
    page: Page, is_title: np.ndarray, is_links: np.ndarray
) -> Iterator[range]:
    """Yield the line ranges of comment sections and link-only sections, including headings."""
    cum_links = np.cumsum([0, *is_links])
    next_heading = dict.fromkeys(_HEADING_LEVELS, len(page.lines))
    for idx in reversed([idx for idx, line in enumerate(page.lines) if line.level]):
        heading = page.lines[idx]
        ends = (next_heading[level] for level in _HEADING_LEVELS[: heading.level])
        end = min(page.blocks[heading.block.parent].end, *ends)
        next_heading[heading.level] = idx
        is_menu = (
            cum_links[end] - cum_links[idx + 1] == end - idx - 1 >= _MIN_MENU_LINES
        )
        if not is_title[idx] and (is_menu or _COMMENTS_HEADING.fullmatch(heading.text)):
            yield range(idx, end)


def _find_inner_containers(page: Page, title_blocks: set[Block]) -> set[Block]:
    """Return child containers of the `title_blocks` that have at most one direct paragraph."""
    paragraph_counts = Counter(line.holder for line in page.lines if not line.level)
    wrappers = {
        block
        for block in title_blocks
        if paragraph_counts[block] <= 1 and not block.is_root
    }
    return {
        block
        for block in paragraph_counts
        if page.around(block) in wrappers and not block.is_main
    }


def _count_span_coverage(spans: Iterable[range], n_lines: int) -> np.ndarray:
    """Count the spans that cover each line."""
    deltas = np.zeros(n_lines + 1, int)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return deltas.cumsum()[:-1]


def _find_content_region(
    page: Page, content_chars: np.ndarray, title_indices: list[int]
) -> Sequence[int]:
    """Return the line indices of the top-scoring block, its continuation blocks and its title."""
    scores = Counter()
    for idx in np.flatnonzero(content_chars):
        scores[page.lines[idx].holder] += content_chars[idx]
    best_block = max(scores, key=scores.get)
    title_idx = max(
        (idx for idx in title_indices if idx < best_block.end), default=None
    )
    containers = {best_block} | _find_continuation_blocks(
        page,
        best_block,
        scores,
        title_idx is not None and title_idx >= best_block.first,
    )

    if title_idx is not None and _is_title_for(page, title_idx, best_block):
        # The article may be split into sections after the title, such as a lead and chapters.
        title_block = page.lines[title_idx].holder
        sections = (
            containers | _find_inner_containers(page, {title_block})
        ).intersection(scores) - {title_block}
        similar_blocks = (
            block
            for block in _find_similar_blocks(page, sections)
            if block.classes or block in scores
        )
        containers |= {
            block for block in similar_blocks if not _has_menu(page, block.span)
        }
        region = _line_span(page, containers | {title_block}.intersection(scores))
        return range(min(title_idx, region.start), region.stop)
    region = _line_span(page, containers)
    has_nearby_title = (
        title_idx is not None and 0 < region.start - title_idx <= _MAX_TITLE_DISTANCE
    )
    return [title_idx, *region] if has_nearby_title else region


def _find_continuation_blocks(
    page: Page, best_block: Block, scores: Counter, has_title: bool
) -> set[Block]:
    """Return similar siblings of the top-scoring block that continue its text."""
    parent = page.blocks[best_block.parent]
    is_paragraph = len(best_block.span) == 1
    if not (
        best_block.classes
        or is_paragraph
        or (best_block.tag == "article" and not has_title)
    ):
        return set()
    # When each paragraph has its own container, short paragraphs count as content too.
    parent_lines = page.lines[parent.first : parent.end]
    is_prose = (
        is_paragraph
        and not parent.is_root
        and not any(line.is_links for line in parent_lines)
    )
    return {
        block
        for block in _find_similar_blocks(page, {best_block})
        if is_prose or block in scores
    }


def _is_title_for(page: Page, title_idx: int, block: Block) -> bool:
    """Return whether the title is in `block` or a non-root ancestor, with no menu in between."""
    title_block = page.lines[title_idx].holder
    contains_block = not title_block.is_root and title_block.holds(block)
    return contains_block and not _has_menu(page, range(title_idx + 1, block.first))


def _has_menu(page: Page, span: range) -> bool:
    return sum(page.lines[idx].is_links for idx in span) >= _MIN_MENU_LINES


def _find_similar_blocks(page: Page, reference_blocks: set[Block]) -> Iterator[Block]:
    match_keys = {(ref.tag, ref.classes, ref.parent) for ref in reference_blocks}
    return (
        block
        for block in page.blocks
        if (block.tag, block.classes, block.parent) in match_keys
    )


def _line_span(page: Page, containers: set[Block]) -> range:
    """Return the range spanning all lines directly in `containers` or in their table cells."""
    non_root_blocks = {block for block in containers if not block.is_root}
    line_indices = [
        idx
        for idx, line in enumerate(page.lines)
        if line.holder in containers
        or (line.holder.tag == "td" and page.around(line.holder) in non_root_blocks)
    ]
    return range(line_indices[0], line_indices[-1] + 1)

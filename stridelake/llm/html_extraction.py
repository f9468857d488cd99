"""Extract the main text of web pages using text-to-tag ratios.

Each line is scored by its text-to-tag ratio. The ratios are smoothed with a Gaussian kernel and split into two
clusters, and lines above the threshold between them are classified as content (Weninger, Hsu and Han,
"CETR: content extraction via tag ratios", 2010). Ratios alone cannot distinguish an article from a long comment,
or a two-word paragraph from a button. Lines marked up as boilerplate therefore score zero, and the content
lines are used to select a region of the page, which is extracted in full along with adjacent text.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, compress, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.llm.batches import Columns, columns_of, map_batches
from stridelake.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)

# Link density at or above which a list item or non-prose line is treated as a menu entry.
MENU_LINK_SHARE = 0.8
# Score multiplier for text directly after the headline, applied again if its container includes the headline.
HEADLINE_WEIGHT = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return page_id, url, text and n_chars (in code points) for each row of `pages` (page_id, url, html).

    The text contains the article's blocks in document order, one per line; `<br>` ends a block. Menus, headers,
    footers, sidebars, notices, ads, forms and comments are removed. Null html or a page without an article yields
    an empty string. Malformed HTML is parsed on a best-effort basis. Duplicate rows are preserved, and no shuffle
    is required. `sigma` is the standard deviation of the smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be above 0, got {sigma}")

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return columns_of(batch) | {
            "text": [main_text(html, sigma) for html in batch["html"].to_pylist()]
        }

    raw = pages.select(
        *named(
            page_id="bigint(page_id)",
            url="string(url)",
            html="coalesce(string(html), '')",
        )
    )
    texts = map_batches(raw, extract_batch, "page_id bigint, url string, text string")
    return texts.select("*", *named(n_chars="bigint(length(text))"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = parse_lines(html)
    eligible = _flag_eligible_lines(lines)
    if not any(eligible):
        return ""
    ratios = [
        (len(line.text) - line.link_chars + 1) / max(line.n_tags, 1) for line in lines
    ]
    # Use a log scale so that one very long paragraph does not push the others into the lower cluster.
    unsmoothed = np.log1p(ratios) * eligible
    density = smooth(unsmoothed, sigma)
    threshold = min(cluster_threshold(density), density[eligible].max())
    region = _select_content_region(
        lines,
        eligible,
        ((density >= threshold) & eligible).tolist(),
        (unsmoothed >= threshold).tolist(),
    )
    return "\n".join(lines[i].text for i in region if eligible[i])


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    mean_diff = (prefix_sums[-1] - prefix_sums[:-1]) / n_lower[::-1] - prefix_sums[
        :-1
    ] / n_lower
    return sorted_values[1 + np.argmax(n_lower * n_lower[::-1] * mean_diff**2)]


def _flag_eligible_lines(lines: Sequence[Line]) -> list[bool]:
    """Flag the lines that could be article content based on their markup."""
    cumulative_chars = list(accumulate((len(line.text) for line in lines), initial=0))
    cumulative_main_lines = list(
        accumulate(
            (line.is_headline or line.block.in_main for line in lines), initial=0
        )
    )

    def is_page_wrapper(element: Element) -> bool:
        start = element.first_line
        stop = element.stop_line
        has_most_text = (
            2 * (cumulative_chars[stop] - cumulative_chars[start])
            > cumulative_chars[-1]
        )
        return (
            has_most_text
            and not element.in_main
            and cumulative_main_lines[stop] > cumulative_main_lines[start]
        )

    def is_eligible(line: Line) -> bool:
        block = line.block
        is_in_content = block.in_main or block.container.tag == "article"
        if (
            line.is_headline
            and (line.in_title or is_in_content)
            and block.furniture in (None, "header")
        ):
            return True
        if block.furniture or block.suspect and not is_page_wrapper(block.suspect):
            return False
        return (
            block.tag in PROSE_TAGS
            and block.tag != "li"
            or line.link_chars < MENU_LINK_SHARE * len(line.text)
        )

    eligible = list(map(is_eligible, lines))
    eligible = _restrict_to_declared_content(
        lines, eligible, [line.block.in_main for line in lines]
    )
    return _restrict_to_declared_content(
        lines, eligible, [line.block.container.tag == "article" for line in lines]
    )


def _restrict_to_declared_content(
    lines: Sequence[Line], eligible: list[bool], declared: Sequence[bool]
) -> list[bool]:
    """Restrict eligible lines to any declared content, unless both the headline and most text are outside it."""
    char_counts = Counter()
    headline_counts = Counter()
    for line, is_declared in compress(zip(lines, declared), eligible):
        char_counts[is_declared] += len(line.text)
        headline_counts[is_declared] += line.is_headline
    if (
        not char_counts[True]
        or char_counts[False] > char_counts[True]
        and headline_counts[False]
        and not headline_counts[True]
    ):
        return eligible
    return [
        is_eligible and is_declared
        for is_eligible, is_declared in zip(eligible, declared)
    ]


def _select_content_region(
    lines: Sequence[Line],
    eligible: Sequence[bool],
    dense_mask: Sequence[bool],
    long_mask: Sequence[bool],
) -> list[int]:
    """Return line indices for the headline, the container with the most dense text, and any adjacent text.

    `dense_mask` flags lines that reach the cluster threshold after smoothing, and `long_mask` before smoothing.
    """
    eligible_indices = list(compress(range(len(lines)), eligible))
    headline_indices = [i for i in eligible_indices if lines[i].is_headline]
    containers = _find_line_containers(lines, headline_indices)
    containers_after_headline = {
        containers[j] for i, j in pairwise(eligible_indices) if lines[i].is_headline
    }

    scores: Counter[Element] = Counter()
    for i in eligible_indices:
        container, line = containers[i], lines[i]
        weight = (
            HEADLINE_WEIGHT ** (1 + _contains_any_line(container, headline_indices))
            if container in containers_after_headline
            else dense_mask[i]
        )
        scores[container] += (1 if line.is_headline else weight) * (
            len(line.text) - line.link_chars + 1
        )
    best = max(scores, key=scores.get)

    selected = [
        i
        for i in eligible_indices
        if containers[i] is best or _is_continuation(containers[i], best)
    ]
    if best.tag != "article" and any(
        dense_mask[i] and lines[i].block.tag == "p" for i in selected
    ):
        # Bare text around the paragraphs is boilerplate, and a trailing heading belongs to the next section.
        selected = [
            i for i in selected if lines[i].block.tag in PROSE_TAGS | {"td", "th"}
        ]
        while (
            lines[selected[-1]].block.tag in HEADING_TAGS
            and selected[-1] + 1 < best.stop_line
        ):
            selected.pop()
    nearby_headlines = [
        i
        for i in headline_indices
        if (best.parent or best).first_line <= i <= selected[-1]
    ]
    in_scope_headlines = [
        i
        for i in headline_indices
        if i <= selected[-1] < _find_headline_container(lines[i]).stop_line
    ]
    if in_scope_headlines and best.tag != "article":
        is_body_text = [
            line.block.tag not in HEADING_TAGS
            and (is_long or is_dense and line.block.tag == "p")
            for line, is_dense, is_long in zip(lines, dense_mask, long_mask)
        ]
        if adjacent := _find_adjacent_lines(
            lines, eligible, containers, is_body_text, in_scope_headlines[-1], selected
        ):
            selected, nearby_headlines = (
                sorted(selected + adjacent),
                nearby_headlines or in_scope_headlines,
            )
    region = list(range(selected[0], selected[-1] + 1))
    if not nearby_headlines or nearby_headlines[-1] >= selected[0]:
        return region
    headline_in_header = (
        lines[nearby_headlines[-1]].block.furniture
        or lines[nearby_headlines[-1]].block.suspect
    )
    return (
        region
        if headline_in_header and lines[selected[0]].block.tag in HEADING_TAGS
        else [nearby_headlines[-1], *region]
    )


def _find_adjacent_lines(
    lines: Sequence[Line],
    eligible: Sequence[bool],
    containers: Sequence[Element],
    is_body_text: Sequence[bool],
    headline_index: int,
    selected: Sequence[int],
) -> list[int]:
    """Return line indices from other text containers under the headline, e.g. an intro before `selected` or a body after it."""
    scope = _find_headline_container(lines[headline_index])

    def group_by_container(start: int, stop: int) -> list[list[int]]:
        indices = (i for i in range(start, stop) if eligible[i])
        return [list(run) for _, run in groupby(indices, containers.__getitem__)]

    def is_comment_or_sidebar(run: Sequence[int]) -> bool:
        """Detect a comment by a bare author name before its paragraphs, or a sidebar by a leading menu."""
        container, start = containers[run[0]], run[0]
        has_author_name = (
            lines[start].block.tag not in PROSE_TAGS | {"td", "th"}
            and not is_body_text[start]
        )
        skipped_blocks = (line.block for line in lines[container.first_line : start])
        return has_author_name or any(
            block.tag == "li" and not (block.furniture or block.suspect)
            for block in skipped_blocks
        )

    adjacent = [
        i
        for run in group_by_container(headline_index + 1, selected[0])
        if any(is_body_text[i] for i in run)
        for i in run
    ]
    seen_containers = {scope, *(containers[i] for i in selected)}
    for run in group_by_container(selected[-1] + 1, scope.stop_line):
        container = containers[run[0]]
        if container is scope:
            # Bare text outside the nested containers is boilerplate.
            run = [i for i in run if lines[i].block.tag in PROSE_TAGS | {"td", "th"}]
        if not any(is_body_text[i] for i in run):
            continue
        if (
            container.tag == "article"
            or container not in seen_containers
            and is_comment_or_sidebar(run)
        ):
            break
        seen_containers.add(container)
        while lines[run[-1]].block.tag in HEADING_TAGS:
            run.pop()
        adjacent += run
    return adjacent


def _find_headline_container(headline: Line) -> Element:
    """Return the nearest container that includes more than just the headline."""
    scope = headline.block.container
    while scope.parent and _is_one_line(scope):
        scope = scope.parent.container
    return scope


def _find_line_containers(
    lines: Sequence[Line], headline_indices: Sequence[int]
) -> list[Element]:
    """Return the container that each line belongs to.

    A single-line `<div>` or `<td>` is treated as a paragraph rather than a container. A `<section>` without the
    headline resolves to its enclosing container.
    """
    containers, resolved = [], {}
    for block in (line.block for line in lines):
        container = (
            block.parent.container
            if block.tag in ("div", "td") and _is_one_line(block)
            else block.container
        )
        sections = []
        while (
            container not in resolved
            and container.tag == "section"
            and not _contains_any_line(container, headline_indices)
        ):
            sections.append(container)
            container = container.parent.container
        containers.append(resolved.get(container, container))
        resolved |= dict.fromkeys(sections, containers[-1])
    return containers


def _contains_any_line(element: Element, sorted_indices: Sequence[int]) -> bool:
    return bisect_left(sorted_indices, element.first_line) < bisect_left(
        sorted_indices, element.stop_line
    )


def _is_continuation(container: Element, best: Element) -> bool:
    """Check whether two containers are parts of the same text: same-class siblings or single-paragraph wrappers."""
    is_matching_sibling = (container.parent, container.tag, container.names) == (
        best.parent,
        best.tag,
        best.names,
    )
    return is_matching_sibling and (
        bool(best.names) or _is_one_line(container) and _is_one_line(best)
    )


def _is_one_line(element: Element) -> bool:
    return element.stop_line - element.first_line == 1

"""Extract the main article text from web pages using tag-path ratios, without a shuffle.

Unlike menus and notices, an article's paragraphs are long, rich in punctuation, and share a tag
path. For each page:

1. Compute the mean text length and punctuation count per block for each root-to-leaf tag path.
2. Combine the two ratios with the path's total text length into one weight. Link-heavy paths and
   those marked up as boilerplate (menus, adverts, comments and so on) get no weight.
3. Smooth the weights over the path tree, so that a short heading or list gains weight from
   neighbouring paragraphs, while little weight propagates to other regions of the page.
4. Select the blocks whose path reaches a given fraction of the maximum smoothed weight.

Character references are decoded, whitespace within a block is collapsed to one space, and blocks
are joined in page order with a blank line. A null or empty page, or one without an article, yields
an empty string. Pages are never truncated, and paths of equal weight are kept or dropped together.
Every input row produces one output row, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from fleetgauge.llm.columns import text_or_empty
from fleetgauge.llm.html_blocks import FLOW_TAGS, HEADINGS, Block, Page, TagPath
from fleetgauge.llm.tasks import map_texts

THRESHOLD = 0.55

_PUNCTUATION = ".,;:!?。，、！？"
_MAX_LINK_DENSITY = 0.6
# Fraction of a region's weight that propagates outside it.
_REGION_DECAY = 0.25
# Weight multiplier for text inside an <article> or <main> element.
_DECLARED_BONUS = 8


def extract_main_text(
    pages: DataFrame,
    passthrough_columns: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``passthrough_columns`` unchanged, including nulls, and the article ``text``.

    All other columns are ignored, and a passthrough column named ``text`` is replaced.
    """

    def extract_batch(documents: list[bytes]) -> Iterator[tuple]:
        for html in documents:
            yield (main_text(html.decode(errors="replace"), threshold),)

    selected_cols = [
        pages[name] for name in passthrough_columns if name.lower() != "text"
    ]
    return map_texts(
        pages,
        selected_cols,
        text_or_empty(pages, html_column),
        extract_batch,
        "text string",
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    boilerplate_paths = _find_boilerplate_paths(page)
    weights = compute_path_weights(
        [block for block in page.blocks if block.path not in boilerplate_paths]
    )
    smoothed = _smooth_weights(page.paths, weights)
    min_weight = threshold * max((smoothed[path] for path in weights), default=0)
    content_paths = {path for path in weights if smoothed[path] >= min_weight}
    headline = _find_headline(page, content_paths, boilerplate_paths)
    return "\n\n".join(
        b.text for b in page.blocks if b.path in content_paths or b is headline
    )


def compute_path_weights(blocks: Sequence[Block]) -> dict[TagPath, float]:
    """Weight paths by text and punctuation ratios, skipping link-heavy paths except headings."""
    block_counts = Counter()
    char_counts = Counter()
    link_char_counts = Counter()
    punctuation_counts = Counter()
    for text, link_chars, path in blocks:
        block_counts[path] += 1
        char_counts[path] += len(text)
        link_char_counts[path] += link_chars
        punctuation_counts[path] += sum(map(text.count, _PUNCTUATION))
    weights = {}
    for path, count in block_counts.items():
        if (
            link_char_counts[path] <= _MAX_LINK_DENSITY * char_counts[path]
            or path.tag in HEADINGS
        ):
            text_ratio = char_counts[path] / count
            punctuation_ratio = punctuation_counts[path] / count
            weights[path] = (
                char_counts[path] * (text_ratio * (punctuation_ratio + 0.1)) ** 0.25
            )
    return weights


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return the paths inside boilerplate such as menus, adverts and nested articles (comments).

    Some sites wrap the whole page in a form or a "has-sidebar" element. An element containing most
    of the page's text and its headline or main element is treated as a wrapper, not boilerplate.
    """
    char_counts: Counter = Counter()
    for block in page.blocks:
        char_counts[block.path] += len(block.text)
    content_ancestors = {path for path in page.paths if path.tag in ("h1", "main")}
    for path in reversed(page.paths[1:]):
        char_counts[path.parent] += char_counts[path]
        if path in content_ancestors:
            content_ancestors.add(path.parent)

    boilerplate_paths = set()
    article_paths = _paths_under_tags(page.paths, {"article"})
    for path in page.paths:
        is_wrapper_candidate = path in content_ancestors and path.tag not in (
            "header",
            "footer",
            "nav",
            "aside",
        )
        is_wrapper = (
            is_wrapper_candidate and 2 * char_counts[path] > char_counts[page.paths[0]]
        )
        has_boilerplate_markup = path.furniture or (
            path.tag == "article" and path.parent in article_paths
        )
        if path.parent in boilerplate_paths or (
            has_boilerplate_markup and not is_wrapper
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _smooth_weights(
    paths: Sequence[TagPath], weights: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Sum all weights for each path, decaying each weight once per region it propagates out of."""
    article_paths = _paths_under_tags(paths, {"article"})
    semantic_paths = _paths_under_tags(paths, {"article", "main"})

    def get_decay_factor(path: TagPath) -> float:
        return (
            1.0
            if path.tag in FLOW_TAGS or path.parent in article_paths
            else _REGION_DECAY
        )

    subtree_weights = {
        p: weights.get(p, 0.0) * (_DECLARED_BONUS if p in semantic_paths else 1)
        for p in paths
    }
    for path in reversed(paths[1:]):
        subtree_weights[path.parent] += get_decay_factor(path) * subtree_weights[path]
    smoothed = {paths[0]: subtree_weights[paths[0]]}
    for path in paths[1:]:
        smoothed[path] = (
            smoothed[path.parent] + (1 - get_decay_factor(path)) * subtree_weights[path]
        )
    return smoothed


def _find_headline(
    page: Page, content_paths: set[TagPath], boilerplate_paths: set[TagPath]
) -> Block | None:
    """Find the article's ``h1`` when it is above the selected content or in a separate header."""
    if any(path.tag == "h1" for path in content_paths):
        return None
    semantic_paths = _paths_under_tags(page.paths, {"article", "main"})
    headline = None
    for block in page.blocks:
        if block.path in content_paths:
            return headline
        if block.path.tag == "h1" and (
            block.path in semantic_paths or block.path not in boilerplate_paths
        ):
            headline = block
    return None


def _paths_under_tags(paths: Sequence[TagPath], tags: set[str]) -> set[TagPath]:
    """Return the paths that end in one of ``tags``, and all their descendants."""
    matching_paths = set()
    for path in paths:
        if path.tag in tags or path.parent in matching_paths:
            matching_paths.add(path)
    return matching_paths

"""Extract the main text of web pages by scoring the element tree.

Each text block is scored by length and comma count, and the score propagates to its nearest
ancestor containers. A container's score is discounted by its link density. The highest-scoring
container is selected, along with siblings that appear to belong to the same article.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterlake.llm.html_outline import PARAGRAPH_TAGS, Block, Element, Outline

# Fraction of a block's score added to its container and to each successive ancestor container.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_SENTENCE_CHARS = 25
_PARAGRAPH_CHARS = 80
_SIBLING_SCORE_RATIO = 0.2
_COMMA_PATTERN = re.compile("[,،、，]")
# Elements that structure an article's text but are never the article container.
_CONTENT_TAGS = PARAGRAPH_TAGS | {"ul", "ol", "dl", "blockquote", "figure"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup"}


@dataclass
class _SubtreeStats:
    """Text statistics for an element and its descendants."""

    chars: int = 0
    linked_chars: int = 0
    blocks: int = 0
    has_title: bool = False
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.linked_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


def main_text(html: Column | str) -> Column:
    """Extract the article text from each full HTML page, one line per block in document order.

    Character references are decoded and whitespace within a block is collapsed. Menus, page
    headers and footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and
    reader comments are removed. Ties between containers are broken by document order.

    Null or empty pages and pages without article text return an empty string. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. Pages are processed independently,
    so there is no shuffle, and duplicate rows and other columns do not affect the result.
    """

    @F.arrow_udf(StringType())
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_article(Outline(page.as_py() or "")) for page in pages),
            pa.string(),
        )

    return extract_main_text(html)


def _extract_article(outline: Outline) -> str:
    elements = outline.elements
    blocks = _remove_boilerplate(elements, outline.blocks)
    subtree_stats = _compute_subtree_stats(elements, blocks)
    _score_containers(elements, blocks, subtree_stats)
    best_index = max(range(len(elements)), key=lambda index: subtree_stats[index].score)
    if not subtree_stats[best_index].score:
        return ""

    min_score = _SIBLING_SCORE_RATIO * subtree_stats[best_index].score
    root_index = _find_article_root(elements, subtree_stats, best_index)
    in_article = [root_index == 0]
    for index, (element, stats) in enumerate(
        zip(elements[1:], subtree_stats[1:], strict=True), 1
    ):
        if in_article[element.parent]:
            is_menu = stats.blocks > 2 and stats.link_density > 0.9
            in_article.append(not is_menu)
        else:
            is_sibling = element.parent == elements[root_index].parent
            in_article.append(
                index == root_index
                or (
                    is_sibling
                    and _is_article_sibling(
                        elements[root_index], element, stats, min_score
                    )
                )
            )
    return "\n".join(block.text for block in blocks if in_article[block.element])


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop boilerplate blocks, exempting wrappers that contain the title and most non-link text."""
    subtree_stats = _compute_subtree_stats(elements, blocks)
    non_link_chars = [stats.chars - stats.linked_chars for stats in subtree_stats]
    dropped = [False]
    for index, element in enumerate(elements[1:], 1):
        wraps_page = (
            element.tag != "header"
            and subtree_stats[index].has_title
            and non_link_chars[index] > non_link_chars[0] / 2
        )
        dropped.append(
            dropped[element.parent] or (element.furniture and not wraps_page)
        )
    return [block for block in blocks if not dropped[block.element]]


def _compute_subtree_stats(
    elements: list[Element], blocks: list[Block]
) -> list[_SubtreeStats]:
    subtree_stats = [
        _SubtreeStats(has_title=element.tag in ("h1", "main")) for element in elements
    ]
    for block in blocks:
        stats = subtree_stats[block.element]
        stats.chars += len(block.text)
        stats.linked_chars += block.linked_chars
        stats.blocks += 1
    for index in range(len(elements) - 1, 0, -1):
        stats = subtree_stats[index]
        parent_stats = subtree_stats[elements[index].parent]
        parent_stats.chars += stats.chars
        parent_stats.linked_chars += stats.linked_chars
        parent_stats.blocks += stats.blocks
        parent_stats.has_title |= stats.has_title
    return subtree_stats


def _score_containers(
    elements: list[Element], blocks: list[Block], subtree_stats: list[_SubtreeStats]
) -> None:
    container_indices: list[int] = []
    for index, element in enumerate(elements):
        container_indices.append(
            container_indices[element.parent] if element.tag in _CONTENT_TAGS else index
        )
    for block in blocks:
        n_chars = len(block.text)
        score = (
            min(n_chars / _SENTENCE_CHARS, 1)
            + n_chars / 100
            + len(_COMMA_PATTERN.findall(block.text))
        )
        container_index = container_indices[block.element]
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            subtree_stats[container_index].points += score * weight
            if container_index == 0:
                break
            container_index = container_indices[elements[container_index].parent]


def _find_article_root(
    elements: list[Element], subtree_stats: list[_SubtreeStats], best_index: int
) -> int:
    """Return the index of the nearest `article` element at or above the best container.

    Falls back to the container's outermost wrapper that adds no text.
    """
    index = outermost_index = best_index
    while index and elements[index].tag != "article":
        index = elements[index].parent
        if subtree_stats[index].chars == subtree_stats[best_index].chars:
            outermost_index = index
    return index or outermost_index


def _is_article_sibling(
    root: Element, sibling: Element, stats: _SubtreeStats, min_score: float
) -> bool:
    """Return whether a sibling of the article root is also part of the article."""
    if root.tag in ("article", "main"):
        return sibling.tag == "h1" or (
            sibling.tag == root.tag and stats.score >= min_score
        )
    if sibling.tag in _CONTENT_TAGS or sibling.tag in _HEADING_TAGS or stats.has_title:
        return stats.link_density <= (0.25 if stats.chars >= _PARAGRAPH_CHARS else 0)
    return stats.score >= min_score and stats.link_density < 0.5

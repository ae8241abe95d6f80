"""Extract a page's main content with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block by link density, length and stop-word density, leaving blocks
undecided if they are too short or have too few stop words. In the second pass, these inherit the
labels of their nearest decided neighbours. Markup is used where available: blocks marked as menus,
footers, adverts or comments are excluded, and marked article boundaries count as good neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.html_blocks import Block, Element, parse_blocks
from staymart.llm.stop_words import STOP_WORDS
from staymart.llm.tasks import apply_text_udf

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Text patterns for post-article headings and boilerplate notices, for pages without semantic markup.
_END_OF_ARTICLE = re.compile(
    r"(?i)(?:\d+ |reader |user )?(?:comments?|replies|responses|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))(?: \(\d+\))?:?"
)
_BOILERPLATE_NOTICE = re.compile(
    r"(?i)©|all rights reserved|\buses? cookies\b|\bour newsletter\b"
)
_ADVERT_LABEL = re.compile(
    "(?i)advertisement|sponsored(?: content)?|anzeige|publicité|publicidad"
)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    OPEN = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters.

    Blocks in a marked article are allowed a higher link density before they count as link lists.
    """

    short_length: int = 70
    long_length: int = 200
    min_stop_word_density: float = 0.12
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> BlockLabel:
        in_article = block.element.article is not None
        link_density_limit = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        if block.link_density > link_density_limit and not (
            in_article and block.element.tag == "h1"
        ):
            return BlockLabel.BAD
        is_long = len(block.text) >= self.long_length
        if not in_article and not is_long and _BOILERPLATE_NOTICE.search(block.text):
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.OPEN
        words = block.text.lower().split()
        if sum(
            map(self.stop_words.__contains__, words)
        ) < self.min_stop_word_density * len(words):
            return BlockLabel.OPEN
        return BlockLabel.GOOD if is_long else BlockLabel.NEAR_GOOD


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _find_page_wrappers(blocks: list[Block], rules: BlockRules) -> set[Element | None]:
    """Find suspected boilerplate elements that wrap `main`, or the title and most of the text.

    An `h2` counts as the title only if nothing outside the suspected elements could be the article.
    """
    text_lengths = Counter()
    wrappers = {None}
    title_tags = {"h1", "h2"}
    for block in blocks:
        element = block.element
        length = _non_link_length(block)
        text_lengths[element.suspect] += length
        is_article_candidate = not element.suspect and (
            element.article or length >= rules.short_length
        )
        if is_article_candidate or element.tag == "h1":
            title_tags.discard("h2")
    half_total_length = text_lengths.total() / 2
    for block in blocks:
        element, wrapper = block.element, None
        is_title = element.tag in title_tags and not _END_OF_ARTICLE.fullmatch(
            block.text
        )
        if is_title and text_lengths[element.suspect] > half_total_length:
            wrapper = element.suspect
        elif element.main:
            wrapper = element.main.suspect
        while wrapper not in wrappers:
            wrappers.add(wrapper)
            wrapper = wrapper.parent.suspect
    return wrappers


def _candidates(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Filter out blocks identified as boilerplate by markup or by a heading such as "Comments"."""
    blocks = [block for block in blocks if not block.element.is_furniture]
    wrappers = _find_page_wrappers(blocks, rules)
    candidates = []
    end_heading_tag = None
    for block in blocks:
        tag = block.element.tag
        if block.element.suspect not in wrappers or _ADVERT_LABEL.fullmatch(block.text):
            continue
        if tag in _HEADINGS and tag <= (end_heading_tag or tag):
            end_heading_tag = (
                tag if candidates and _END_OF_ARTICLE.fullmatch(block.text) else None
            )
        if not end_heading_tag:
            candidates.append(block)
    return candidates


def _classify_blocks(blocks: list[Block], rules: BlockRules) -> list[BlockLabel]:
    """Label each block, promoting the best undecided blocks if none is good.

    The fallback order is near-good blocks, then long blocks (possibly in a language with no
    stop-word list), then paragraphs alongside a title (possibly a very short article).
    """
    labels = [rules.label(block) for block in blocks]
    if BlockLabel.GOOD in labels:
        return labels
    undecided = {
        index: blocks[index]
        for index, label in enumerate(labels)
        if label is BlockLabel.OPEN
    }
    title_parents = {block.element.parent for block in filter(_is_title, blocks)}
    promoted_indices = (
        {index for index, label in enumerate(labels) if label is BlockLabel.NEAR_GOOD}
        or {
            index
            for index, block in undecided.items()
            if len(block.text) >= rules.long_length
        }
        or {
            index
            for index, block in undecided.items()
            if block.element.container in title_parents
        }
    )
    return [
        BlockLabel.GOOD if index in promoted_indices else label
        for index, label in enumerate(labels)
    ]


def _find_nearest_decided(labels: list[BlockLabel], indices: range) -> list[int | None]:
    """Forward-fill the index of the most recent GOOD or BAD block along `indices`."""
    decided_indices = (
        index if labels[index] in (BlockLabel.GOOD, BlockLabel.BAD) else None
        for index in indices
    )
    return list(
        accumulate(
            decided_indices,
            lambda previous, index: previous if index is None else index,
        )
    )


def _are_siblings(element: Element, other: Element) -> bool:
    """Check whether two elements share a prose container, or have the same tag and parent.

    `html` and `body` containers and `div` tags do not count, as they can contain anything.
    """
    if element.container and element.container.tag not in ("html", "body"):
        return element.container is other.container
    return element.parent is other.parent and element.tag == other.tag != "div"


def _select_blocks_by_context(
    blocks: list[Block], labels: list[BlockLabel], in_article: bool
) -> Iterator[Block]:
    """Yield good blocks and undecided blocks that inherit a good label from their neighbours.

    One good neighbour is enough if the block is inside an article, is near-good, is a heading
    before that neighbour, or is its sibling. Other blocks need good neighbours on both sides.
    """

    def is_good(index: int | None) -> bool:
        return in_article if index is None else labels[index] is BlockLabel.GOOD

    indices = range(len(blocks))
    neighbours = zip(
        _find_nearest_decided(labels, indices),
        _find_nearest_decided(labels, indices[::-1])[::-1],
    )
    for block, label, (prev_index, next_index) in zip(blocks, labels, neighbours):
        good_neighbours = list(filter(is_good, (prev_index, next_index)))
        if good_neighbours and (
            len(good_neighbours) == 2
            or in_article
            or label is BlockLabel.NEAR_GOOD
            or (block.element.tag in _HEADINGS and is_good(next_index))
            or _are_siblings(block.element, blocks[good_neighbours[0]].element)
        ):
            yield block


def _is_title(block: Block) -> bool:
    """Check for an `h1` without links. Linked headings usually belong to a teaser or the site."""
    return block.element.tag == "h1" and not block.link_density


def _filter_titled_articles(blocks: list[Block]) -> list[Block]:
    """Keep blocks from articles with a title and body, or all blocks if no article has both.

    The other articles are assumed to be teasers or comments.
    """
    titled_articles = {block.element.article for block in filter(_is_title, blocks)}
    selected_blocks = [
        block for block in blocks if block.element.article in titled_articles
    ]
    return (
        selected_blocks
        if any(block.element.tag not in _HEADINGS for block in selected_blocks)
        else blocks
    )


def _find_marked_article(blocks: list[Block]) -> list[Block]:
    """Return the blocks in `article` elements, falling back to any marked as main content.

    Teasers can use the same markup, so the blocks must include the title or more than a quarter
    of the non-link text.
    """
    marked_blocks = [block for block in blocks if block.element.article]
    article_blocks = [
        block for block in marked_blocks if block.element.article.tag == "article"
    ]
    for candidates in (_filter_titled_articles(article_blocks), marked_blocks):
        has_title = any(block.element.tag == "h1" for block in candidates)
        if has_title or 4 * sum(map(_non_link_length, candidates)) > sum(
            map(_non_link_length, blocks)
        ):
            return candidates
    return []


def _find_preceding_title(first_block: Block, blocks: list[Block]) -> list[Block]:
    """Return the last title before a marked article, unless the article starts with a heading."""
    preceding_blocks = takewhile(lambda block: block is not first_block, blocks)
    return (
        []
        if first_block.element.tag in _HEADINGS
        else list(filter(_is_title, preceding_blocks))[-1:]
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract a page's article text in document order, one block per line."""
    blocks = _candidates(parse_blocks(html), rules)
    content_blocks, sections = [], [blocks]
    if marked_blocks := _find_marked_article(blocks):
        content_blocks = _find_preceding_title(marked_blocks[0], blocks)
        sections = [
            list(section)
            for _, section in groupby(
                marked_blocks, lambda block: block.element.article
            )
        ]
    for section in sections:
        content_blocks += _select_blocks_by_context(
            section, _classify_blocks(section, rules), in_article=bool(marked_blocks)
        )
    return "\n".join(block.text for block in content_blocks)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    The text is empty if the HTML is null, empty or has no article. Null ids, null URLs and
    duplicate rows are preserved. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in html_batch.to_pylist()],
            pa.string(),
        )

    text = apply_text_udf(pages.sparkSession, extract_batch, "string", "html")
    return pages.select("page_id", "url", text.alias("text"))

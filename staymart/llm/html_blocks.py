"""Parse HTML, including malformed markup, into blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul"""
)
_PROSE_TAGS = _word_set("blockquote dd dl dt li ol p pre ul")
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    """audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video"""
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles, and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _word_set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline
    comment commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing side sidebar signup social
    sponsor sponsored subscribe tags toolbar topbar widget"""
)
# Inline elements use a narrower list: an inline "comment" is usually syntax-highlighted code.
_INLINE_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement adverts share sharing sponsored"
)
# Class prefixes that describe a state or a topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = _word_set("category has is no tag with without")
_ARTICLE_NAME = re.compile(
    r"(?:article|blog|entry|main|post|story)[-_]*(?:body|content|text)|article|main|post|story"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Oversized numeric references are never valid characters and can exceed Python's int digit limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the context inherited from its ancestors.

    `article` is the outermost enclosing article element, falling back to the outermost element
    marked as main content. `is_furniture` flags boilerplate based on tags and roles. `suspect` is
    the innermost form or element with a boilerplate-like name, which may still turn out to wrap
    the `main` element or the whole page. `is_insert` flags inline boilerplate, such as an advert
    in a `span`. For paragraphs, lists and quotations, `container` is the nearest non-prose ancestor.
    """

    tag: str
    parent: "Element | None" = None
    article: "Element | None" = None
    suspect: "Element | None" = None
    main: "Element | None" = None
    container: "Element | None" = None
    is_furniture: bool = False
    is_hidden: bool = False
    is_insert: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Block:
    """A block of whitespace-normalised text with its link density and enclosing element."""

    text: str
    link_density: float
    element: Element


def _extract_name_words(names: list[str]) -> set[str]:
    """Split classes, ids or custom tags into lowercase words, skipping qualifier-prefixed names."""
    tokenised_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in tokenised_names
        if words and words[0] not in _QUALIFIERS
        for word in words
    }


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str]
) -> Element:
    role = attributes.get("role", "").lower()
    in_article = parent.article is not None
    element = Element(tag, parent, parent.article, parent.suspect, parent.main)
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    element.is_hidden = parent.is_hidden or tag in _IGNORED_TAGS
    element.is_furniture = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not in_article)
    )
    is_inline_boilerplate = "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(
        _extract_name_words([tag])
    )
    is_suspected_boilerplate = is_inline_boilerplate or tag == "form"
    is_article = tag in ("article", "main") or role == "main"
    if attributes and tag != "body":
        element.is_hidden |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "").lower()))
        )
        # Ignore heading ids, which are usually generated from the heading text.
        keys = (
            ("class",) if re.fullmatch("h[1-6]", tag) else ("class", "id", "itemprop")
        )
        names = " ".join(attributes.get(key, "") for key in keys).split()
        words = _extract_name_words(names)
        is_suspected_boilerplate |= bool(words & _BOILERPLATE_WORDS) or (
            "header" in words and not in_article
        )
        is_inline_boilerplate |= bool(words & _INLINE_BOILERPLATE_WORDS)
        is_article |= any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names)
    element.is_insert = tag not in _BLOCK_TAGS and (
        is_inline_boilerplate or parent.is_insert
    )
    if is_suspected_boilerplate:
        element.suspect = element
    if tag == "main":
        element.main = element
    if tag in _PROSE_TAGS:
        element.container = parent.container or parent
    if is_article and (not in_article or tag == "article" != parent.article.tag):
        element.article = element
    return element


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("html")
        self._holders = [self._element]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row end the paragraph.
            self._pieces.append(" ")
            if self._after_break:
                self.end_block()
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._holders[-1].tag, ()):
                self.handle_endtag(self._holders[-1].tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS and tag not in ("html", "head"):
            self._element = _create_child_element(
                self._element, tag, {key: value or "" for key, value in attrs}
            )
            self._open[tag] += 1
            if tag in _BLOCK_TAGS:
                self._holders.append(self._element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "p":
            # Browsers end a paragraph at </p> even without a matching start tag.
            self.end_block()
        while self._open[tag]:
            closed_element = self._element
            if closed_element is self._holders[-1]:
                self.end_block()
                self._holders.pop()
            self._element = closed_element.parent
            self._open[closed_element.tag] -= 1
            if closed_element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (self._element.is_hidden or self._element.is_insert):
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._element.is_link:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._link_length / len(text), self._holders[-1])
                )
            self._pieces, self._link_length, self._after_break = [], 0, False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    # The sentinel <hr> flushes trailing text, or is consumed by a truncated tag or comment.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html) + "<hr>")
    parser.end_block()
    return parser.blocks

"""Parse possibly malformed HTML into an element tree and a list of text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Paragraph-level elements, and all elements that start a new text block.
PARAGRAPH_TAGS = _parse_name_set(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd figcaption caption address summary"
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _parse_name_set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _parse_name_set("html head body")
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea "
    "title video"
)
# Maps a start tag to the open tags it implicitly closes and the tags that limit its scope.
_IMPLICIT_CLOSE_RULES = {
    "li": (_parse_name_set("li"), _parse_name_set("ul ol menu")),
    "dt": (_parse_name_set("dt dd"), _parse_name_set("dl")),
    "dd": (_parse_name_set("dt dd"), _parse_name_set("dl")),
    "td": (_parse_name_set("td th"), _parse_name_set("table")),
    "th": (_parse_name_set("td th"), _parse_name_set("table")),
    "tr": (_parse_name_set("tr"), _parse_name_set("table")),
    "a": (_parse_name_set("a"), _BLOCK_TAGS),
}
# Boilerplate is identified by tag, or by keywords in a class, id or role attribute.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes that describe a page's layout or topics rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|\b(?:has|no|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Element:
    tag: str
    parent: int
    furniture: bool = False
    unseen: bool = False
    linked: bool = False


@dataclass
class Block:
    element: int
    text: str
    linked_chars: int


class Outline(HTMLParser):
    """HTML parser that collects `elements` in document order and visible text `blocks`.

    A parent always precedes its children in `elements`.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", 0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._open_blocks = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False
        self.feed(html.removeprefix("\ufeff"))
        # Unparsed input starts with "<" only if the page was truncated inside a tag or comment.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            depth = self._innermost(tags_to_close)
            if depth and depth > self._innermost(scope_tags):
                self._close_from(depth)
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._depths[tag].append(len(self._open))
            self.elements.append(self._element(tag, dict(attrs)))
            self._open.append(len(self.elements) - 1)
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self.elements[self._open[-1]]
        if not element.unseen:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) if element.linked else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self.elements[self._open[-1]]
        markers = {tag} & _BOILERPLATE_TAGS
        if names := " ".join(filter(None, map(attrs.get, ("class", "id", "role")))):
            tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
            markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, tokens))
        if self._depths["article"]:
            markers.discard("header")
        is_boilerplate = (
            bool(markers) and not self._depths["pre"] and not self._depths["code"]
        )
        is_hidden = (
            "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "") is not None
        )
        skip_text = (
            parent.unseen
            or tag in _NON_TEXT_TAGS
            or is_hidden
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        return Element(
            tag,
            self._open[-1],
            is_boilerplate,
            skip_text,
            parent.linked or "href" in attrs,
        )

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _innermost(self, tags: frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tag: str) -> None:
        """Close the innermost `tag`, unless it is a visible inline element around an open block."""
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            index = self._open[depth]
            if (
                tag in _BLOCK_TAGS
                or self.elements[index].unseen
                or index > self._open_blocks[-1]
            ):
                self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self.elements[self._open.pop()].tag
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                linked_chars = min(self._linked_chars, len(text))
                self.blocks.append(Block(self._open_blocks[-1], text, linked_chars))
            self._parts, self._linked_chars = [], 0

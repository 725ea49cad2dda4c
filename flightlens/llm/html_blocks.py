"""Split an HTML page into leaf text blocks and extract features from the surrounding markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

PATH_BITS = 64

# HTML element categories: void (no end tag), inline, invisible, block containers and headlines.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_HEADLINE_TAGS = frozenset({"h1", "h2"})
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class/id/role words that indicate boilerplate, followed by words that indicate main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+"
)

# Confidence levels for main-content markup, from weakest to strongest.
_UNMARKED, _NAMED, _MAIN, _ARTICLE = range(4)


@dataclass(slots=True, eq=False)
class Element:
    """An open HTML element and the state inherited from its ancestors."""

    tag: str
    path: int = 0
    """Bitmask of the hashed tags and class words on the path from the root."""
    furniture: int = 0
    """Number of boilerplate elements on the path from the root."""
    content: int = _UNMARKED
    unseen: bool = False
    container: "Element | None" = None
    first_block: int = 0
    end_block: int | None = None


class Block(NamedTuple):
    """A contiguous run of text with no block-level tags inside it."""

    text: str
    element: Element
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


def extract_markup_features(blocks: list[Block]) -> list[tuple[bool, bool, bool, bool]]:
    """Return four flags per block: in boilerplate, inside marked content, outside it, and in the densest container.

    The densest container directly holds the most text, excluding links and boilerplate. Boilerplate that wraps the
    article (e.g. a form around the whole page) is ignored if the page has no other non-boilerplate text.
    """
    elements = [block.element for block in blocks]
    wrapper_depth = min((element.furniture for element in elements), default=0)
    if not any(
        element.furniture == wrapper_depth and element.content == _ARTICLE
        for element in elements
    ):
        wrapper_depth = 0
    candidate_blocks = [
        block for block in blocks if block.element.furniture == wrapper_depth
    ]
    max_level = max(
        (block.element.content for block in candidate_blocks), default=_UNMARKED
    )

    chars_by_container = Counter()
    for text, element, link_density in candidate_blocks:
        chars_by_container[element.container or element] += len(text) * (
            1 - link_density
        )
    densest = max(chars_by_container, key=chars_by_container.get, default=None)
    densest_span = (
        range(len(blocks))[densest.first_block : densest.end_block] if densest else ()
    )
    return [
        (
            element.furniture > wrapper_depth,
            _UNMARKED < max_level <= element.content,
            element.content < max_level,
            i in densest_span,
        )
        for i, element in enumerate(elements)
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent_visible = not self._open[-1].unseen
        if tag in _INLINE_TAGS and parent_visible and not _is_hidden(dict(attrs)):
            self._in_link |= tag == "a"
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            if (
                parent_visible
                and tag not in _INVISIBLE_TAGS
                and tag not in _INLINE_TAGS
            ):
                self._end_block()
                while self._open[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                    self._open[-1].tag, ()
                ):
                    self._pop()
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked_chars += self._in_link * len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()

    def _pop(self) -> Element:
        if not self._open[-1].unseen:
            self._end_block()
        element = self._open.pop()
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._open[-1], min(self._linked_chars / len(text), 1))
                )
            self._pieces, self._linked_chars = [], 0

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        words = (
            _extract_attribute_words(attrs)
            if attrs and tag not in ("html", "body")
            else set()
        )
        path_mask = parent.path
        for name in (tag, *words):
            path_mask |= 1 << zlib.crc32(name.encode()) % PATH_BITS

        content_level = parent.content
        boilerplate_depth = parent.furniture + (
            tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        if tag == "main" or attrs.get("role") == "main":
            content_level = max(content_level, _MAIN)
            boilerplate_depth = 0
        elif tag == "article" or attrs.get("itemprop") == "articleBody":
            content_level = _ARTICLE
        elif (
            tag in _HEADLINE_TAGS and content_level >= _MAIN and parent.tag == "header"
        ):
            boilerplate_depth = parent.furniture - 1
        elif words & _CONTENT_WORDS:
            content_level = max(content_level, _NAMED)

        hidden = parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attrs)
        container = None if tag in _CONTAINER_TAGS else parent.container or parent
        return Element(
            tag,
            path_mask,
            boilerplate_depth,
            content_level,
            hidden,
            container,
            len(self.blocks),
        )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or "display:none" in (
        attrs.get("style") or ""
    ).lower().replace(" ", "")


def _extract_attribute_words(attrs: dict[str, str | None]) -> set[str]:
    """Return the words in an element's class, id and role, excluding modifiers like ``has-sidebar`` or ``tag-social``."""
    attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    return {
        word.lower()
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attr_text)
        )
    }

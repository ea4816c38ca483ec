"""Tokenize HTML into a balanced sequence of block-level tags and text blocks, keyed by role.

A role is the path of tags and class names from the root, so the same tag produces different tokens
in a menu and in an article. Tokens are hashes, and text tokens are odd. Malformed HTML is
tolerated: missing end tags are inferred and unmatched ones are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that flow within a line of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that structure an article but are too small to be its container.
CONTENT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
SECTION_TAGS = ("div", "section")
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Tags, and keywords in class, id or role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry post story".split())
# Names with these prefixes, such as "has-sidebar", do not describe the element itself.
QUALIFIERS = frozenset("category has no tag with".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*+>|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")


class Element(NamedTuple):
    """An open element, with the tag and role of its nearest ``block`` and its ancestor context.

    ``container`` is the role of an element that could hold a whole article. ``furniture`` is the
    boilerplate marker, or an empty string if there is none.
    """

    tag: str = ""
    block: str = ""
    role: int = 0
    container: int = 0
    furniture: str = ""
    in_link: bool = False
    in_article: bool = False


class Block(NamedTuple):
    """A text block at token index ``at``; ``prose`` is its length excluding links and boilerplate."""

    at: int
    text: str
    prose: int
    element: Element


class Page:
    """A parsed page with its ``tokens``, its text ``blocks`` and each container's parent."""

    def __init__(self, html: str):
        self.tokens: list[int] = []
        self.blocks: list[Block] = []
        self.outer: dict[int, int] = {}
        self._open = [Element()]
        self._depths = Counter()
        self._unnamed = Counter()
        # Unnamed div and section containers, whose direct text belongs to the parent container.
        self._loose: set[int] = set()
        # Containers seen so far with a headline (_headed) and with other prose (_led).
        self._headed: set[int] = set()
        self._led: set[int] = set()
        self._text, self._linked = [], 0
        parts = iter([None] * 4 + _MARKUP.split(html))
        for _, closing, tag, attributes, text in zip(*[parts] * 5, strict=True):
            if tag:
                (
                    self._end(tag.lower())
                    if closing
                    else self._start(tag.lower(), attributes)
                )
            if text and self._open[-1].furniture != "hidden":
                self._text.append(text := unescape(text))
                self._linked += len(text) * self._open[-1].in_link
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag in INLINE_TAGS:
            parent = self._open[-1]
            in_link = parent.in_link or (tag == "a" and parent.block != "h1")
            element = Element(tag, *parent[1:5], in_link, parent.in_article)
        else:
            while (block := self._open[-1].block) in (
                "p",
                "head",
            ) or block in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            element = self._block_element(tag, [] if tag in ("html", "body") else names)
            self.tokens.append(element.role)
        if is_hidden or tag == "svg":
            element = element._replace(furniture="hidden")
        self._open.append(element)
        self._depths[tag] += 1

    def _block_element(self, tag: str, names: list[str]) -> Element:
        parent = self._open[-1]
        name = _SERIAL_NUMBER.sub("", names[0]) if names else ""
        # Distinguish unnamed table cells and top-level sections by their position.
        if not names and (
            tag == "td" or (tag in SECTION_TAGS and parent.block in ("body", ""))
        ):
            self._unnamed[parent.role] += 1
            name = f"#{self._unnamed[parent.role]}"
        role = _hash_token(f"{tag} {name}", parent.role) & ~3
        self._unnamed[role], container = 0, parent.container
        boilerplate_marker = _get_boilerplate_marker(tag, names, parent)
        is_article_part = parent.in_article or (
            not boilerplate_marker and self._continues_text(tag, parent)
        )
        if not (
            is_article_part or tag in CONTENT_TAGS or (tag in SECTION_TAGS and not name)
        ):
            self.outer[role], container = container, role
            if tag in SECTION_TAGS and not names:
                self._loose.add(role)
        in_article = is_article_part or tag == "article"
        return Element(
            tag, tag, role, container, boilerplate_marker, parent.in_link, in_article
        )

    def _continues_text(self, tag: str, parent: Element) -> bool:
        """Return whether the element continues the article text of its parent container.

        A ``section`` must follow a headline or lead text, or both if it is outside any container.
        A ``div`` directly under ``main`` must follow both.
        """
        has_headline = parent.container in self._headed
        has_lead = parent.container in self._led
        if tag == "section":
            return (
                (has_headline or has_lead)
                if parent.container
                else (has_headline and has_lead)
            )
        return tag == "div" and parent.block == "main" and has_headline and has_lead

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        # An inline end tag never closes its enclosing block element.
        while self._depths[tag] and (
            tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS
        ):
            if self._pop().tag == tag:
                break

    def _pop(self) -> Element:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.tag == element.block:
            self.tokens.append(element.role | 2)
        return element

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                element = self._open[-1]
                if element.role in self._loose:
                    element = element._replace(container=self.outer[element.role])
                is_headline = (
                    element.furniture == "article header" and element.block == "h1"
                )
                prose_length = max(len(text) - self._linked, 0) * (
                    is_headline or not element.furniture
                )
                if prose_length:
                    (self._headed if element.block == "h1" else self._led).add(
                        element.container
                    )
                self.blocks.append(Block(len(self.tokens), text, prose_length, element))
                self.tokens.append(_hash_token(text, element.role) | 1)
            self._text, self._linked = [], 0


def _hash_token(text: str, role: int) -> int:
    return xxh3_64_intdigest(text.encode(), role) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, role and id values, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "role", "id")).split()
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")


def _get_boilerplate_marker(tag: str, names: list[str], parent: Element) -> str:
    """Return the marker that identifies a block element as boilerplate, or an empty string."""
    inherited = parent.furniture
    # A page-level wrapper may be a form, or be named after the sidebar in its layout.
    in_wrapper = tag == "article" and inherited in ("form", "sidebar")
    if in_wrapper or (tag == "main" and inherited != "hidden"):
        inherited = ""
    name_parts = [name.replace("_", "-").split("-") for name in names]
    words = [
        word for parts in name_parts if parts[0] not in QUALIFIERS for word in parts
    ]
    markers = [tag] * (tag in BOILERPLATE_TAGS) + [
        word for word in words if word in BOILERPLATE_KEYWORDS
    ]
    if inherited or not markers or tag == "main":
        return inherited
    belongs_to_article = parent.in_article or not ARTICLE_KEYWORDS.isdisjoint(words)
    return (
        "article header"
        if markers[0] == "header" and belongs_to_article
        else markers[0]
    )

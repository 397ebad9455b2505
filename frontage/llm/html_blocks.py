"""Parse HTML into text blocks and their enclosing elements. Malformed markup is handled roughly as in browsers."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from typing import Self

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body div main section td".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS) - {
    "button",
    "select",
    "svg",
} | set(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure hr html li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_METADATA_PATTERN = re.compile(
    r"(has|with|no|tag|category)[-_]|(article|entry|post|story)[-_]+header"
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element that spans ``blocks[first:end]``.

    ``slot`` is a hash of the path of tags and classes from the root, which pages with the same template share.
    """

    tag: str
    parent: Self | None
    slot: int
    is_named: bool
    is_furniture: bool
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page, with its text ``blocks`` and block-level ``elements`` in document order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, 0, False, False, 0)]
        self._current = self.elements[0]
        self._open = defaultdict(int)
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._muted = []
        parts = MARKUP_PATTERN.split(source)
        self._text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                (self._block_tag if tag in BLOCK_TAGS else self._inline_tag)(
                    tag, is_end_tag, attributes
                )
            if text:
                self._text(text)
        self._end_block()
        while self._current:
            self._close()

    def _text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(html.unescape(text) if "&" in text else text)
            if self._in_link:
                self._linked += len(self._pieces[-1].strip())

    def _inline_tag(self, tag: str, is_end_tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if tag in VOID_TAGS or attributes.endswith("/"):
            return
        if self._muted and self._muted[0] == tag:
            self._muted = self._muted[1:] if is_end_tag else [*self._muted, tag]
        elif (
            not (is_end_tag or self._muted)
            and _parse_element_attributes(tag, attributes)[1]
        ):
            self._muted = [tag]

    def _block_tag(self, tag: str, is_end_tag: str, attributes: str) -> None:
        self._end_block()
        if tag in VOID_TAGS:
            return
        self._muted = []
        if is_end_tag:
            self._in_link = False
            target_depth = self._open[tag] - 1
            while 0 <= target_depth < self._open[tag]:
                self._close()
            return
        while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        names, is_boilerplate = _parse_element_attributes(tag, attributes)
        slot = _hash_slot(self._current.slot, tag, names)
        self._current = Element(
            tag, self._current, slot, bool(names), is_boilerplate, len(self.blocks)
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> None:
        self._current.end = len(self.blocks)
        self._open[self._current.tag] -= 1
        self._current = self._current.parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._current, self._linked >= 0.6 * len(text))
                )
            self._pieces, self._linked = [], 0


@lru_cache(4096)
def _hash_slot(parent: int, tag: str, names: tuple[str, ...]) -> int:
    """Hash an element's path. Unlike ``hash``, this is stable across processes, so slots can be counted across tasks."""
    return int.from_bytes(
        blake2b(repr((parent, tag, names)).encode(), digest_size=8).digest(),
        signed=True,
    )


@lru_cache(4096)
def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role, and whether it is hidden or marked as boilerplate."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    filtered_labels = " ".join(
        label for label in labels if not ARTICLE_METADATA_PATTERN.match(label)
    )
    names = tuple(
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_labels)
    )
    is_hidden = "hidden" in values or re.search(
        r"display:\s*none|visibility:\s*hidden", values.get("style", "")
    )
    has_boilerplate_name = tag not in (
        "html",
        "body",
        "main",
        "h1",
    ) and not BOILERPLATE_NAMES.isdisjoint(names)
    return names, bool(tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_name)

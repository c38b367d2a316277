"""Parse HTML, including malformed markup, into leaf text blocks in linear time.

A block's tag path is a bitmask encoding its enclosing tags, the hints found in those elements'
names, and whether the nearest element with a hint indicates content or boilerplate.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that mark block boundaries.
_BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p"
    " pre section summary table td th tr ul"
).split()
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not part of the page text.
_SKIPPED_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
# Elements implicitly closed by a sibling's start tag.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# Keywords in tag names, classes, IDs and roles that indicate an element's purpose.
HINTS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie cookies dialog gdpr hidden modal notice overlay popup",
    "advert": "ad ads advert advertisement banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply responses",
    "extras": "author byline meta recommended related share social tags teaser",
}

_PATH_NAMES = (*(f"<{tag}>" for tag in _BLOCK_TAGS), *HINTS, "link", "for", "against")
PATH_BITS = {name: 1 << bit for bit, name in enumerate(_PATH_NAMES)}
BOILERPLATE_MASK = sum(PATH_BITS[hint] for hint in HINTS if hint != "content")

_NEAREST_HINT_MASK = PATH_BITS["for"] | PATH_BITS["against"]
_TAG_BITS = {tag: PATH_BITS[f"<{tag}>"] for tag in _BLOCK_TAGS}
_HINT_BITS = {
    word: PATH_BITS[hint] for hint, words in HINTS.items() for word in words.split()
}
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_HINT_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Class names that describe a state or a topic, not the element.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|category|tag)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"\shidden(?:$|=|\s+[\w-]+=)|display:\s*none", re.IGNORECASE)


@dataclass(slots=True)
class Box:
    """A block-level element, with the character count of its own and its direct children's text."""

    tag: str
    depth: int
    parent: "Box | None"
    chars: int = 0


class Block(NamedTuple):
    """A text segment between two block boundaries.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        path: Bitmask of the ``PATH_BITS`` that apply to all of the text.
        link_share: Link density, the fraction of the text inside links.
        box: The enclosing block-level element.
        shared_depth: Depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    path: int
    link_share: float
    box: Box
    shared_depth: int


def parse_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order. One ``<br>`` is a space; two end a block."""
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _END_TAGS:
            parser.open(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_tag := _END_TAGS[tag].search(page, position):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Track open elements as a ``(tag, path, box)`` stack and buffer the current block's text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [("", 0, Box("", 0, Box("", 0, None)))]
        self._open_tags = Counter()
        self._runs: list[str] = []
        self._path = -1
        self._link_chars = 0
        self._shared_depth = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        self._runs.append(text := html.unescape(raw_text))
        if visible_chars := len(text.strip()):
            path = self._stack[-1][1]
            self._path &= path
            self._link_chars += visible_chars if path & PATH_BITS["link"] else 0
            self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._runs.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close("a")
        elif tag in _TAG_BITS:
            self.end_block()
            while (
                parent_tag := self._stack[-1][2].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(parent_tag)
        if tag not in _VOID_TAGS:
            _, path, box = self._stack[-1]
            if hints := (
                0 if tag in ("html", "body") else _get_hint_bits(tag, attributes)
            ):
                path = (
                    path & ~_NEAREST_HINT_MASK
                    | hints
                    | PATH_BITS["against" if hints & BOILERPLATE_MASK else "for"]
                )
            if tag in _TAG_BITS:
                path = path | _TAG_BITS[tag]
                box = Box(tag, box.depth + 1, box)
            self._stack.append(
                (tag, path | PATH_BITS["link"] if tag == "a" else path, box)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _TAG_BITS:
            self.end_block()
        # An end tag also closes open descendants, but an inline end tag never closes a block.
        while self._open_tags[tag] and (
            tag in _TAG_BITS or self._stack[-1][0] not in _TAG_BITS
        ):
            closed_tag = self._stack.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._shared_depth = min(self._shared_depth, self._stack[-1][2].depth)

    def end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            box = self._stack[-1][2]
            link_share = min(1.0, self._link_chars / len(text))
            self.blocks.append(
                Block(text, self._path, link_share, box, self._shared_depth)
            )
            box.chars += len(text)
            box.parent.chars += len(text)
            self._shared_depth = box.depth
        self._runs, self._path, self._link_chars = [], -1, 0


def _get_hint_bits(tag: str, attributes: str) -> int:
    hints = _HINT_BITS.get(tag, 0)
    if attributes:
        names = _MODIFIER.sub("", " ".join(_HINT_ATTRIBUTES.findall(attributes)))
        for word in _NAME_WORD.findall(names):
            hints |= _HINT_BITS.get(word.lower(), 0)
        if _HIDDEN.search(attributes):
            hints |= _HINT_BITS["hidden"]
    return hints

"""Parse HTML, including malformed markup, into text blocks and their tag paths.

Parsing time is linear in the page length, and there is no limit on nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text.
FLOW_TAGS = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
# Page layout elements.
REGION_TAGS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav section "
    "td".split()
)
# Void elements have no content. Raw text element content is neither parsed nor extracted.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements that are not part of the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.I) for tag in _RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the root to one or more block-level elements, keyed by tags and class names.

    Each unnamed region gets its own path, since nothing indicates that such regions are related.
    """

    tag: str
    parent: "TagPath | None"
    furniture: bool = False
    children: dict = field(default_factory=dict, repr=False)


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed and markup removed."""

    text: str
    link_chars: int
    path: TagPath


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    in_link: bool = False
    muted: bool = False


class Page:
    """A parsed page, with ``blocks`` in document order and ``paths`` ordered parents first."""

    def __init__(self, html: str) -> None:
        self.paths = [TagPath("body", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.paths[0], 0)]
        self._open_tags: Counter = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : match.start()])
            closing_slash, name, attributes = match.groups()
            tag, pos = (name or "").lower(), match.end()
            if tag in ("", "html", "head", "body"):
                continue
            if tag in _VOID_TAGS:
                self._void(tag)
            elif closing_slash:
                self._end(tag)
            elif attributes.endswith("/") and tag not in FLOW_TAGS | {"a"}:
                continue
            elif tag in _RAW_END_PATTERNS:
                pos = _RAW_END_PATTERNS[tag].search(html, pos).end()
            else:
                self._start(tag, attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw and not self._stack[-1].muted:
            text = _decode_entities(raw)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def _void(self, tag: str) -> None:
        """Treat one ``<br>`` as a space. End the block on a second in a row, or on ``<hr>``."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        tokens, has_boilerplate_token, is_hidden = _parse_attributes(attributes)
        if tag in FLOW_TAGS or tag in REGION_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._pop_to(self._stack[-1].block_depth)
            # A heading's id is derived from its text, so it may contain boilerplate keywords.
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                has_boilerplate_token and tag not in HEADINGS
            )
            parent = self._stack[-1]
            path = self._path(parent.path, tag, tokens, is_boilerplate)
            element = _OpenElement(
                tag, path, len(self._stack), parent.in_link, parent.muted or is_hidden
            )
        else:
            if tag == "a":
                self._end("a")
            parent = self._stack[-1]
            skip_text = (
                parent.muted
                or is_hidden
                or has_boilerplate_token
                or tag in _BOILERPLATE_TAGS
            )
            element = _OpenElement(
                tag,
                parent.path,
                parent.block_depth,
                parent.in_link or tag == "a",
                skip_text,
            )
        self._stack.append(element)
        self._open_tags[tag] += 1

    def _path(
        self, parent: TagPath, tag: str, tokens: tuple[str, ...], is_boilerplate: bool
    ) -> TagPath:
        key = (tag, tokens if tag in REGION_TAGS else (), is_boilerplate)
        needs_unique_path = tag == "article" or (tag in REGION_TAGS and not tokens)
        if needs_unique_path or key not in parent.children:
            parent.children[key] = TagPath(tag, parent, is_boilerplate)
            self.paths.append(parent.children[key])
        return parent.children[key]

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._pop_to(depth)
        elif tag in FLOW_TAGS:
            self._end_block()

    def _pop_to(self, depth: int) -> None:
        if self._stack[-1].block_depth >= depth:
            self._end_block()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._link_chars, self._stack[-1].path))
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _decode_entities(raw: str) -> str:
    """Decode HTML character references.

    Overlong numbers are truncated so they can be parsed; they are out of Unicode range either way.
    """
    if "&#" in raw:
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)
    return unescape(raw)


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool, bool]:
    """Return an element's class/id/role tokens, a boilerplate keyword flag and a hidden flag."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    tokens = tuple(token.lower() for token in _NAME_WORD_PATTERN.findall(identifiers))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return tokens, not _BOILERPLATE_WORDS.isdisjoint(tokens), is_hidden

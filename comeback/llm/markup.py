"""Parse HTML, including malformed markup, into an expression tree of block elements and text."""

import re
from collections.abc import Iterator
from html import unescape
from operator import iadd
from typing import NamedTuple

from comeback.llm.wrappers import (
    Term,
    append_and_merge_repeats,
    make_element_term,
    make_text_term,
)

# Element roles inferred from markup. FURNITURE is boilerplate; a class name match alone only
# marks an element as SUSPECT (possible boilerplate).
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
SUSPECT = "suspect"

# Block-level tags: containers of other blocks, headings and prose.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section table tbody td tfoot thead tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure legend li ol p pre summary th ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _PROSE_TAGS
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS)
# Tags, ARIA roles and class name keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

# Elements nested deeper than this only act as block boundaries; their text is preserved.
_MAX_DEPTH = 60
_MAX_NAME_LENGTH = 40

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Numeric references this long are not valid code points, and much longer ones exceed Python's
# integer conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NOT_IN_NAME = re.compile(r"[-_]\d{3,}|[^\w-]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    position: int
    text: str
    link_chars: int


def parse_tag_and_role(label: str) -> tuple[str, str]:
    """Return the tag and role of a `tag.name:role` label, where name and role are optional."""
    name, _, role = label.partition(":")
    return name.partition(".")[0], role


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attributes: str) -> bool:
    values = (
        _parse_attributes(attributes)
        if "hidden" in attributes or "none" in attributes
        else {}
    )
    return "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )


def _get_name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    values = _parse_attributes(attributes)
    names = f"{values.get('class', '')} {values.get('id', '')}"
    role = values.get("role")
    # Drop numeric IDs and all but the first class, since they vary between pages.
    name = _NOT_IN_NAME.sub("", names.strip().partition(" ")[0])[:_MAX_NAME_LENGTH]
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or _is_hidden(attributes):
        return name, FURNITURE
    if tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(names))
    ):
        return name, SUSPECT
    return name, next(
        (candidate for candidate in (ARTICLE, MAIN) if candidate in (tag, role)), ""
    )


class _PageBuilder:
    """Tracks the stack of open elements and buffers text until the next block boundary."""

    def __init__(self):
        self.terms: list[Term] = []
        self._open: list[tuple[str, str, list[Term]]] = [("", "", self.terms)]
        self._pieces: list[str] = []
        self._link_chars = self._blocks = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._pieces.append(text)
        self._link_chars += self.in_link * len(text)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Block(self._blocks, text, min(self._link_chars, len(text)))
                append_and_merge_repeats(
                    self._open[-1][2], make_text_term([block]), iadd
                )
                self._blocks += 1
            self._pieces, self._link_chars = [], 0

    def _close_innermost(self) -> None:
        tag, attributes, children = self._open.pop()
        if not children:
            return
        is_plain = not attributes and tag not in CONTAINER_TAGS
        name, role = ("", "") if is_plain else _get_name_and_role(tag, attributes)
        label = tag + (name and f".{name}") + (role and f":{role}")
        append_and_merge_repeats(
            self._open[-1][2], make_element_term(label, children), iadd
        )

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        if len(self._open) <= _MAX_DEPTH:
            self._open.append((tag, attributes, []))

    def end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. An empty tag closes all elements."""
        self.end_block()
        self.in_link = False
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] == tag:
                while len(self._open) > max(depth, 1):
                    self._close_innermost()
                return


def _iter_visible_tokens(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield `(text, tag, is_end, attributes)` for each visible text run and the tag after it."""
    parts = _TOKEN.split(html)
    tags = [name and name.lower() for name in parts[3::5]]
    slashes = parts[2::5]
    last_end_index = {tag: index for index, tag in enumerate(tags) if slashes[index]}
    skipped_tag, depth = None, 0
    for index, token in enumerate(
        zip(parts[::5], tags, slashes, parts[4::5], strict=False)
    ):
        _, tag, is_end, attributes = token
        if not skipped_tag:
            yield token
        # Only skip an element's content if a matching end tag follows.
        is_closed = (
            not is_end
            and last_end_index.get(tag, -1) > index
            and not attributes.endswith("/")
        )
        if skipped_tag and tag == skipped_tag:
            depth += is_closed - bool(is_end)
            skipped_tag = tag if depth and index < last_end_index[tag] else None
        elif is_closed and not skipped_tag and tag not in _BLOCK_TAGS:
            if tag in _SKIPPED_TAGS or _is_hidden(attributes):
                skipped_tag, depth = tag, 1
    yield parts[-1], None, False, ""


def parse_page(html: str) -> list[Term]:
    """Parse a page into an expression with repeated terms merged. Each slot is a list of `Block`."""
    builder = _PageBuilder()
    for text, tag, is_end, attributes in _iter_visible_tokens(html):
        if text:
            builder.add_text(text)
        if tag in _BLOCK_TAGS and is_end:
            builder.end(tag)
        elif tag in _BLOCK_TAGS:
            builder.start(tag, attributes)
        elif tag == "a":
            builder.in_link = "href" in attributes.lower() and not _is_hidden(
                attributes
            )
        elif tag in ("br", "hr"):
            builder.end_block()
    builder.end("")
    return builder.terms

"""Article extraction: select a page's main-content slots using the wrapper induced for its host."""

from collections.abc import Iterator, Sequence
from operator import add, call
from typing import NamedTuple
from zlib import crc32

from comeback.llm import markup
from comeback.llm.markup import ARTICLE, MAIN, Block
from comeback.llm.wrappers import GROUP, TEXT, Term, align

# Text that is identical on at least this many pages is treated as template boilerplate.
MIN_TEMPLATE_PAGES = 3
# Headings, paragraphs and the first and last blocks of a varying slot can match by chance, so they
# use a higher threshold.
MIN_TEMPLATE_PROSE_PAGES = 6

# Weight multipliers, relative to plain prose, used to score parts when locating the article.
_TEMPLATE_WEIGHT = 0.05
_RECORD_WEIGHT = 0.2
_HEADLINE_WEIGHT = 5
_MARKED_WEIGHT = 1000
_MAX_LINK_DENSITY = 0.7
# Marker for repeated containers with nested blocks, such as user comments and teasers.
_RECORD = "#record"


class Slot(NamedTuple):
    """Statistics for one text slot, aggregated across a host's pages.

    Tracks the minimum and maximum digest of the slot's full text, first block and last block. The
    minimum equals the maximum exactly when that content is the same on every page.
    """

    pages: int
    chars: int
    link_chars: int
    least_whole: int
    least_first: int
    least_last: int
    greatest_whole: int
    greatest_first: int
    greatest_last: int

    @classmethod
    def of(cls, blocks: Sequence[Block]) -> "Slot":
        _, texts, link_chars = zip(*blocks, strict=True)
        digests = [
            crc32(text.encode()) for text in ("\n".join(texts), texts[0], texts[-1])
        ]
        return cls(1, sum(map(len, texts)), sum(link_chars), *digests, *digests)

    def merged(self, other: "Slot") -> "Slot":
        return Slot(*map(call, [add] * 3 + [min] * 3 + [max] * 3, self, other))

    def is_template(self) -> bool:
        return (
            self.pages >= MIN_TEMPLATE_PAGES and self.least_whole == self.greatest_whole
        )

    def is_links(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * self.chars

    def prose_per_page(self) -> float:
        return (self.chars - self.link_chars) / self.pages

    def varying(self, blocks: Sequence[Block]) -> Sequence[Block]:
        """Return one page's blocks for this slot with template boilerplate removed."""
        if self.is_template():
            return ()
        if self.pages >= MIN_TEMPLATE_PROSE_PAGES:
            blocks = blocks[self.least_first == self.greatest_first :]
            blocks = blocks[: len(blocks) - (self.least_last == self.greatest_last)]
        return blocks


class _Part(NamedTuple):
    """A node in the page tree: a non-boilerplate element, or a text slot with its blocks."""

    tag: str
    weight: float
    # The tags and roles in this subtree that contain text that varies across pages, plus `TEXT`
    # if any of that text is outside a heading.
    holds: frozenset[str]
    children: Sequence["_Part"] = ()
    role: str = ""
    repeated: bool = False
    slot: Slot | None = None
    blocks: Sequence[Block] = ()


def _build_text_part(blocks: Sequence[Block], slot: Slot) -> _Part:
    weight, content_tags = (
        (_TEMPLATE_WEIGHT, ()) if slot.is_template() else (1, (TEXT,))
    )
    return _Part(
        TEXT,
        weight * slot.prose_per_page(),
        frozenset(content_tags),
        slot=slot,
        blocks=blocks,
    )


def _build_known_text_part(blocks: Sequence[Block], slot: Slot) -> _Part:
    """Build a text part, merging in this page's digests so only template matches are dropped."""
    return _build_text_part(
        blocks, slot.merged(Slot.of(blocks)._replace(pages=0, chars=0, link_chars=0))
    )


def _build_element_part(
    tag: str, role: str, children: Sequence[_Part], repeated: bool = False
) -> _Part:
    weight = sum(child.weight for child in children)
    content_tags = frozenset().union(*(child.holds for child in children))
    is_container = tag in ("div", "article") and any(
        child.tag != TEXT for child in children
    )
    if repeated and is_container and "h1" not in content_tags:
        weight = weight * _RECORD_WEIGHT
        content_tags = content_tags and content_tags | {_RECORD}
    elif role in (ARTICLE, MAIN):
        weight *= _MARKED_WEIGHT
    elif "h1" in content_tags and any(
        child.tag in ("h1", "header") for child in children
    ):
        weight *= _HEADLINE_WEIGHT if TEXT in content_tags else 1
    if content_tags:
        content_tags = (
            content_tags - {TEXT} if tag in markup.HEADING_TAGS else content_tags
        ) | {tag, role}
    return _Part(tag, weight, content_tags, children, role, repeated)


def _iter_parts(terms: Sequence[Term], repeated: bool = False) -> Iterator[_Part]:
    """Yield a page's parts. Slots not matched by the wrapper use only this page's statistics."""
    for term in terms:
        if term.label == GROUP:
            yield from _iter_parts(term.body, repeated=True)
        elif term.label == TEXT:
            is_matched = isinstance(term.slot, _Part)
            yield (
                term.slot
                if is_matched
                else _build_text_part(term.slot, Slot.of(term.slot))
            )
        else:
            tag, role = markup.parse_tag_and_role(term.label)
            if role != markup.FURNITURE and (children := list(_iter_parts(term.body))):
                part = _build_element_part(
                    tag, role, children, repeated or term.repeated
                )
                # Suspected boilerplate, such as a form or a "with-sidebar" class, may wrap the
                # whole page.
                if (
                    role != markup.SUSPECT
                    or MAIN in part.holds
                    or {"h1", TEXT} <= part.holds
                ):
                    yield part


def _find_headlines(parts: Sequence[_Part]) -> Iterator[_Part]:
    for part in (part for part in parts if "h1" in part.holds):
        yield from [part] if part.tag == "h1" else _find_headlines(part.children)


def _is_body_text(part: _Part) -> bool:
    is_prose = "p" in part.holds or part.tag not in markup.CONTAINER_TAGS
    return is_prose and TEXT in part.holds and _RECORD not in part.holds


def _find_article_region(part: _Part) -> list[_Part]:
    """Return the article's parts, descending while a container outweighs its siblings combined."""
    if part.role == ARTICLE or not part.children:
        return list(part.children)
    best = max(part.children, key=lambda child: child.weight)
    siblings = [child for child in part.children if child is not best]
    is_complete = best.role in (ARTICLE, MAIN) or not best.holds.isdisjoint(
        ("h1", ARTICLE, MAIN)
    )
    is_section = best.repeated or any(
        c.tag in ("h1", "h2", "p") and c.holds for c in siblings
    )
    dominates = best.tag in markup.CONTAINER_TAGS and best.weight >= sum(
        c.weight for c in siblings
    )
    if dominates and (is_complete or not is_section):
        return [
            *(() if is_complete else _find_headlines(siblings)),
            *_find_article_region(best),
        ]
    # Drop repeated records after the last body text, as they are not part of the article.
    body_indices = [i for i, child in enumerate(part.children) if _is_body_text(child)]
    body_end = max(body_indices, default=len(part.children))
    return [
        c
        for i, c in enumerate(part.children)
        if i <= body_end or _RECORD not in c.holds
    ]


def _iter_text_parts(parts: Sequence[_Part], in_prose: bool = False) -> Iterator[_Part]:
    """Yield the text slots in `parts`, skipping link lists and headers without a heading."""
    for part in parts:
        if part.slot is None:
            if part.tag != "header" or not part.holds.isdisjoint(markup.HEADING_TAGS):
                is_prose = part.tag == "p" or part.tag in markup.HEADING_TAGS
                yield from _iter_text_parts(part.children, in_prose or is_prose)
        elif in_prose and part.slot.pages < MIN_TEMPLATE_PROSE_PAGES:
            yield _build_text_part(part.blocks, Slot.of(part.blocks))
        elif in_prose or not part.slot.is_links():
            yield part


def extract_article_text(page: Sequence[Term], wrapper: Sequence[Term]) -> str:
    """Return a page's article text, one block per line. The wrapper may be empty."""
    root = _build_element_part(
        "",
        "",
        list(_iter_parts(align(page, wrapper, _build_known_text_part, widen=False))),
    )
    # If even the main text never varies, the pages are duplicates and no template can be inferred.
    if not root.holds:
        root = _build_element_part("", "", list(_iter_parts(page)))
    parts = list(_iter_text_parts(_find_article_region(root)))
    is_duplicate = (
        parts
        and max((part.slot for part in parts), key=Slot.prose_per_page).is_template()
    )
    content = (
        part.blocks if is_duplicate else part.slot.varying(part.blocks)
        for part in parts
    )
    return "\n".join(
        block.text for block in sorted(block for blocks in content for block in blocks)
    )

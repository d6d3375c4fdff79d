"""Union-free regular expressions over HTML tokens (Crescenzi, Mecca and Merialdo, 2001).

An expression is a sequence of terms. Each term is a text slot, an element (a start tag, a nested
expression and an end tag) or a group. Any term may be optional or repeated, but alternation is not
supported. Aligning two expressions produces one that matches the pages of both.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from operator import attrgetter
from typing import Any, NamedTuple

TEXT, GROUP = "#text", ""

# Maximum number of terms to scan when resynchronizing two expressions after a mismatch.
_LOOKAHEAD = 64
_MAX_GROUP_TERMS = 4

Combine = Callable[[Any, Any], Any]


class Term(NamedTuple):
    """An expression node: either a text `slot`, or a group or element with a `body`."""

    label: str
    # Token prefix up to the first text node, used to distinguish elements with the same label.
    opening: str
    body: Sequence["Term"] = ()
    slot: Any = None
    optional: bool = False
    repeated: bool = False


def make_text_term(slot: Any) -> Term:
    return Term(TEXT, TEXT, slot=slot)


def make_element_term(label: str, body: Sequence[Term]) -> Term:
    """Create an element term, or a group if `label` is `GROUP`. `body` must not be empty."""
    return Term(label, f"{label} {body[0].opening}".lstrip(), body)


def _unify(
    left: Term, right: Term, combine: Combine, widen: bool, repeated: bool = False
) -> Term:
    is_text = left.label == TEXT
    return Term(
        left.label,
        left.opening,
        () if is_text else align(left.body, right.body, combine, widen),
        combine(left.slot, right.slot) if is_text else None,
        left.optional or right.optional,
        left.repeated or right.repeated or repeated,
    )


def _find_skip_counts(
    left: Sequence[Term], right: Sequence[Term]
) -> tuple[int, int] | None:
    """Return how many terms to skip on each side to recover from a mismatch.

    Search each side for the other's first term, by `opening` and then by `label` as a fallback, and
    choose the shorter skip. Return (0, 0) if the first terms can be unified, or None if neither
    side has a match.
    """
    for key in (attrgetter("opening"), attrgetter("label")):
        left_keys = list(map(key, left))
        right_keys = list(map(key, right))
        candidates = (
            [(left_keys.index(right_keys[0]), 0)] if right_keys[0] in left_keys else []
        )
        candidates += (
            [(0, right_keys.index(left_keys[0]))] if left_keys[0] in right_keys else []
        )
        if candidates:
            return min(candidates, key=sum)
    return None


def _find_matching_term(
    terms: Sequence[Term], start: int, target: Term
) -> tuple[Term, int]:
    """Return the term at `start` that matches `target`, and its exclusive end index.

    One repetition of a group may span several terms.
    """
    if terms[start].label == target.label or target.label != GROUP:
        return terms[start], start + 1
    end = start + 1
    for expected in target.body[1:]:
        end += end < len(terms) and terms[end].opening == expected.opening
    return Term(GROUP, target.opening, terms[start:end]), end


def align(
    left: Sequence[Term], right: Sequence[Term], combine: Combine, widen: bool = True
) -> list[Term]:
    """Merge two expressions into one that covers both, applying `combine` to aligned slots.

    Terms found on only one side become optional. If `widen` is False, terms found only in `right`
    are dropped.
    """
    merged, i, j, last_positions = [], 0, 0, None
    while i < len(left) or j < len(right):
        if i == len(left) or j == len(right):
            left_skip = len(left) - i
            right_skip = len(right) - j
        elif left[i].opening == right[j].opening:
            left_skip = right_skip = 0
        elif skip_counts := _find_skip_counts(
            left[i : i + _LOOKAHEAD], right[j : j + _LOOKAHEAD]
        ):
            left_skip, right_skip = skip_counts
        elif widen:
            left_skip, right_skip = 1, 0
        else:
            # A wrapper may have any number of terms from other pages before this page's next term.
            last_positions = last_positions or {
                term.opening: n for n, term in enumerate(right)
            }
            left_skip, right_skip = (
                (0, 1) if last_positions.get(left[i].opening, -1) > j else (1, 0)
            )
        if left_skip or right_skip:
            skipped = (*left[i : i + left_skip], *right[j : j + right_skip * widen])
            merged += (term._replace(optional=True) for term in skipped)
            i, j = i + left_skip, j + right_skip
        else:
            (left_term, i), (right_term, j) = _find_matching_term(
                left, i, right[j]
            ), _find_matching_term(right, j, left[i])
            merged.append(_unify(left_term, right_term, combine, widen))
    return merged


def _openings(terms: Sequence[Term]) -> list[str]:
    return [term.opening for term in terms]


def append_and_merge_repeats(terms: list[Term], term: Term, combine: Combine) -> None:
    """Append `term` in place, collapsing a repeated suffix into a single repeated term."""
    tail = terms[-1].body if terms and terms[-1].label == GROUP else terms
    if tail and tail[-1].opening == term.opening:
        tail[-1] = _unify(tail[-1], term, combine, widen=True, repeated=True)
        return
    terms.append(term)
    for size in range(2, min(_MAX_GROUP_TERMS, len(terms) - 1) + 1):
        suffix, preceding_term = terms[-size:], terms[-size - 1]
        follows_group = preceding_term.label == GROUP
        previous, num_consumed = (
            (preceding_term.body, 1)
            if follows_group
            else (terms[-2 * size : -size], size)
        )
        if _openings(previous) == _openings(suffix) and all(
            t.label != GROUP for t in previous + suffix
        ):
            group = make_element_term(GROUP, align(previous, suffix, combine))
            terms[-size - num_consumed :] = [group._replace(repeated=True)]
            return


def encode(terms: Sequence[Term]) -> tuple[str, list]:
    """Serialize an expression to its JSON structure and an ordered list of its slots."""
    slots = []

    def encode_term(term: Term) -> list:
        if term.label == TEXT:
            slots.append(term.slot)
        return [
            term.label,
            "?" * term.optional + "+" * term.repeated,
            *map(encode_term, term.body),
        ]

    return json.dumps(list(map(encode_term, terms)), separators=(",", ":")), slots


def decode(pattern: str, slots: Iterable) -> list[Term]:
    """Deserialize an expression produced by `encode`."""
    slots = iter(slots)

    def decode_term(label: str, quantifiers: str, *body: list) -> Term:
        term = (
            make_element_term(label, [decode_term(*node) for node in body])
            if body
            else make_text_term(next(slots))
        )
        return (
            term._replace(optional="?" in quantifiers, repeated="+" in quantifiers)
            if quantifiers
            else term
        )

    return [decode_term(*node) for node in json.loads(pattern)]


def render(terms: Sequence[Term]) -> str:
    """An expression in the usual notation, such as `<ul>(<li>#text</>)+</>`."""

    def render_term(term: Term) -> str:
        inner = render(term.body) or TEXT
        text = inner if term.label in (TEXT, GROUP) else f"<{term.label}>{inner}</>"
        quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
        return f"({text}){quantifier}" if quantifier else text

    return "".join(map(render_term, terms))

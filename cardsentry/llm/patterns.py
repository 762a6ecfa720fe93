"""Union-free patterns over token streams: how they are inferred and matched.

A pattern is a sequence of tokens and groups.  A group is optional ``( )?`` or
repeated ``( )+``.  There are no alternatives: where two streams differ, the parts that
only one of them has become optional groups.

A pattern is matched by its positions: for each position, the table ``follow`` says which
ones may come next.  The time grows with the length of the stream, however the groups are
nested, and equal streams always take the same positions.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import groupby

Pattern = tuple  # of tokens (str) and groups (mark, Pattern), the mark being "?" or "+"

LONGEST_GROUP = 12
MOST_CELLS = 4_000_000  # product of two patterns' lengths, beyond which they are not aligned


def folded(items: Pattern, single: str = "") -> Pattern:
    """Turn runs of equal neighbouring parts into one repeated group; runs of the token ``single`` stay."""
    out: list = []
    for item in items:
        if out and item[0] == "+" and out[-1] == item:
            continue
        out.append(item)
        for size in range(1, min(LONGEST_GROUP, len(out)) + 1):
            tail = tuple(out[-size:])
            if len(out) > size and out[-size - 1] == ("+", tail):
                del out[-size:]
                break
            if len(out) >= 2 * size and tuple(out[-2 * size : -size]) == tail and tail != (single,) * size:
                out[-2 * size :] = [("+", tail)]
                break
    return tuple(out)


def first_token(item: str | tuple) -> str:
    while not isinstance(item, str):
        item = item[1][0]
    return item


def optional(part: Pattern) -> Pattern:
    """The part as one group that may be missing."""
    return part if not part or len(part) == 1 and part[0][0] == "?" else (("?", part),)


def either(a: Pattern, b: Pattern) -> Pattern:
    """What stands for two differing parts: their repeated groups are joined if they begin alike."""
    if a and b and first_token(a[0]) == first_token(b[0]):
        groups = [x[0] for x in (a, b) if isinstance(x[0], tuple) and x[0][0] == "+"]
        if len(groups) == 2:
            return (("+", aligned(a[0][1], b[0][1])), *either(a[1:], b[1:]))
        if groups:  # the other part is a single turn of the group
            group, other = (a, b) if isinstance(a[0], tuple) and a[0][0] == "+" else (b, a)
            turn = len(group[0][1])
            return (("+", aligned(group[0][1], other[:turn])), *either(group[1:], other[turn:]))
    return optional(a) + optional(b)


def opened(pattern: Pattern) -> tuple[list, list[int]]:
    """The items with optional groups taken apart, and the number of each one's group, 0 for none."""
    items, groups = [], []
    for at, x in enumerate(pattern, 1):
        part, group = (x[1], at) if isinstance(x, tuple) and x[0] == "?" else ((x,), 0)
        items += part
        groups += [group] * len(part)
    return items, groups


def alike(a: Pattern, b: Pattern) -> float:
    """The share of items that two patterns have in common, in order: 0 to 1; 0 for patterns too long to align."""
    left, right = opened(a)[0], opened(b)[0]
    if len(left) * len(right) > MOST_CELLS:
        return 0.0
    return SequenceMatcher(None, list(map(first_token, left)), list(map(first_token, right)), autojunk=False).ratio()


def runs(items: list, groups: list) -> list[tuple[bool, Pattern]]:
    """Neighbouring items of the same groups, and whether they are optional."""
    return [(any(key), tuple(x for x, _ in part)) for key, part in groupby(zip(items, groups), key=lambda pair: pair[1])]


def aligned(a: Pattern, b: Pattern) -> Pattern:
    """The pattern of both."""
    (left, of_left), (right, of_right) = opened(a), opened(b)
    out: list = []
    for kind, i, j, k, l in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            for loose, part in runs(left[i:j], list(zip(of_left[i:j], of_right[k:l]))):
                out += optional(part) if loose else part
            continue
        mine, other = (runs(items, [(g,) for g in groups]) for items, groups in ((left[i:j], of_left[i:j]), (right[k:l], of_right[k:l])))
        if len(mine) == len(other) == 1:
            both = either(mine[0][1], other[0][1])
            out += optional(both) if mine[0][0] or other[0][0] else both
        else:
            for _, part in mine + other:
                out += optional(part)
    return folded(tuple(out))


def shown(pattern: Pattern) -> str:
    return " ".join(x if isinstance(x, str) else f"({shown(x[1])}){x[0]}" for x in pattern)


class Matcher:
    """Assigns the tokens of a stream to the positions of a pattern."""

    def __init__(self, pattern: Pattern) -> None:
        self.tokens: list[str] = []
        follow: list[set[int]] = []

        def visit(items: Pattern) -> tuple[bool, set[int], set[int]]:
            """Whether the items may all be missing, and where they may begin and end."""
            missing, first, last = True, set(), set()
            for item in items:
                if isinstance(item, str):
                    at = len(self.tokens)
                    self.tokens.append(item)
                    follow.append(set())
                    can_miss, begin, end = False, {at}, {at}
                else:
                    can_miss, begin, end = visit(item[1])
                    if item[0] == "+":
                        for x in end:
                            follow[x] |= begin
                    else:
                        can_miss = True
                for x in last:
                    follow[x] |= begin
                first |= begin if missing else set()
                last = last | end if can_miss else end
                missing = missing and can_miss
            return missing, first, last

        self.missing, first, self.last = visit(pattern)
        self.follow = {at: self._by_token(to) for at, to in enumerate(follow)} | {-1: self._by_token(first)}

    def _by_token(self, positions: set[int]) -> dict[str, list[int]]:
        out: dict[str, list[int]] = {}
        for at in sorted(positions):
            out.setdefault(self.tokens[at], []).append(at)
        return out

    def positions(self, stream: list[str]) -> list[int] | None:
        """The position of each token, or None if the pattern doesn't fit the whole stream."""
        if not stream:
            return [] if self.missing else None
        came_from: list[dict[int, int]] = []
        now: dict[int, int] = {-1: -1}
        for token in stream:
            reached: dict[int, int] = {}
            for at in now:
                for to in self.follow[at].get(token, ()):
                    reached.setdefault(to, at)
            if not reached:
                return None
            came_from.append(reached)
            now = reached
        at = min((x for x in now if x in self.last), default=None)
        if at is None:
            return None
        out = []
        for reached in reversed(came_from):
            out.append(at)
            at = reached[at]
        return out[::-1]

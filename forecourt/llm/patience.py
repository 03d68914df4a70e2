"""Patience diff: align two sequences on the elements that are unique in both."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches increasing in their first position, using patience sorting."""
    pile_tops, predecessors = [], {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = []
    match = pile_tops[-1] if pile_tops else None
    while match:
        subsequence.append(match)
        match = predecessors[match]
    return subsequence[::-1]


class IndexedSequence:
    """A sequence indexed once so that the cost of each alignment scales with the other sequence's length."""

    def __init__(self, lines: Sequence[Hashable]):
        self._lines = lines
        self._places = defaultdict(list)
        for position, line in enumerate(lines):
            self._places[line].append(position)

    def _anchors(
        self, other: Sequence[Hashable], prev_match: Match, next_match: Match
    ) -> list[Match]:
        """Find anchors between two matches: lines unique on both sides, or else first occurrences of common lines."""
        gap = range(prev_match[1] + 1, next_match[1])
        counts = Counter(other[i] for i in gap)
        common = []
        unique = []
        for i in gap:
            positions = self._places.get(other[i], ())
            count = counts.pop(other[i], 0)
            first = bisect_left(positions, prev_match[0] + 1)
            end = bisect_left(positions, next_match[0])
            if count and first < end:
                (unique if count == end - first == 1 else common).append(
                    (positions[first], i)
                )
        return _longest_increasing_subsequence(unique or common)

    def matches(self, other: Sequence[Hashable]) -> list[Match]:
        """Return aligned (index in this sequence, index in `other`) pairs, increasing on both sides."""
        aligned = []
        gaps = [((-1, -1), (len(self._lines), len(other)))]
        while gaps:
            (a, b), (end_a, end_b) = gaps.pop()
            while (
                a + 1 < end_a and b + 1 < end_b and self._lines[a + 1] == other[b + 1]
            ):
                a, b = a + 1, b + 1
                aligned.append((a, b))
            while (
                a + 1 < end_a
                and b + 1 < end_b
                and self._lines[end_a - 1] == other[end_b - 1]
            ):
                end_a, end_b = end_a - 1, end_b - 1
                aligned.append((end_a, end_b))
            if anchors := self._anchors(other, (a, b), (end_a, end_b)):
                aligned += anchors
                gaps += pairwise([(a, b), *anchors, (end_a, end_b)])
        return sorted(aligned)

    def holds(self, block: Sequence[Hashable]) -> bool:
        """Return whether `block` occurs contiguously anywhere in this sequence."""
        positions = [self._places.get(line, ()) for line in block]
        rarest_index = min(range(len(block)), key=lambda i: len(positions[i]))
        starts = (
            position - rarest_index
            for position in positions[rarest_index]
            if position >= rarest_index
        )
        return any(self._lines[start : start + len(block)] == block for start in starts)

    def common_blocks(self, other: Sequence[Hashable]) -> list[range]:
        """Return the index ranges of `other` that align with contiguous ranges of this sequence."""
        blocks, prev_match = [], None
        for a, b in self.matches(other):
            start = blocks.pop().start if prev_match == (a - 1, b - 1) else b
            blocks.append(range(start, b + 1))
            prev_match = (a, b)
        return blocks

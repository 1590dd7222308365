"""Patience diff: align two sequences of lines on the lines that are unique in both."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise

Pair = tuple[int, int]


class IndexedLines(tuple):
    """A sequence of lines with an inverted index from each line to its positions.

    The index is built lazily and cached. After that, the cost of aligning a long sequence with a
    short one depends only on the short one.
    """

    @cached_property
    def _places(self) -> dict[Hashable, list[int]]:
        positions = defaultdict(list)
        for position, line in enumerate(self):
            positions[line].append(position)
        return positions

    def find(self, line: Hashable, gap: range, limit: int) -> list[int]:
        """Return up to the first `limit` positions of `line` within `gap`."""
        positions = self._places.get(line, [])
        first = bisect_left(positions, gap.start)
        return positions[first : min(first + limit, bisect_left(positions, gap.stop))]


def _longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest subsequence of pairs with increasing second positions by patience sorting."""
    tail_values: list[int] = []
    tail_indices: list[int] = []
    predecessors: list[int] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(tail_values, position)
        predecessors.append(tail_indices[pile - 1] if pile else -1)
        tail_values[pile : pile + 1], tail_indices[pile : pile + 1] = [position], [
            index
        ]
    subsequence = []
    index = tail_indices[-1] if tail_indices else -1
    while index >= 0:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_anchors(
    left: IndexedLines, left_gap: range, right: IndexedLines, right_gap: range
) -> list[Pair]:
    """Return the positions of lines that are unique in both gaps and appear in the same order.

    If no line is unique, pair the k-th occurrence of each line on the left with its k-th occurrence
    on the right.
    """
    shorter, gap = (
        (left, left_gap) if len(left_gap) < len(right_gap) else (right, right_gap)
    )
    # Fetching one more position than can be paired is enough to detect a non-unique line.
    occurrences = [
        (left.find(line, left_gap, count + 1), right.find(line, right_gap, count + 1))
        for line, count in Counter(shorter[gap.start : gap.stop]).items()
    ]
    unique = [
        (left_pos, right_pos)
        for left_pos, right_pos in occurrences
        if len(left_pos) == 1 == len(right_pos)
    ]
    return _longest_increasing_subsequence(
        sorted(pair for positions in unique or occurrences for pair in zip(*positions))
    )


def align(left: IndexedLines, right: IndexedLines) -> list[Pair]:
    """Return the position pairs of matching lines, in ascending order on both sides."""
    matches: list[Pair] = []
    gaps = [(0, 0, len(left), len(right))]
    while gaps:
        i, j, left_end, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        if anchors := _find_anchors(
            left, range(i, left_end), right, range(j, right_end)
        ):
            matches += anchors
            boundaries = pairwise([(i - 1, j - 1), *anchors, (left_end, right_end)])
            gaps += [(a + 1, b + 1, *upper) for (a, b), upper in boundaries]
    return sorted(matches)


def find_common_blocks(left: IndexedLines, right: IndexedLines) -> Iterator[range]:
    """Yield the range in `right` of each block of aligned lines that is contiguous on both sides."""
    keyed_matches = (
        (i - rank, j - rank, j) for rank, (i, j) in enumerate(align(left, right))
    )
    for _, run in groupby(keyed_matches, key=lambda entry: entry[:2]):
        positions = [position for *_, position in run]
        yield range(positions[0], positions[-1] + 1)

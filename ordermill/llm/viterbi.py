"""Segment a character stream into vocabulary pieces with the online Viterbi algorithm.

The window holds the start boundaries of partially matched pieces, so its size never exceeds the maximum piece length.
Each boundary has a backpointer path. Everything before the common ancestor of those paths is final, so it is committed
and freed.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf

# Field indices of a boundary. It is a plain list because a class would make the innermost loop much slower.
_PREVIOUS, _PIECE, _POSITION, _SCORE = range(4)
# Sentinel key under which a trie node stores the piece that ends at that node.
_END = None
_PAIR_CACHE_SIZE = 1 << 20

Boundary = list
Window = list[tuple[dict, Boundary]]


class UnigramViterbi:
    """Finds the segmentation with the highest total score. Characters that no piece covers are emitted unchanged."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self._longest = max(map(len, scores))
        self._trie: dict = {}
        for piece in scores:
            node = self._trie
            for char in piece:
                node = node.setdefault(char, {})
            node[_END] = piece

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        trie, best_ending = self._trie, self._best_ending
        boundary, window, next_commit = [None, "", 0, 0.0], [], self._longest
        for position, char in enumerate(chars, 1):
            window.append((trie, boundary))
            window = [(node[char], start) for node, start in window if char in node]
            boundary = best_ending(window, position) or [
                boundary,
                char,
                position,
                boundary[_SCORE],
            ]
            if position >= next_commit:
                ancestor = _find_common_ancestor(
                    [boundary, *(start for _, start in window)]
                )
                yield from _commit(ancestor)
                # Backtrack less often while the paths haven't converged, which keeps the running time linear.
                next_commit = position + max(
                    self._longest, position - ancestor[_POSITION]
                )
        yield from _commit(boundary)

    def _best_ending(self, window: Window, position: int) -> Boundary | None:
        best = None
        for node, start in window:
            if piece := node.get(_END):
                score = start[_SCORE] + self.scores[piece]
                if best is None or score > best[_SCORE]:
                    best = [start, piece, position, score]
        return best


class MergeViterbi(UnigramViterbi):
    """Finds the byte-pair encoding (BPE) segmentation, treating scores as merge priorities.

    BPE produces a sequence if and only if it produces every adjacent pair in it from that pair's own characters
    (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each transition between pieces is therefore
    either valid or invalid, and a single path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._may_follow: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._remembered = 0

    def _best_ending(self, window: Window, position: int) -> Boundary | None:
        for node, start in window:
            if _END in node:
                piece = node[_END]
                is_valid = self._may_follow[piece].get(start[_PIECE])
                if is_valid or (
                    is_valid is None and self._test_step(start[_PIECE], piece)
                ):
                    return [start, piece, position, 0.0]
        return None

    def _test_step(self, left: str, right: str) -> bool:
        self._remembered += 1
        if self._remembered % _PAIR_CACHE_SIZE == 0:
            self._may_follow = {piece: {} for piece in self.scores}
        is_fully_merged = self._history(right)[-1][0] == right
        is_valid = self._may_follow[right][left] = is_fully_merged and (
            not left or self._stay_apart(left, right)
        )
        return is_valid

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge spans the two pieces by replaying their merges in priority order, leftmost on ties."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            cross_score = self.scores.get(left_symbol + right_symbol, -inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, merge score) before each merge in the piece and after the final one."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][2] > -inf:
                scores = [
                    self.scores.get(a + b, -inf) for a, b in pairwise(symbols)
                ] or [-inf]
                merge_index = scores.index(max(scores))
                steps.append((symbols[0], symbols[-1], scores[merge_index]))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
            self._histories[piece] = steps
        return self._histories[piece]


def _find_common_ancestor(survivors: list[Boundary]) -> Boundary:
    heads = {boundary[_POSITION]: boundary for boundary in survivors}
    while len(heads) > 1:
        previous = heads.pop(max(heads))[_PREVIOUS]
        heads[previous[_POSITION]] = previous
    return heads.popitem()[1]


def _commit(boundary: Boundary) -> list[str]:
    """Return the pieces since the last commit and clear the backpointer so their boundaries can be freed."""
    pieces, current = [], boundary
    while current[_PREVIOUS] is not None:
        pieces.append(current[_PIECE])
        current = current[_PREVIOUS]
    boundary[_PREVIOUS] = None
    return pieces[::-1]

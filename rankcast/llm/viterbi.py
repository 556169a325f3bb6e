"""Streaming Viterbi segmentation of characters into the highest-scoring sequence of pieces.

A lattice node is open only while a piece starting there could still match, so the window is never
longer than the longest piece. Each node has a backpointer along its best path. A branch is pruned
once no open node depends on it, and the prefix shared by all surviving paths is final and emitted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

# Key under which a trie node stores the piece ending there; it cannot collide with a character.
_TERMINAL_KEY = ""


class _LatticeNode:
    """A character boundary, with the score and last piece of the best path that reaches it."""

    __slots__ = ("followers", "ids", "is_open", "previous", "score")

    def __init__(self, score: float, previous: _LatticeNode | None, ids: Sequence[int]):
        self.score = score
        self.previous = previous
        self.ids = ids
        self.followers: list[_LatticeNode] = []
        self.is_open = True

    def close(self) -> None:
        """Close this node to new pieces, then prune it and its ancestors if no longer needed."""
        self.is_open = False
        node = self
        while not (node.is_open or node.followers):
            node.previous.followers.remove(node)
            node = node.previous


class StreamingViterbi:
    """Segments text into the ``(text, id, score)`` pieces with the highest total score.

    An out-of-vocabulary character is encoded by ``fallback`` and scored ``fallback_score``. Ties
    go to the path with the longer last piece.
    """

    def __init__(
        self,
        pieces: Iterable[tuple[str, int, float]],
        fallback: Callable[[str], Sequence[int]],
        fallback_score: float,
    ):
        self._trie: dict = {}
        self._fallback = fallback
        self._fallback_score = fallback_score
        for text, piece_id, score in pieces:
            node = self._trie
            for character in text:
                node = node.setdefault(character, {})
            node[_TERMINAL_KEY] = score, (piece_id,)

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each token id as soon as no later character can change it."""
        committed = frontier = _LatticeNode(0.0, None, ())
        window: list[tuple[_LatticeNode, dict]] = []
        for character in characters:
            window.append((frontier, self._trie))
            best = (-math.inf, None, ())
            active = []
            unmatched = []
            for start, node in window:
                piece = None
                if node := node.get(character):
                    active.append((start, node))
                    if (piece := node.get(_TERMINAL_KEY)) and start.score + piece[
                        0
                    ] > best[0]:
                        best = start.score + piece[0], start, piece[1]
                else:
                    unmatched.append(start)
            # The last iteration looked up this character alone, so no piece means it is unknown.
            if not piece and frontier.score + self._fallback_score > best[0]:
                best = (
                    frontier.score + self._fallback_score,
                    frontier,
                    self._fallback(character),
                )
            window, frontier = active, _LatticeNode(*best)
            frontier.previous.followers.append(frontier)
            for start in unmatched:
                start.close()
            while not committed.is_open and len(committed.followers) == 1:
                committed = committed.followers[0]
                committed.previous = None
                yield from committed.ids
        for start, _ in window:
            start.close()
        while committed.followers:
            committed = committed.followers.pop()
            yield from committed.ids

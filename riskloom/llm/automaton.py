"""An Aho-Corasick automaton that can resume matching from any saved state."""

from collections import deque
from collections.abc import Mapping

ROOT = 0

# (piece, length, score, output link). The link is the longest proper suffix that is also a piece.
Output = tuple[str, int, float, "Output | None"]


class Automaton:
    """A trie of scored pieces with failure links.

    `outputs[state]` is the longest match ending at that state, or None.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._children: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in scores}
        self._failures = [ROOT] * len(self._children)
        self.outputs: list[Output | None] = [None] * len(self._children)
        queue = deque(self._children[ROOT].values())
        while queue:
            state = queue.popleft()
            failure_state, piece = self._failures[state], piece_by_state.get(state)
            output_link = self.outputs[failure_state]
            self.outputs[state] = (
                (piece, len(piece), scores[piece], output_link)
                if piece
                else output_link
            )
            for character, child in self._children[state].items():
                self._failures[child] = self.step(failure_state, character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming `character`."""
        while (
            (next_state := self._children[state].get(character, ROOT)) == ROOT != state
        ):
            state = self._failures[state]
        return next_state

    def _insert(self, piece: str) -> int:
        state = ROOT
        for character in piece:
            state = self._children[state].setdefault(character, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

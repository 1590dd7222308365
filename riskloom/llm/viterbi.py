"""Single-pass subword segmentation using Viterbi search over an Aho-Corasick automaton.

At each character, the automaton's output links enumerate every piece that ends there. Each match
relaxes the best score at that position, using the best score at the piece's start position.

This is sufficient for a unigram model. BPE scores are merge priorities, so their sum is
meaningless. However, a piece sequence is a text's BPE encoding if and only if every adjacent pair
is the encoding of its own concatenation: the first merge across a piece boundary would also occur
for that pair in isolation. The same search, restricted to valid pairs, therefore reproduces BPE.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial

from riskloom.llm.automaton import ROOT, Automaton
from riskloom.llm.piece_model import PieceModel

# SentencePiece scores an unknown character this far below the minimum piece score.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 18


def _is_valid_bpe_pair(scores: Mapping[str, float], previous: str, piece: str) -> bool:
    """Check whether BPE (highest score first, leftmost on ties) encodes the pair as itself."""
    get_score, no_merge = scores.get, -math.inf
    symbols = list(previous + piece)
    boundary = len(previous) - 1
    merge_scores = [
        get_score(left + right, no_merge) for left, right in zip(symbols, symbols[1:])
    ]
    while (best_score := max(merge_scores, default=no_merge)) > no_merge:
        index = merge_scores.index(best_score)
        if index == boundary:
            return False
        boundary -= index < boundary
        symbols[index] += symbols.pop(index + 1)
        del merge_scores[index]
        if index > 0:
            merge_scores[index - 1] = get_score(
                symbols[index - 1] + symbols[index], no_merge
            )
        if index < len(merge_scores):
            merge_scores[index] = get_score(
                symbols[index] + symbols[index + 1], no_merge
            )
    return len(symbols) == 1 + bool(previous)


class Segmenter:
    """Encodes normalised text with a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        scores = {piece: score for piece, (_, score) in model.pieces.items()}
        fallback_scores = dict.fromkeys(
            "".join(scores), min(scores.values()) - _UNKNOWN_PENALTY
        )
        self._automaton = Automaton(fallback_scores | scores)
        # Avoid a reference cycle with `self`, which would hold worker memory long after the task.
        self._may_follow = lru_cache(_MAX_CACHED_STEPS)(
            partial(_is_valid_bpe_pair, scores)
        )

    def __call__(self, texts: Sequence[str]) -> list[list[int]]:
        """Return each text's token ids, reusing the lattice for its common prefix with the last.

        Each lattice position stores the automaton state, the best score and the final piece of the
        best path. The piece is empty after a character that appears in no piece. Every path must
        pass through such a character, so the score resets after it.
        """
        step = self._automaton.step
        outputs = self._automaton.outputs
        is_bpe = self._model.is_bpe
        is_valid_pair = self._may_follow
        lattice = [(ROOT, 0.0, "")]
        previous_text = ""
        encoded = []
        for text in texts:
            prefix_length = 0
            for current_char, previous_char in zip(text, previous_text):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            state = lattice[-1][0]
            for char in text[prefix_length:]:
                state = step(state, char)
                output = outputs[state]
                best_score = 0.0
                best_piece = ""
                while output and not (is_bpe and best_piece):
                    piece, length, score, output = output
                    _, previous_score, previous_piece = lattice[-length]
                    if is_bpe and not is_valid_pair(previous_piece, piece):
                        continue
                    if not best_piece or previous_score + score > best_score:
                        best_score = previous_score + score
                        best_piece = piece
                lattice.append((state, best_score, best_piece))
            encoded.append(self._best_path(text, lattice))
            previous_text = text
        return encoded

    def _best_path(self, text: str, lattice: list[tuple[int, float, str]]) -> list[int]:
        """Backtrack for token ids. Without byte fallback, adjacent unknowns collapse to one id."""
        model, end = self._model, len(text)
        reversed_ids: list[int] = []
        while end:
            piece = lattice[end][2] or text[end - 1]
            if vocab_entry := model.pieces.get(piece):
                reversed_ids.append(vocab_entry[0])
            elif model.byte_ids:
                reversed_ids += [
                    model.byte_ids[byte] for byte in reversed(piece.encode())
                ]
            elif reversed_ids[-1:] != [model.unknown_id]:
                reversed_ids.append(model.unknown_id)
            end -= len(piece)
        return reversed_ids[::-1]

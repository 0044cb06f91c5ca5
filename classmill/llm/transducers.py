"""A SentencePiece model compiled into weighted finite-state transducers over the tropical semiring.

    ids = shortest path of (text o normaliser o lexicon o merge filter)

- The *normaliser* is deterministic: longest-match rewriting, then whitespace handling.
- The *lexicon* is the closure of the trie of pieces. An arc consumes a piece and emits its id, and an out-of-vocabulary
  character has a fallback arc that emits its bytes. In a unigram model, an arc's weight is the piece's negative
  log-probability.
- BPE scores are merge priorities, not additive weights, so all BPE arcs have weight 0 and the *merge filter* assigns
  infinite weight to adjacent pieces that BPE would have merged differently. Exactly one path has finite weight, and it
  is the BPE segmentation (Berglund and van der Merwe 2023).

The composition is lazy: states are built only when an input reaches them.
"""

from __future__ import annotations

import re
from array import array
from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from math import inf

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
ARC_CACHE_SIZE = 1 << 18
# Inputs up to this length cache the best path for each prefix so that the next input can reuse it.
MAX_SHARED_CHARACTERS = 256
PieceType = ModelProto.SentencePiece

# (input characters, input length, output ids in reverse order, weight)
Arc = tuple[str, int, tuple[int, ...], float]


class Normaliser:
    """Applies the model's rewrite rules (a double-array trie over UTF-8 bytes) and its whitespace options."""

    def __init__(self, spec: NormalizerSpec):
        rules, self.spec = spec.precompiled_charsmap, spec
        size = int.from_bytes(rules[:4], "little")
        self._states = np.frombuffer(rules[4 : 4 + size], "<u4").tolist()
        self._outputs = rules[4 + size :]

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._states:
            text = self._rewritten(text.encode()).decode()
        if self.spec.remove_extra_whitespaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        text = (" " * self.spec.add_dummy_prefix + text).replace(" ", SPACE)
        return text.rstrip(SPACE) if self.spec.remove_extra_whitespaces else text

    def _rewritten(self, source: bytes) -> bytearray:
        start, rewritten = 0, bytearray()
        while start < len(source):
            state = self._arcs(0)
            output = source[start : start + 1]
            stop = start + 1
            for pos in range(start, len(source)):
                state ^= source[pos]
                unit = self._states[state]
                if unit & 0x800000FF != source[pos]:
                    break
                state ^= self._arcs(state)
                if unit & 0x100:
                    output_start = self._states[state] & 0x7FFFFFFF
                    output = self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ]
                    stop = pos + 1
            rewritten += output
            start = stop
        return rewritten

    def _arcs(self, state: int) -> int:
        unit = self._states[state]
        return unit >> 10 << (8 if unit & 0x200 else 0)


class PieceTransducer:
    """Lexicon transducer with fallback arcs and, for BPE, the merge filter."""

    def __init__(self, model: ModelProto):
        trainer = model.trainer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer.treat_whitespace_as_suffix
            or not model.normalizer_spec.escape_whitespaces
            or any(
                piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                "expected a unigram or BPE model with leading space marks and only ordinary pieces"
            )
        is_bpe = trainer.model_type == TrainerSpec.BPE
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == PieceType.NORMAL
        }
        ids = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
        self._prefixes = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        self._arcs = {
            piece: (piece, len(piece), (ids[piece],), 0.0 if is_bpe else -score)
            for piece, score in self._scores.items()
        }
        self._longest_piece = max(map(len, self._scores), default=1)
        self._step = lru_cache(ARC_CACHE_SIZE)(self._transition)
        self._byte_ids = (
            [ids[f"<0x{byte:02X}>"] for byte in range(256)]
            if trainer.byte_fallback
            else None
        )
        self._fallback_weight = (
            0.0 if is_bpe else UNKNOWN_PENALTY - min(self._scores.values())
        )
        self._may_follow = (
            lru_cache(ARC_CACHE_SIZE)(self._survive_merging)
            if is_bpe
            else lambda left, right: True
        )
        self.unknown_id = trainer.unk_id
        self.splits_at_words = SPACE in self._scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in self._scores
        )

    def shortest_paths(self, inputs: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shortest-path ids of normalised inputs, and the offsets delimiting each input's ids.

        Each position has a lexicon state and a best path, stored as (weight, last piece, its ids, backpointer). Both
        depend only on the prefix read so far, so sorted inputs reuse the results for their common prefixes.
        """
        step = self._step
        may_follow = self._may_follow
        output = array("i")
        offsets = array("q", [0])
        prev_text = ""
        states = [""]
        paths = [(0.0, "", (), None)]
        for text in inputs:
            if len(text) > MAX_SHARED_CHARACTERS:
                output += self._long_path(text)
                offsets.append(len(output))
                continue
            prefix_length = 0
            for prev_character, character in zip(prev_text, text):
                if prev_character != character:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], paths[prefix_length + 1 :]
            for character in text[prefix_length:]:
                (state, arcs), min_weight = step(states[-1], character), inf
                for piece, length, ids, weight in arcs:
                    path = paths[-length]
                    if path[0] + weight < min_weight and may_follow(path[1], piece):
                        min_weight = path[0] + weight
                        best_path = min_weight, piece, ids, path
                states.append(state)
                paths.append(best_path)
            prev_text = text
            path = paths[-1]
            reversed_ids = []
            while path:
                reversed_ids += path[2]
                path = path[3]
            output.fromlist(reversed_ids[::-1])
            offsets.append(len(output))
        return np.asarray(output), np.asarray(offsets)

    def _long_path(self, text: str) -> array:
        """Return the shortest-path ids of a long input, using two bytes per character for backtracking.

        Once a path can no longer be extended, only the length of its last arc is stored.
        """
        step, may_follow = self._step, self._may_follow
        state = ""
        paths = deque([(0.0, "")], self._longest_piece)
        lengths = array("H")
        for character in text:
            (state, arcs), min_weight = step(state, character), inf
            for piece, length, _, weight in arcs:
                path_weight, prev_piece = paths[-length]
                if path_weight + weight < min_weight and may_follow(prev_piece, piece):
                    min_weight = path_weight + weight
                    best_piece = piece
            paths.append((min_weight, best_piece))
            lengths.append(len(best_piece))
        ids, stop = array("i"), len(text)
        while stop:
            piece = text[stop - lengths[stop - 1] : stop]
            ids.extend((self._arcs.get(piece) or self._fallback(piece))[2])
            stop -= len(piece)
        ids.reverse()
        return ids

    def _fallback(self, character: str) -> Arc:
        ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self.unknown_id]
        )
        return character, 1, tuple(ids[::-1]), self._fallback_weight

    def _transition(self, state: str, character: str) -> tuple[str, tuple[Arc, ...]]:
        """Return the next lexicon state (the longest input suffix that is a piece prefix) and its incoming arcs."""
        suffixes = [(state + character)[start:] for start in range(len(state) + 2)]
        arcs = [self._arcs[suffix] for suffix in suffixes if suffix in self._arcs]
        if character not in self._arcs:
            arcs.append(self._fallback(character))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), tuple(
            arcs
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        """Apply the merge filter: check whether running BPE on `left + right` reproduces the same two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in zip(parts, parts[1:])
            ]
            if max(scores) == -inf:
                break
            merge_idx = scores.index(max(scores))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])

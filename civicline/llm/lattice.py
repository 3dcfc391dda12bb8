"""Segmentation lattice of words over a subword vocabulary."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from civicline.llm.arrays import get_byte_buffers, run_offsets

_WORD_START = "▁"


class PieceVocabulary:
    """A SentencePiece vocabulary as byte strings, with probabilities derived from the model scores.

    Unigram scores are log probabilities. BPE scores are only ranks, so they are converted to
    probabilities using Zipf's law. Every single byte is included as a fallback piece so that any
    word can be segmented. Words start with a space; pieces that span words are excluded.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        exclusion_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in exclusion_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(1 + np.argsort(-scores, kind="stable").argsort())
        weights = {bytes([byte]): scores.min() for byte in range(256)}
        for piece_id, score in zip(piece_ids, scores, strict=True):
            piece = model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            if b" " not in piece[1:]:
                weights[piece] = score
        self.spellings = list(weights)
        self.log_probs = np.fromiter(weights.values(), float)
        self.log_probs -= np.logaddexp.reduce(self.log_probs)

        # Build a trie. For node n > 0, transition `_steps[n - 1]` packs its parent and last byte.
        nodes = {b"": 0}
        for piece in self.spellings:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.spellings]] = range(
            len(self.spellings)
        )

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every vocabulary match in `data`."""
        matches, length = [], 0
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        data = np.append(data, np.uint8(ord(" ")))
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            matches.append(
                (
                    starts[piece_ids >= 0],
                    starts[piece_ids >= 0] + length,
                    piece_ids[piece_ids >= 0],
                )
            )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """All segmentations of one or more words, with an edge for each occurrence of a piece.

    The lattice splits into independent segments at positions that no piece spans, including all
    word boundaries. The forward and backward passes are vectorized across segments, advance one
    byte per step, and run entirely in log space.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        data, word_offsets = get_byte_buffers(
            pc.binary_join_element_wise("", words, " ")
        )
        starts, ends, piece_ids = vocabulary.occurrences(data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        edge_segments = is_boundary.cumsum()[starts] - 1

        depth = starts - boundaries[edge_segments]
        order = depth.astype(np.min_scalar_type(depth.max())).argsort(kind="stable")
        self._steps = [slice(*step) for step in pairwise(run_offsets(depth[order]))]
        self._piece = piece_ids[order]
        self._segment = edge_segments[order]
        # Offset node ids by the segment id so that each segment has its own start and end nodes.
        self._tail, self._head = (
            starts[order] + self._segment,
            ends[order] + self._segment,
        )
        segment_ids = np.arange(len(boundaries) - 1)
        self._first = boundaries[:-1] + segment_ids
        self._last = boundaries[1:] + segment_ids
        self._word = np.searchsorted(word_offsets, boundaries[:-1], "right") - 1

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        forward = self._sweep(log_probs[self._piece], backwards=False)
        return np.bincount(self._word, forward[self._last])

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        weights = log_probs[self._piece]
        forward = self._sweep(weights, False)
        backward = self._sweep(weights, True)
        edge_log_probs = forward[self._tail] + weights + backward[self._head]
        posteriors = np.exp(edge_log_probs - forward[self._last][self._segment])
        edge_counts = posteriors * word_counts[self._word][self._segment]
        return np.bincount(self._piece, edge_counts, len(log_probs))

    def _sweep(self, weights: np.ndarray, backwards: bool) -> np.ndarray:
        source, target = (
            (self._head, self._tail) if backwards else (self._tail, self._head)
        )
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[self._last if backwards else self._first] = 0
        for step in reversed(self._steps) if backwards else self._steps:
            np.logaddexp.at(
                log_sums, target[step], log_sums[source[step]] + weights[step]
            )
        return log_sums

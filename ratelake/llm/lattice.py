"""Subword segmentation lattices, marginalised with the forward algorithm."""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from ratelake.llm.arrays import run_start_mask, offsets_to_row_indices


def read_pieces(path: str) -> tuple[bytes, ...]:
    """Read a rank file with one base64-encoded piece per line, appending any missing single-byte pieces."""
    pieces = [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]
    return tuple(
        dict.fromkeys([*filter(None, pieces), *(bytes([byte]) for byte in range(256))])
    )


class PieceTrie:
    """Byte trie that finds all piece occurrences, vectorised over start positions."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_states] = np.arange(len(pieces))

    def matches(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and piece ID of every match that does not cross a word boundary."""
        byte_values = np.frombuffer(data, np.uint8)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = stops = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        match_arrays = [np.empty((3, 0), np.int64)]
        while len(starts):
            states = self._steps.get_indexer(states << 8 | byte_values[stops]) + 1
            stops = stops + 1
            piece_ids = self._piece_at[states]
            match_arrays.append(np.stack([starts, stops, piece_ids])[:, piece_ids >= 0])
            is_active = (states > 0) & (stops < word_ends[starts])
            starts = starts[is_active]
            stops = stops[is_active]
            states = states[is_active]
        return tuple(np.concatenate(match_arrays, axis=1))


class Lattice:
    """Lattice over non-empty words: nodes are byte positions, edges are pieces and each path is a segmentation.

    A position that no piece spans is a cut point shared by all paths. The sub-lattices between cut points are
    independent and processed together, so even a very long word takes only as many steps as its longest sub-lattice.
    """

    def __init__(self, trie: PieceTrie, data: bytes, offsets: np.ndarray):
        starts, stops, self.pieces = trie.matches(data, offsets)
        self.words = offsets_to_row_indices(offsets)[starts]
        n_spanning = np.cumsum(
            np.bincount(starts + 1, minlength=len(data) + 1) - np.bincount(stops)
        )
        cut_points = np.flatnonzero(n_spanning == 0)
        self._stretches = offsets_to_row_indices(cut_points)[starts]
        self._word_starts = np.searchsorted(cut_points, offsets[:-1])
        # A sub-lattice of n bytes has n + 1 nodes, so shift each edge by its sub-lattice index (``_stretches``).
        self._sources, self._targets = starts + self._stretches, stops + self._stretches
        sublattice_indices = np.arange(len(cut_points) - 1)
        self._firsts = cut_points[:-1] + sublattice_indices
        self._lasts = cut_points[1:] + sublattice_indices
        self._n_nodes = len(data) + len(sublattice_indices)

    def log_likelihoods(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over its paths. Edge scores may have a column per model."""
        return np.add.reduceat(
            self._forward(edge_scores)[self._lasts], self._word_starts
        )

    def edge_posteriors(self, edge_scores: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, using the forward-backward algorithm."""
        forward = self._forward(edge_scores)
        end_nodes = self._lasts[self._stretches]
        backward = self._sweep(
            self._targets, self._sources, end_nodes - self._sources, edge_scores
        )
        return np.exp(
            forward[self._sources]
            + edge_scores
            + backward[self._targets]
            - forward[end_nodes]
        )

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._sources,
            self._targets,
            self._targets - self._firsts[self._stretches],
            edge_scores,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of path scores into each node, batching nodes of equal depth across sub-lattices."""
        totals = np.zeros((self._n_nodes, *scores.shape[1:]))
        order = np.argsort(depths * self._n_nodes + targets)
        for edges in np.split(order, np.flatnonzero(run_start_mask(depths[order])))[1:]:
            group_starts = np.flatnonzero(run_start_mask(targets[edges]))
            totals[targets[edges[group_starts]]] = np.logaddexp.reduceat(
                totals[sources[edges]] + scores[edges], group_starts
            )
        return totals

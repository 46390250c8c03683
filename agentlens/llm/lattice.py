"""All vocabulary pieces in many chunks of text at once, laid out for sweeps from left to right."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from agentlens.llm.vocabulary import Vocabulary


class Lattice:
    """Nodes are places between characters: a chunk of n characters has n + 1, numbered in a row.

    Candidates are the pieces that end at a node, in order of the node and then of
    their start. ``piece`` is an id, or -1 minus the code point for a character
    that has no piece of its own.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: list[str]) -> None:
        size = np.fromiter(map(len, chunks), np.int64, len(chunks))
        self.last = np.cumsum(size + 1) - 1
        self.nodes = int(self.last[-1]) + 1
        # The character in front of each chunk belongs to its start node; nothing reads it.
        codes = np.frombuffer("\0".join(["", *chunks]).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        depth = np.arange(self.nodes) - np.repeat(self.last - size, size + 1)
        self._by_depth = np.argsort(depth.astype(np.int16 if size.max() < 2**15 else np.int64), kind="stable")
        self._bounds = np.cumsum(np.bincount(depth))

        automaton, state = vocabulary.automaton, np.zeros(self.nodes, dtype=np.int64)
        for low, high in zip(self._bounds[:-1], self._bounds[1:]):
            nodes = self._by_depth[low:high]
            state[nodes] = automaton.step(state[nodes - 1], codes[nodes])
        each = automaton.first[state + 1] - automaton.first[state]
        end = np.repeat(np.arange(self.nodes), each)
        found = automaton.found[np.arange(len(end)) + np.repeat(automaton.first[state] - (np.cumsum(each) - each), each)]
        length, piece, score = vocabulary.lengths[found], vocabulary.ids[found], vocabulary.scores[found]

        lacking = np.flatnonzero(~vocabulary.has_single[codes] & (depth > 0))
        if len(lacking):
            at = np.searchsorted(end, lacking, side="right")
            end, length = np.insert(end, at, lacking), np.insert(length, at, 1)
            piece, score = np.insert(piece, at, -1 - codes[lacking]), np.insert(score, at, vocabulary.unknown)
            each[lacking] += 1
        self.end, self.start, self.length, self.piece, self.score = end, end - length, length, piece, score
        self.first = np.concatenate([[0], np.cumsum(each)])

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(nodes, candidates, each node's first place among them) for the first, second, ... node of all chunks."""
        for low, high in zip(self._bounds[:-1], self._bounds[1:]):
            nodes = self._by_depth[low:high]
            each = self.first[nodes + 1] - self.first[nodes]
            begins = np.cumsum(each) - each
            yield nodes, np.arange(each.sum()) + np.repeat(self.first[nodes] - begins, each), begins

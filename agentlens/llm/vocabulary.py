"""A subword vocabulary with unigram log-probabilities, read from a SentencePiece model file.

Texts are cut into chunks at word starts and at characters that no piece
holds. No piece reaches over such a cut, so segmentations of a text are
those of its chunks put together, and work on a chunk can be kept for its next
occurrence.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import sentencepiece

from agentlens.llm.texts import Table

SPACE_MARK = "▁"


def default_model() -> str:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Automaton:
    """An Aho-Corasick automaton in arrays, so that many chunks can take a step at once.

    States are the prefixes of the pieces, 0 the empty one. ``found`` lists, from
    ``first[state]`` on, the pieces that end in a state, the longest first.
    """

    moves: Table
    fail: np.ndarray
    first: np.ndarray
    found: np.ndarray

    @classmethod
    def of(cls, pieces: list[str]) -> Automaton:
        place = {text: k for k, text in enumerate(pieces)}
        prefixes = ["", *sorted({text[:n] for text in pieces for n in range(1, len(text) + 1)}, key=lambda x: (len(x), x))]
        state = {text: k for k, text in enumerate(prefixes)}
        fail = [next((state[text[k:]] for k in range(1, len(text)) if text[k:] in state), 0) for text in prefixes]
        found = [[place[text[k:]] for k in range(len(text)) if text[k:] in place] for text in prefixes]
        keys = [cls.key(state[text[:-1]], ord(text[-1])) for text in prefixes[1:]]
        return cls(Table.of(np.array(keys, dtype=np.uint64), np.arange(1, len(prefixes))), np.array(fail),
                   np.cumsum([0, *map(len, found)]), np.array([k for each in found for k in each]))

    @staticmethod
    def key(state, code):
        return state * 0x110000 + code

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states after one more character each."""
        after, open_ = np.zeros(len(state), dtype=np.int64), np.arange(len(state))
        while len(open_):
            row = self.moves.find(self.key(state[open_], code[open_]).astype(np.uint64))
            after[open_[row >= 0]] = self.moves.values[row[row >= 0]]
            # Without a move, the longest suffix that is a prefix tries; the empty one stays.
            open_ = open_[(row < 0) & (state[open_] > 0)]
            state = state.copy()
            state[open_] = self.fail[state[open_]]
        return after


@dataclass
class Vocabulary:
    """``pieces``: text (a space for the word mark), id and log-probability; ``byte_ids``: the 256 ids of single bytes."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    unknown: float = field(init=False)

    def __post_init__(self) -> None:
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary must hold a piece for each of the 256 bytes")
        if any(" " in text.lstrip(" ") for text, _, _ in self.pieces):
            raise ValueError("a piece reaches over a word start")
        # The penalty that SentencePiece gives a character without a piece.
        self.unknown = min(score for _, _, score in self.pieces) - 10

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model. Merge ranks, which a byte-pair model has in place of scores, become log-probabilities by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if all(scores[i] == int(scores[i]) for i in plain):
            total = sum(1 / (2 - scores[i]) for i in plain)
            scores = [-math.log((2 - score) * total) for score in scores]
        return cls([(model.id_to_piece(i).replace(SPACE_MARK, " "), i, scores[i]) for i in plain], [i for i in ids if model.is_byte(i)])

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton.of([text for text, _, _ in self.pieces])

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(text) for text, _, _ in self.pieces])

    @cached_property
    def ids(self) -> np.ndarray:
        return np.array([number for _, number, _ in self.pieces])

    @cached_property
    def scores(self) -> np.ndarray:
        return np.array([score for _, _, score in self.pieces])

    @cached_property
    def has_single(self) -> np.ndarray:
        """Per code point, whether a piece is just that character."""
        table = np.zeros(0x110000, dtype=bool)
        table[[ord(text) for text, _, _ in self.pieces if len(text) == 1]] = True
        return table

    @cached_property
    def chunk_pattern(self) -> re.Pattern[str]:
        held = {c for text, _, _ in self.pieces for c in text}
        cuts = "".join(c for c in "\n\t\r" if c not in held)
        return re.compile(f" *[^ {cuts}]+| +" + (f"|[{cuts}]" if cuts else ""))

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "unknown": self.unknown}

"""Token counts by a Viterbi search that carries no tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a chunk of text. Each
position keeps the score of its best segmentation and the number of pieces in
it. Ties go as in the tokenizer: of equal scores the one whose last piece
starts first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.lattice import Lattice
from agentlens.llm.texts import groups
from agentlens.llm.vocabulary import Vocabulary, default_model

#: Chunks whose counts a Python worker remembers.
REMEMBERED = 500_000


def token_counts(vocabulary: Vocabulary, chunks: list[str]) -> np.ndarray:
    """Number of pieces in the best segmentation of each chunk."""
    lattice = Lattice(vocabulary, chunks)
    best, count = np.zeros(lattice.nodes), np.zeros(lattice.nodes, dtype=np.int64)
    # A character without a piece of its own takes one token a byte of its UTF-8 form.
    tokens = np.where(lattice.piece < 0, 1 + np.searchsorted([0x80, 0x800, 0x10000], -1 - lattice.piece, side="right"), 1)
    for nodes, candidates, begins in lattice.steps():
        score = best[lattice.start[candidates]] + lattice.score[candidates]
        best[nodes] = np.maximum.reduceat(score, begins)
        equal = candidates[score == best[lattice.end[candidates]]][::-1]
        # Of equal ones the first in order is written last.
        count[lattice.end[equal]] = count[lattice.start[equal]] + tokens[equal]
    return count[lattice.last]


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row ``doc_id, n_tokens`` per row: the length of the most probable segmentation of the whole text.

    A text is read as if a space stood before it, as SentencePiece does. Bytes of
    characters that the vocabulary lacks count one each. A null or empty text has
    0 tokens. Rows are counted one by one, repeated or not; null ids stay null.
    Other columns are not read; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        chunks, counts = vocabulary.chunk_pattern.findall, {}
        for batch in groups(batches):
            lists = [chunks(" " + text) if text else [] for text in batch.column("text").to_pylist()]
            new = list(set().union(*lists).difference(counts))
            if new:
                counts.update(zip(new, token_counts(vocabulary, new).tolist()))
            numbers = [sum(map(counts.__getitem__, each)) for each in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(numbers, pa.int64())], names=["doc_id", "n_tokens"])
            if len(counts) > REMEMBERED:
                counts.clear()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the default vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), Vocabulary.load(default_model()))

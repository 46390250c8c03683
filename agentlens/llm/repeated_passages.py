"""Removal of passages that repeat across documents, by seed and extend.

Seeds are winnowed anchors: of every window of 50 words, the run of 19 words
with the smallest hash. The choice depends on the window's words alone, so equal
windows in two documents always choose equal anchors. Documents are joined on
their anchors; an anchor that occurs in one document only proves that none of
its windows repeat. A shared anchor is extended both ways, to every window of
threshold length that chose it, and the windows of all documents meet in one
aggregate that keeps the smallest document. Overlapping repeated windows make
up the maximal repeats. A passage with n copies costs n rows a window, not n²
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import stored_table
from agentlens.llm.texts import Words, groups, joined, mix, words_of

WINDOW_WORDS = 50
ANCHOR_WORDS = 19


def _smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, anchor, hash) of every window of ``size`` words."""
    anchor_words = min(ANCHOR_WORDS, size)
    text, whole = words.runs(size)
    if not len(text):
        return text, text, whole, whole
    runs = words.runs(anchor_words)
    # Positions count words of the whole group, so that runs of all texts lie on one line.
    at = np.full(len(words.hash), np.iinfo(np.uint64).max, dtype=np.uint64)
    each = np.maximum(words.counts - anchor_words + 1, 0)
    at[np.arange(len(runs[0])) - np.repeat(np.cumsum(each) - each, each) + words.first[runs[0]]] = runs[1]
    smallest = _smallest_of(at, size - anchor_words + 1)
    each = np.maximum(words.counts - size + 1, 0)
    position = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    return text, position, smallest[position + words.first[text]], whole


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            text, _, anchor, _ = _windows(words_of(batch.column("text")), window)
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(ids[text[new]]), pa.array(anchor[new].view(np.int64))], names=["doc_id", "anchor"])

    return documents.mapInArrow(choose, "doc_id long, anchor long")


def _extended(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor, window, position`` of the windows whose anchor is among ``anchors`` of the row."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            text, position, anchor, whole = _windows(words_of(batch.column("text")), window)
            shared = batch.column("anchors")
            owner = np.repeat(np.arange(len(batch)), np.diff(shared.offsets.to_numpy()))
            wanted = mix(shared.flatten().to_numpy().view(np.uint64) + mix(owner.astype(np.uint64)))
            keep = np.isin(mix(anchor + mix(text.astype(np.uint64))), wanted)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text[keep]]), pa.array(anchor[keep].view(np.int64)), pa.array(whole[keep].view(np.int64)), pa.array(position[keep].astype(np.int32))],
                names=["doc_id", "anchor", "window", "position"],
            )

    return documents.mapInArrow(extend, "doc_id long, anchor long, window long, position int")


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, position`` of every window of words that also starts in a document with a smaller id."""
    anchors = stored_table(_anchors(documents, window))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored_table(_extended(documents.join(wanted, "doc_id"), window))
    first = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return windows.join(first, ["anchor", "window"]).where("doc_id > first").select("doc_id", "position")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take out every word that lies in a repeated window.

    Returns ``doc_id, n_words, n_removed, kept_text``, one row per document. A
    word is a run of characters other than ASCII white space and is compared
    unchanged. It is removed if a window of ``window`` words of its document
    covers it and the same words also start in a document with a smaller id.
    Windows are judged on the input, not on what is left. Kept words are joined
    by one space. Null texts have no words. Repeats within one document stay, as
    do those among rows that repeat an id. Rows with a null id are returned
    whole. Other columns are not read; an empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with_id = documents.where("doc_id is not null")
    # A document has at most one position per word, which bounds the list. Stored, so that the windows' shuffle files are gone before texts are joined.
    repeats = stored_table(repeated_windows(with_id, window).groupBy("doc_id").agg(F.collect_set("position").alias("positions")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = words_of(batch.column("text"))
            lists = batch.column("positions")
            owner = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
            start = lists.flatten().to_numpy() + words.first[owner]
            fits = start + window <= words.first[owner + 1]
            depth = np.zeros(len(words.hash) + 1, dtype=np.int64)
            np.add.at(depth, start[fits], 1)
            np.add.at(depth, start[fits] + window, -1)
            kept = np.cumsum(depth[:-1]) == 0
            texts = joined(words, kept)
            removed = np.bincount(np.repeat(np.arange(len(batch)), words.counts), weights=~kept, minlength=len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(removed), texts],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return documents.join(repeats, "doc_id", "left").select("doc_id", "text", "positions").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept and removed in every document, with a digest of the kept text."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

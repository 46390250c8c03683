"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a weighted set: its runs of five words, each with its count. The
signature follows DartMinHash: every element owns a region as wide as its
weight, hashed darts fall on the region in order of time, each dart names one
signature coordinate, and a coordinate keeps its earliest dart. Two documents
agree in a coordinate with a probability equal to their weighted Jaccard
similarity. Heavy documents need only the first few darts of each element, so
the work is in proportion to the text and not to text times coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import cut_lineage, pairs_by_rare_runs, shared_buckets, similar_groups
from agentlens.llm.texts import groups, mix, run_hashes, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 32 bands of 8 coordinates find a pair of similarity 0.8 with probability 0.997, one of 0.85 with 0.9999.
BANDS, BAND_ROWS = 32, 8

#: A Python worker remembers the strips of so many texts of up to so many characters while it compares pairs.
REMEMBERED_TEXTS, REMEMBERED_CHARACTERS = 4096, 8192

#: Up to so many ids, 8 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _strips(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One strip of width 1 per unit of weight: the j-th copy of a shingle in a text gets the j-th strip."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.arange(len(text))
    copy = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, mix(shingle + copy.astype(np.uint64) * _STEP)


def dart_signatures(text: np.ndarray, strip: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """``[text, coordinate]``: the time of the earliest dart; equal times mean the same dart.

    Times of darts on a strip are a Poisson process drawn from the strip's hash.
    A text looks at the darts before its horizon, which is set so that about
    k (log k + 3) fall; if a coordinate stays empty the horizon is doubled.
    """
    earliest = np.full((texts, coordinates), np.inf)
    weight = np.bincount(text, minlength=texts)
    horizon = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1)
    while len(text):
        owner, key, time, number, block = text, strip, np.zeros(len(text)), np.uint64(1), 4
        while len(owner):
            steps = number + np.arange(block, dtype=np.uint64)
            darts = mix(key[:, None] + steps * _STEP)
            times = time[:, None] + np.cumsum(-np.log(((darts >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53), axis=1)
            within = times < horizon[owner][:, None]
            row = np.nonzero(within)[0]
            coordinate = (mix(darts[within]) >> np.uint64(32)) % np.uint64(coordinates)
            np.minimum.at(earliest.reshape(-1), owner[row] * coordinates + coordinate.astype(np.int64), times[within])
            more = within[:, -1]
            owner, key, time = owner[more], key[more], times[more, -1]
            number, block = number + np.uint64(block), min(block * 2, 256)
        missing = np.isinf(earliest).any(axis=1) & (weight > 0)
        again = missing[text]
        text, strip = text[again], strip[again]
        horizon = horizon * 2
    return earliest


def _weighted_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return _strips(*words_of(pc.utf8_lower(texts.cast(pa.large_string()))).runs(words, short=True))


def _sorted_strips(text: str, words: int) -> np.ndarray:
    """The strips of one text, which are distinct, in order."""
    return np.sort(_weighted_shingles(pa.array([text]), words)[1])


_remembered_strips = lru_cache(maxsize=REMEMBERED_TEXTS)(_sorted_strips)


def _similarity(a: str, b: str, words: int) -> float:
    x, y = ((_remembered_strips if len(text) <= REMEMBERED_CHARACTERS else _sorted_strips)(text, words) for text in (a, b))
    both = np.sort(np.concatenate([x, y]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / max(len(both) - shared, 1)


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id, content, bands``: a hash of the weighted set, null for a text without words, and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            text, strip = _weighted_shingles(batch.column("text"), shingle_words)
            count = len(batch)
            earliest = dart_signatures(text, strip, count, bands * band_rows)
            darts = mix(earliest.view(np.uint64))
            starts = np.arange(count * bands) * band_rows
            hashes = run_hashes(darts.reshape(-1), starts, starts + band_rows) + np.tile(np.arange(bands, dtype=np.uint64) * _STEP, count)
            content = np.zeros(count, dtype=np.uint64)
            np.add.at(content, text, mix(strip ^ _STEP))
            empty = np.bincount(text, minlength=count) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(content.view(np.int64), mask=empty),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, (count + 1) * bands, bands, dtype=np.int32)), pa.array(mix(hashes).view(np.int64))),
                ],
                names=["doc_id", "content", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, content long, bands array<long>")


def weighted_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, runs``: the weighted shingles of the documents whose ids are in ``wanted``, as distinct hashes."""
    ids = cut_lineage(wanted.select(F.col("id").alias("doc_id")).distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            text, strip = _weighted_shingles(batch.column("text"), shingle_words)
            offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(strip.view(np.int64)))], names=["id", "runs"])

    # Rows that repeat an id count as one document.
    return documents.join(ids, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(take, "id long, runs array<long>")


def similarity(pairs: DataFrame, documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``pairs(a, b)`` with the exact weighted Jaccard similarity of the two documents."""
    text = documents.select("doc_id", "text")
    both = (
        pairs.join(text.select(F.col("doc_id").alias("a"), F.col("text").alias("text")), "a")
        .join(text.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One text is in many pairs, so its strips are worth keeping.
        for batch in groups(batches):
            found = [_similarity(a, b, shingle_words) for a, b in zip(batch.column("text").to_pylist(), batch.column("other").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    return both.select("a", "b", "text", "other").mapInArrow(compare, "a long, b long, similarity double")


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row ``doc_id, class_id, is_copy`` per document; ``class_id`` is the smallest id of its class.

    Two documents are linked if the weighted Jaccard similarity of their
    lower-cased five-word shingles is at least ``threshold``; a class is a
    connected set. A text of fewer than five words is one shingle. A text that
    is null or has no word is alone in its class. Rows with a null id are left
    out, and rows that repeat an id count as one document. Columns other than
    ``doc_id`` and ``text`` are not read. An empty table gives an empty result.

    Documents with equal sets fall together first, on a hash, so that a group of
    copies takes part once. ``is_copy`` tells such a copy from its first document.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = cut_lineage(signatures(documents, shingle_words))
    first = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    # A banded signature is equal for equal sets, so the first document's own row stands for all.
    originals = signed.join(first, "content").where("doc_id = first")
    buckets = originals.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))

    def verify(pairs: DataFrame) -> DataFrame:
        return similarity(pairs, documents, shingle_words).where(F.col("similarity") >= threshold)

    grouped = similar_groups(
        shared_buckets(buckets), verify, lambda apart: pairs_by_rare_runs(apart, weighted_sets(documents, apart, shingle_words), threshold))
    named = first.join(grouped, F.col("first") == F.col("id"), "left").select("content", "first", F.coalesce("group", "first").alias("class"))
    return (
        signed.select("doc_id", "content").join(named, "content", "left")
        .groupBy("doc_id").agg(F.coalesce(F.min("class"), F.col("doc_id")).alias("class_id"),
                               F.coalesce(F.min("first") != F.col("doc_id"), F.lit(False)).alias("is_copy"))
    )


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id; rows without an id stay."""
    drop = near_duplicate_classes(documents).where("class_id != doc_id").select("doc_id")
    return documents.join(drop, "doc_id", "left_anti").select(*documents.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Toxic texts by compression distance.

Two Zstandard dictionaries are trained: one on ordinary text, one on the words
that labelled toxic texts use far more often. Every window of a text is
compressed with the ordinary dictionary, and again with the toxic one in front of
it. Ordinary words cost the same both times, so the bytes that the second form
saves measure toxic wording, inflected and joined forms included. How many windows
pass each of a few thresholds decides the score, which is calibrated as a probability
on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.texts import Words, groups, mix, words_of

#: Consecutive words that are compressed together.
WINDOW_WORDS = 12
ORDINARY_BYTES, TOXIC_BYTES = 1 << 16, 1 << 10
LEVEL = 9
#: A word is toxic wording if toxic texts use it in so many places at least, and so many times as often as ordinary ones.
LEAST_PLACES, LIFT = 3, 8
#: Saved bytes from which a window counts, once for each threshold that it passes.
SAVED = (2, 3, 4, 6, 8)
#: The model is fitted on up to so many labelled texts of each class, drawn by a hash of their ids.
#: Texts of more characters are left out of the sample, which bounds what the driver holds.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 3000, 20_000


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=128, dict_size=len(dictionary), write_content_size=False, write_checksum=False, write_dict_id=False)
    # Without this the dictionary is read anew for every window.
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


def _sizes(compressor: zstandard.ZstdCompressor, data: bytes, segments: bytes) -> np.ndarray:
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, segments))
    return np.fromiter(map(len, packed), np.int64, len(packed))


def window_signs(texts: pa.Array, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """``[text, sign]``: windows past each threshold, the bytes saved by the best window, and all windows, as logarithms."""
    words = words_of(pc.utf8_lower(texts.cast(pa.large_string())))
    each = -(-words.counts // WINDOW_WORDS)
    text = np.repeat(np.arange(len(each)), each)
    signs = np.zeros((len(each), len(SAVED) + 2))
    if len(text):
        first = words.first[text] + WINDOW_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each))
        last = np.minimum(first + WINDOW_WORDS, words.first[text + 1]) - 1
        data = b" " + words.data.tobytes() + b" "
        # With the character before and after, so that words at the edges end as others do.
        segments = np.stack([words.start[first], words.end[last] - words.start[first] + 2], axis=1).astype("<u8").tobytes()
        saved = _sizes(ordinary, data, segments) - _sizes(toxic, data, segments)
        for k, least in enumerate(SAVED):
            signs[:, k] = np.bincount(text, weights=saved >= least, minlength=len(each))
        np.maximum.at(signs[:, -2], text, saved)
        signs[:, -1] = each
    return np.log1p(signs)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from, so all of it can stay
        return b"".join(samples)[-size:]


def _places(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """All words, then of each distinct one its hash, in how many different surroundings it stands, and one of its numbers.

    Copies of a text bring no new surroundings, so they count once.
    """
    words = words_of(pc.utf8_lower(pa.array(texts, pa.large_string())))
    around = np.zeros((2, len(words.hash)), dtype=np.uint64)
    around[0, 1:], around[1, :-1] = words.hash[:-1], words.hash[1:]
    filled = words.first[:-1][words.counts > 0]
    around[0, filled], around[1, words.first[1:][words.counts > 0] - 1] = 0, 0
    first = np.unique(mix(words.hash + mix(around[0] + mix(around[1]))), return_index=True)[1]
    hashes, at, counts = np.unique(words.hash[first], return_index=True, return_counts=True)
    return words, hashes, counts, first[at]


def _logistic(signs: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a ridge logistic regression, the constant last."""
    x = np.column_stack([signs, np.ones(len(signs))])
    ridge = np.diag([1.0] * signs.shape[1] + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (truth - likely)) - ridge @ beta
        step = np.linalg.solve((x.T * (weight * likely * (1 - likely))) @ x + ridge, slope)
        # Bounded steps keep separable classes from running away.
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


@dataclass
class Model:
    """``coefficients`` weigh the signs of a text; without any toxic wording to learn, ``toxic`` is empty and only the constant counts."""

    ordinary: bytes
    toxic: bytes
    coefficients: np.ndarray

    def scorer(self):
        ordinary, toxic = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

        def score(texts: pa.Array) -> np.ndarray:
            signs = window_signs(texts, ordinary, toxic)
            return 1 / (1 + np.exp(-np.clip(signs @ self.coefficients[:-1] + self.coefficients[-1], -30, 30)))

        return score


def train(toxic: list[str], ordinary: list[str], share: float) -> Model:
    """A model from texts of both classes; ``share`` is the share of toxic ones among all labelled texts."""
    # Every fourth text is kept from the dictionaries, for the calibration.
    unseen, seen = [x[::4] for x in (toxic, ordinary)], [[t for k, t in enumerate(x) if k % 4] for x in (toxic, ordinary)]
    words, hashes, there, example = _places(seen[0])
    _, others, counts, _ = _places(seen[1])
    elsewhere = np.zeros(len(hashes), dtype=np.int64)
    _, own, other = np.intersect1d(hashes, others, assume_unique=True, return_indices=True)
    elsewhere[own] = counts[other]
    rate = max(counts.sum(), 1) / max(there.sum(), 1)
    chosen = (there >= LEAST_PLACES) & (there * rate > LIFT * elsewhere)
    toxic_words = {words.data[words.start[k] : words.end[k]].tobytes(): int(n) for k, n in zip(example[chosen], there[chosen])}
    constant = np.zeros(len(SAVED) + 3)
    constant[-1] = np.log((share + 1e-6) / (1 - share + 1e-6))
    if not toxic_words or not any(unseen[1]):
        return Model(b" ", b"", constant)
    # Spread evenly, as the trainer looks at its samples part by part.
    samples = [b" " + word + b" " for k in range(max(toxic_words.values())) for word, n in sorted(toxic_words.items()) if n > k]
    plain = [" ".join(text.lower().split()).encode()[:4096] for text in seen[1]]
    model = Model(_dictionary([x for x in plain if x], ORDINARY_BYTES) or b" ", _dictionary(samples, TOXIC_BYTES), constant)
    signs = window_signs(pa.array(unseen[0] + unseen[1], pa.large_string()), _compressor(model.ordinary), _compressor(model.toxic + model.ordinary))
    truth = np.repeat([1.0, 0.0], [len(x) for x in unseen])
    weight = np.where(truth == 1, share / max(len(unseen[0]), 1), (1 - share) / max(len(unseen[1]), 1)) * len(truth)
    model.coefficients = _logistic(signs, truth, weight)
    return model


def fit(documents: DataFrame, labels: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learn from ``documents(doc_id, text)`` that meet ``learn`` and have a 0 or 1 in ``labels(doc_id, toxic)``."""
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = marks.where(learn)
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    classes = []
    for mark in (1, 0):
        ids = F.broadcast(known.where(F.col("toxic") == mark).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
        drawn = documents.where(F.length("text").between(1, SAMPLE_CHARACTERS)).join(ids, "doc_id").select("doc_id", "text")
        # Rows that repeat an id bring one text.
        classes.append([row["text"] for row in sorted(drawn.dropDuplicates(["doc_id"]).collect(), key=lambda row: row["doc_id"])])
    return train(*classes, counts.get(1, 0) / max(sum(counts.values()), 1))


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """One row ``doc_id, score`` per row of ``documents``: how likely the whole text is toxic, from 0 to 1.

    ``learn`` is a condition on ``doc_id``; only labels of rows that meet it are
    used, and of them up to ``sample_texts`` texts a class. A document with two
    labels counts as toxic if one of them says so; labels other than 0 and 1 are
    not used. Words are compared in lower case. Null and blank texts get the score
    of a text without windows. Rows are scored one by one, repeated or not, and null
    ids stay null. Without labels of both classes every score is the share of toxic
    labels. Other columns are not read; an empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(fit(rows, labels, learn, sample_texts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value.scorer()
        for batch in groups(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text")))], names=["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")


#: From this score on a document is reported as toxic.
REPORTED = 0.3


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids, by checksum, is kept out of the learning to measure it."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_toxicity(documents, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REPORTED).cast("int").alias("predicted"))

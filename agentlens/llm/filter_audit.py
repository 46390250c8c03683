"""What each filter of a cleaning chain removes, for every order of the filters at once.

A document's outcome under all orders follows from the set of filters that it
fails, its mask. Each mask has one big integer with a 64-bit field for every step
of every order; the field is 1 where that step removes such a document.
Adding up these integers updates every counter with one addition, and 64 bits a
field cannot overflow into the next. Three such blocks lie side by side in the
integer: all documents, the good ones and the toxic ones. All other
figures follow from these removals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import once

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
FIELD_BYTES = 8
#: Parts whose sums a task holds before it hands them on; sums of one part may come in several rows.
HELD_PARTS = 1000

#: Bits of a document's mask: the filters that it fails, in their order, then its two labels.
COPY, GOOD, TOXIC = 1 << 4, 1 << 5, 1 << 6


def packed_outcomes(mask: int) -> int:
    """The big integer of a mask: one document, then its removals as any, as a good and as a toxic one."""
    removed = np.zeros(STEPS, dtype="<u8")
    for k, order in enumerate(ORDERS):
        step = next((i for i, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            removed[k * len(FILTERS) + step] = 1
    blocks = [np.ones(1, dtype="<u8"), removed, removed * bool(mask & GOOD), removed * bool(mask & TOXIC)]
    return int.from_bytes(np.concatenate(blocks).astype("<u8").tobytes(), "little")


def _bytes(total: int) -> bytes:
    return total.to_bytes((1 + 3 * STEPS) * FIELD_BYTES, "little")


def _add_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, sums`` from rows ``part, mask, n``; a negative ``n`` takes documents back."""
    outcomes = [packed_outcomes(mask) for mask in range(1 << 7)]
    totals: dict[str, int] = defaultdict(int)
    for batch in batches:
        seen: Counter[tuple[str, int]] = Counter()
        for part, mask, n in zip(*(column.to_pylist() for column in batch.columns)):
            seen[part, mask] += n
        for (part, mask), n in seen.items():
            totals[part] += n * outcomes[mask]
        if len(totals) > HELD_PARTS:
            yield _sums(totals)
            totals.clear()
    yield _sums(totals)


def _sums(totals: dict[str, int]) -> pa.RecordBatch:
    # The sign is kept apart: a task may take back more than it adds.
    return pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.string()), pa.array([t < 0 for t in totals.values()], pa.bool_()), pa.array([_bytes(abs(t)) for t in totals.values()], pa.binary())],
        names=["part", "minus", "sums"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The report of each part, whose rows all come to one task."""
    totals: dict[str, int] = defaultdict(int)
    for batch in batches:
        for part, minus, sums in zip(*(column.to_pylist() for column in batch.columns)):
            totals[part] += -int.from_bytes(sums, "little") if minus else int.from_bytes(sums, "little")
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    for part, total in totals.items():
        fields = np.frombuffer(_bytes(total), dtype="<u8").astype(np.int64)
        removed, good, toxic = fields[1:].reshape(3, len(ORDERS), len(FILTERS))
        # In first place a filter removes all that fail it, in last place those that fail no other.
        failing, alone = np.zeros((2, len(FILTERS)), dtype=np.int64)
        failing[filters[:, 0]], alone[filters[:, -1]] = removed[:, 0], removed[:, -1]
        shares = np.zeros(len(FILTERS), dtype=np.int64)
        np.add.at(shares, filters.reshape(-1), removed.reshape(-1))
        kept = fields[0] - np.cumsum(removed, axis=1)
        columns = [kept, removed, failing[filters] - removed, alone[filters], good, toxic, shares[filters]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * STEPS), pa.array(np.repeat(ORDERS, len(FILTERS))), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
             *(pa.array(column.reshape(-1)) for column in columns)],
            names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def _bit(condition: Column, bit: int) -> Column:
    return F.when(condition, bit).otherwise(0)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters act together on ``documents(doc_id, text, source)``, per source and for all 120 orders.

    A text fails A with fewer than 50 words; B if under 65 % of its words are
    distinct; C if over 5 % of its characters are capitals from A to Z; D if it
    holds one of ``#$%&*|``; E if the same text stands in a document with a smaller
    id anywhere in the table. Words end at ASCII white space only.

    One row ``part, filter_order, step`` per source, order and step, with the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` (removed by it and marked so in ``labels(doc_id, quality, toxic)``)
    and ``shapley`` (removed by its filter over all orders). Null texts count as
    empty and null sources as an empty one. Rows with a null id come after all others. Rows that
    repeat an id each count; if they repeat the text too, all but one fail E. An id with
    several labels is good or toxic if one of them says so. Other columns are not
    read; an empty table gives an empty result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(_bit(F.col("quality") == 1, GOOD)).alias("good"), F.max(_bit(F.col("toxic") == 1, TOXIC)).alias("toxic"))
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    # Repeated white space makes an empty word, at the start only.
    words = texts.withColumn("words", once(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")))
    count, characters = F.size("words"), F.length("text")
    capitals = characters - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    mask = (
        _bit(count < 50, 1) + _bit(100 * F.size(F.array_distinct("words")).cast("long") < 65 * count.cast("long"), 2)
        + _bit(100 * capitals.cast("long") > 5 * characters.cast("long"), 4) + _bit(F.col("text").rlike(r"[#$%&*|]"), 8))
    small = words.select("doc_id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest"))
    marked = small.join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "digest", (F.col("mask") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("mask"))
    # Copies of a text fall together here before they are shuffled, however many there are.
    alike = marked.groupBy("digest", "part", "mask").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    # All count as copies, and the first document of each text is put right.
    firsts = alike.groupBy("digest").agg(F.min_by(F.struct("part", "mask"), F.struct("first", "part", "mask")).alias("x")).select("x.*")
    changes = (
        alike.select("part", (F.col("mask") + COPY).alias("mask"), "n")
        .unionAll(firsts.select("part", (F.col("mask") + COPY).alias("mask"), F.lit(-1).cast("long")))
        .unionAll(firsts.select("part", "mask", F.lit(1).cast("long"))))
    sums = changes.mapInArrow(_add_masks, "part string, minus boolean, sums binary")
    return sums.repartition("part").mapInArrow(
        _unpack, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")))

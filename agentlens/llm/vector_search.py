"""Exact top-k inner-product search with a bit-sliced index.

Vectors are quantised to integers. A block of vectors is stored as bitmaps:
one bitmap per attribute and binary digit, one bit per vector. A query adds
the slices of the attributes, weighted by its own digits, with bitmap
arithmetic (carry and sum bits of whole words). The top rows are then read off
the slices of the sum, most significant first, and the rows at the boundary
are settled by exact score and id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, and queries that are sent to it together.
BLOCK_ROWS = 4096
QUERY_ROWS = 2048


def slices(values: np.ndarray, depth: int) -> np.ndarray:
    """Bitmaps of non-negative integers: ``[attribute, digit, word]`` from ``[row, attribute]``."""
    padded = np.zeros((values.shape[1], -(-values.shape[0] // 64) * 64), dtype=np.int64)
    padded[:, : values.shape[0]] = values.T
    digits = (padded[:, None, :] >> np.arange(depth)[None, :, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of bit-sliced numbers ``[..., digit, word]`` of equal depth; one digit deeper."""
    out = np.empty((*a.shape[:-2], a.shape[-2] + 1, a.shape[-1]), dtype=np.uint64)
    carry = np.zeros_like(a[..., 0, :])
    for digit in range(a.shape[-2]):
        x, y = a[..., digit, :], b[..., digit, :]
        odd = x ^ y
        out[..., digit, :] = odd ^ carry
        carry = (x & y) | (odd & carry)
    out[..., -1, :] = carry
    return out


def total(terms: np.ndarray) -> np.ndarray:
    """Sum of ``[term, ..., digit, word]`` over the terms, pairwise."""
    while len(terms) > 1:
        if len(terms) % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:1])])
        terms = add(terms[0::2], terms[1::2])
    return terms[0]


def weighted_sum(index: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Slices of the inner product up to a constant.

    ``index`` holds the slices of each attribute, then the flipped slices, then
    zeros. A weight is written in signed binary digits, a third of which are not
    zero; a negative digit takes the flipped slices, so nothing is subtracted.
    """
    weight, attributes = np.abs(query), np.arange(len(query))
    half = weight >> 1
    odd = half ^ (weight + half)
    plus, minus = (weight + half) & odd, half & odd
    plus, minus = np.where(query > 0, plus, minus), np.where(query > 0, minus, plus)
    digits = range(max(1, int(weight.max(initial=0)).bit_length() + 1))
    terms = [np.concatenate([attributes[plus >> d & 1 == 1], attributes[minus >> d & 1 == 1] + len(query)]) for d in digits]
    chosen = np.full((max(1, *map(len, terms)), len(digits)), len(index) - 1)
    for d in digits:
        chosen[: len(terms[d]), d] = terms[d]
    sums = total(index[chosen])
    shifted = np.zeros((len(digits), len(digits) + sums.shape[1], index.shape[2]), dtype=np.uint64)
    for d in digits:
        shifted[d, d : d + sums.shape[1]] = sums[d]
    return total(shifted)


def top_rows(score: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest bit-sliced scores; of those equal to the k-th, the first ones."""
    sure, equal, found = np.zeros_like(allowed), allowed.copy(), 0
    for plane in score[::-1]:
        high = equal & plane
        count = int(np.bitwise_count(high).sum())
        if found + count > k:
            equal = high
        else:
            sure |= high
            found += count
            equal &= ~plane
    bits = lambda words: np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))
    return np.concatenate([bits(sure), bits(equal)[: k - found]])


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low = vectors.min(axis=0)
    above = vectors - low
    depth = max(1, int(above.max()).bit_length())
    index = slices(above, depth)
    index = np.concatenate([index, ~index, np.zeros_like(index[:1])])
    present = slices(np.ones((len(ids), 1), dtype=np.int64), 1)[0, 0]
    found = []
    for query, query_id in zip(queries, query_ids):
        allowed = present.copy()
        for row in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            allowed[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        rows = top_rows(weighted_sum(index, query), allowed, k)
        found.append((np.full(len(rows), query_id), ids[rows], vectors[rows] @ query))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
          scale: float = 256.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k best other rows of each query row by inner product of ``floor(scale * x)``.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query with fewer than k other rows gets them all. A vector that is null or
    holds a null, NaN or infinite component takes no part, nor does one whose id
    is null. Vectors must have one length. An empty table gives an empty result.
    Rows that repeat an id are separate candidates, but no row with a query's own id is one of its results.

    Each block of vectors meets each block of queries in one task, which keeps k
    rows a query, so that memory is bounded by the block sizes.
    """
    whole = (
        vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                F.col(vector_column).cast("array<double>").alias("x"))
        .where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .select("id", "asks", F.transform("x", lambda x: F.floor(x * scale)).alias("x"))
    )
    counts = whole.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, query_blocks = max(1, -(-counts.n // block_rows)), max(1, -(-counts.q // QUERY_ROWS))
    # Every query goes to every block of vectors: the stated query set against all rows.
    rows = whole.select("id", "x", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
    asked = whole.where("asks").select("id", "x", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("part"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        values = np.stack(block["x"].to_numpy()).astype(np.int64)
        ids = block["id"].to_numpy()
        return _search(values[~asks], ids[~asks], values[asks], ids[asks], k)

    found = rows.unionByName(asked).groupBy("block", "part").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)

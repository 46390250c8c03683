"""Runs of words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which words a period apart are equal, and which no
neighbouring word extends. Every run has a root that is the longest Lyndon word
from its place on, in one of the two orders of the words. So a text of n words has
at most 2n candidates. Each is extended both ways with two questions for the
longest common extension of two places, which a suffix tree of the text and one of
its reversal answer in constant time: the tour of a tree visits the suffixes in order, and
the lowest point between two of them is the length of what they share.

The trees are built where they can find something. Within a long run every short
sequence of words occurs again in the text, so only stretches of such sequences are
searched, whole and by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.texts import groups, joined, mix, words_of

#: A run counts from so many words and so many periods on.
LEAST_WORDS, LEAST_PERIODS = 24, 3
_FAR = 1 << 60


class SuffixTree:
    """Ukkonen's tree of ``symbols``, whole numbers from 0, built from left to right. The end of the text is symbol -1."""

    def __init__(self, symbols: list[int]) -> None:
        text = self.text = [*symbols, -1]
        self.start, self.stop, self.children = [0], [0], [{}]
        self.suffix = [-1]  # per node, the suffix that a leaf stands for
        link, start, stop, children = [0], self.start, self.stop, self.children
        node = edge = length = behind = leaves = 0
        for i, symbol in enumerate(text):
            behind += 1
            unlinked = 0
            while behind:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    target = node
                else:
                    size = min(stop[child], i + 1) - start[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    at = start[child] + length
                    if text[at] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # Split the edge where the symbols part.
                    target = len(start)
                    start.append(start[child]), stop.append(at), link.append(0), self.suffix.append(-1)
                    children.append({text[at]: child})
                    children[node][text[edge]], start[child] = target, at
                children[target][symbol] = len(start)
                start.append(i), stop.append(_FAR), link.append(0), self.suffix.append(leaves), children.append({})
                leaves += 1
                if unlinked:
                    link[unlinked] = target
                unlinked = target if child is not None else 0
                behind -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - behind + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the lowest depth of the tour between each and the one before it."""
        order, lows, low = [], [], 0
        start, stop, children, suffix = self.start, self.stop, self.children, self.suffix
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            low = depth if depth < low else low
            if suffix[node] >= 0:
                order.append(suffix[node]), lows.append(low)
                low = _FAR
                continue
            depth += stop[node] - start[node]
            symbols = sorted(children[node], reverse=not descending)
            if descending and symbols[0] < 0:  # the end comes first in both orders, so last on the stack
                symbols.append(symbols.pop(0))
            stack.extend([(children[node][symbol], depth) for symbol in symbols])
        return np.array(order), np.array(lows)


class CommonExtensions:
    """For pairs of places in a text, how many words they have in common from there on."""

    def __init__(self, order: np.ndarray, lows: np.ndarray) -> None:
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.table = [lows.astype(np.int32)]
        while 2 ** len(self.table) <= len(lows):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.table[k][low[own]], self.table[k][high[own] - (1 << int(k))])
        return out


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place on ends: at the next smaller suffix."""
    rank, count = rank.tolist(), len(rank)
    ends = [count] * count
    for i in range(count - 2, -1, -1):
        j = i + 1
        while rank[j] > rank[i]:
            j = ends[j]
        ends[i] = j
    return np.array(ends)


def runs_of(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """``[run, (start, length, period)]`` in order of start and period; ``least_periods`` is 2 or more."""
    count = len(symbols)
    if count < max(least_words, 2):
        return np.zeros((0, 3), dtype=np.int64)
    tree = SuffixTree(symbols.tolist())
    forward = CommonExtensions(*tree.tour())
    backward = CommonExtensions(*SuffixTree(symbols[::-1].tolist()).tour())
    down = np.empty(count + 1, dtype=np.int64)
    down[tree.tour(descending=True)[0]] = np.arange(count + 1)
    place = np.tile(np.arange(count), 2)
    end = np.concatenate([_lyndon_ends(rank)[:count] for rank in (forward.rank, down)])
    period = end - place
    # Place i of the text is the end before place count - i of its reversal.
    first, last = place - backward(count - place, count - end), end + forward(place, end)
    found = np.stack([first, last - first, period], axis=1)
    found = found[(found[:, 1] >= least_words) & (found[:, 1] >= least_periods * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(text: np.ndarray, values: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Word ranges in which every sequence of ``size`` words occurs twice in its text."""
    key = mix(values + mix(text.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    breaks = np.flatnonzero((np.diff(starts[at]) != 1) | (np.diff(text[at]) != 0)) + 1
    for part in np.split(at, breaks) if len(at) else []:
        yield int(starts[part[0]]), int(starts[part[-1]]) + size


def find_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row ``doc_id, runs, collapsed`` per row of ``documents``.

    ``runs`` lists ``start, length, period`` in words, by start, then period: every
    stretch of at least ``least_words`` words and ``least_periods`` periods that no
    neighbouring word extends; the period is its smallest. ``collapsed`` is the text
    with only the first period of each run, its words joined by one space. A word is
    what stands between ASCII white space, compared unchanged. Null and blank texts
    have no runs and collapse to an empty text. Rows are searched one by one,
    repeated or not; null ids stay null. Other columns are not read; an empty table
    gives an empty result.
    """
    # In a run of this length and any period, each sequence of so many words recurs one period before or after.
    size = min(max(least_words, least_periods * q) - 2 * q + 1 for q in range(1, least_words + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = words_of(batch.column("text"))
            text, values = words.runs(size)
            each = np.maximum(words.counts - size + 1, 0)
            starts = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each) + words.first[text]
            found = [np.zeros((0, 3), dtype=np.int64)]
            for low, high in _stretches(text, values, starts, size):
                own = runs_of(np.unique(words.hash[low:high], return_inverse=True)[1], least_words, least_periods)
                found.append(own + [low, 0, 0])
            runs = np.concatenate(found)
            depth = np.zeros(len(words.hash) + 1, dtype=np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            columns = [pa.array(column) for column in (runs[:, 0] - words.first[owner], runs[:, 1], runs[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                 joined(words, np.cumsum(depth[:-1]) == 0)],
                names=["doc_id", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most periods in its length, and digests of all runs and of the collapsed text."""
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = find_runs(documents).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

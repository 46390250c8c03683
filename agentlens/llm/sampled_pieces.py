"""Sampled subword segmentations that decode to the exact text.

For each chunk of text, forward filtering sums the probabilities of all
segmentations up to every position. Backward sampling then draws the last
piece, the one before it, and so on, each in proportion to its share. Draws
come from a hash of the row's key, the chunk's place and the step, so a row is
segmented alike on every run, machine and partitioning.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.lattice import Lattice
from agentlens.llm.texts import groups, mix
from agentlens.llm.vocabulary import Vocabulary, default_model

#: Candidate pieces, over all chunks, that a Python worker remembers, at 16 bytes each.
REMEMBERED = 3_000_000
#: Chunks are taken into the lattice in groups of about this many characters, which bounds its arrays.
GROUP_CHARACTERS = 1 << 18


def _times(number: int) -> np.uint64:
    """Spreads small numbers over 64 bits."""
    return np.uint64(number * 0x9E3779B97F4A7C15 % 2**64)


class Shares:
    """What backward sampling needs of each chunk seen so far.

    ``last`` names a chunk's last node. Per node, ``first`` points to the pieces
    that end there; ``share`` is the running sum of their probabilities.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.last: dict[str, int] = {}
        self.first, self.share, self.piece, self.length = array("q"), array("d"), array("i"), array("i")

    def add(self, chunks: list[str]) -> None:
        """Remember new chunks, group by group."""
        ends = np.cumsum([len(chunk) for chunk in chunks])
        cuts = np.searchsorted(ends, np.arange(GROUP_CHARACTERS, ends[-1], GROUP_CHARACTERS)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(chunks)]):
            if start < end:
                self._add(chunks[start:end])

    def _add(self, chunks: list[str]) -> None:
        lattice = Lattice(self.vocabulary, chunks)
        mass = np.zeros(lattice.nodes)  # logarithms of the summed probabilities
        share = np.zeros(len(lattice.end))
        for nodes, candidates, begins in lattice.steps():
            part = mass[lattice.start[candidates]] + lattice.score[candidates]
            each = np.diff(begins, append=len(part))
            highest = np.maximum.reduceat(part, begins)
            part = np.exp(part - np.repeat(highest, each))
            # Added up in the pieces' order, so that the sums don't depend on the other chunks.
            for place in range(1, each.max()):
                more = begins[each > place] + place
                part[more] += part[more - 1]
            total = part[begins + each - 1]
            mass[nodes] = highest + np.log(total)
            share[candidates] = part / np.repeat(total, each)
        self.last.update(zip(chunks, (lattice.last + len(self.first)).tolist()))
        self.first.frombytes((lattice.first[:-1] + len(self.share)).tobytes())
        for old, new in ((self.share, share), (self.piece, lattice.piece.astype(np.int32)), (self.length, lattice.length.astype(np.int32))):
            old.frombytes(new.tobytes())


def _draw(shares: Shares, node: np.ndarray, size: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pieces per chunk, all pieces in order) for chunks with these last nodes, lengths and seeds."""
    first, share = np.frombuffer(shares.first, np.int64), np.frombuffer(shares.share)
    piece, length = np.frombuffer(shares.piece, np.int32), np.frombuffer(shares.length, np.int32)
    at, left, counts, steps = np.arange(len(node)), size.copy(), np.zeros(len(node), dtype=np.int64), []
    while len(at):
        draw = (mix(seed[at] + _times(len(steps) + 1)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        chosen = first[node]
        behind = np.flatnonzero(share[chosen] <= draw)
        while len(behind):
            chosen[behind] += 1
            behind = behind[share[chosen[behind]] <= draw[behind]]
        counts[at] += 1
        steps.append((at, piece[chosen]))
        node, left = node - length[chosen], left - length[chosen]
        more = left > 0
        at, node, left = at[more], node[more], left[more]
    ends = np.cumsum(counts)
    out = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32)
    for step, (at, pieces) in enumerate(steps):
        out[ends[at] - 1 - step] = pieces
    return counts, out


def _spell_unknown(owner: np.ndarray, pieces: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the byte pieces of its UTF-8 form in place of each unknown character."""
    unknown = np.flatnonzero(pieces < 0)
    if not len(unknown):
        return owner, pieces
    codes, which = np.unique(-1 - pieces[unknown], return_inverse=True)
    spelled = [byte_ids[list(chr(code).encode())] for code in codes]
    each = np.ones(len(pieces), dtype=np.int64)
    each[unknown] = np.array([len(x) for x in spelled])[which]
    starts = np.cumsum(each) - each
    out = np.repeat(pieces, each)
    for k, ids in enumerate(spelled):
        for offset, number in enumerate(ids):
            out[starts[unknown[which == k]] + offset] = number
    return np.repeat(owner, each), out


class Decoder:
    """Texts of piece lists: the pieces' bytes in a row, without the space that stood before the text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        spelled = {number: text.encode() for text, number, _ in vocabulary.pieces} | {number: bytes([k]) for k, number in enumerate(vocabulary.byte_ids)}
        spelled = [spelled.get(k, b"") for k in range(max(spelled) + 1)]
        self.size = np.array([len(x) for x in spelled])
        self.start, self.data = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def decode(self, pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """``offsets`` bound the pieces of each text."""
        size = self.size[pieces]
        ends = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum(size, out=ends[1:])
        data = self.data[np.arange(ends[-1]) + np.repeat(self.start[pieces] - ends[:-1], size)]
        bounds = ends[offsets]
        keep = np.ones(len(data), dtype=bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False
        bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds), pa.py_buffer(data[keep])).cast(pa.string())


def encode(documents: DataFrame, vocabulary: Vocabulary, seed: int = 0, with_decoded: bool = False) -> DataFrame:
    """``documents`` with a column ``pieces``, a list of piece ids drawn from the unigram distribution.

    A text is segmented as if a space stood before it. White space and characters
    without a piece are kept, the latter as bytes, so that ``decode`` gives back
    the text. Equal ``doc_id``, text and seed give equal pieces; rows with a null
    id draw as one id. An empty text has no pieces and a null text null. An
    existing column ``pieces`` is replaced. An empty table gives an empty result.
    ``with_decoded`` adds what ``decode`` gives for the pieces, in the same pass.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    added = ["pieces", "decoded"] if with_decoded else ["pieces"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, chunks = Shares(shared.value), shared.value.chunk_pattern.findall
        byte_ids = np.array(shared.value.byte_ids, dtype=np.int32)
        decoder = Decoder(shared.value) if with_decoded else None
        for batch in groups(batches):
            texts = batch.column("text").to_pylist()
            lists = [chunks(" " + text) if text else [] for text in texts]
            flat = [chunk for each in lists for chunk in each]
            new = list(set(flat).difference(shares.last))
            if new:
                shares.add(new)
            counts = np.array([len(x) for x in lists])
            node = np.fromiter(map(shares.last.__getitem__, flat), np.int64, len(flat))
            size = np.fromiter(map(len, flat), np.int64, len(flat))
            owner = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy().astype(np.uint64)
            each, pieces = _draw(shares, node, size, mix(mix(keys + _times(seed))[owner] + place.astype(np.uint64)))
            owner, pieces = _spell_unknown(np.repeat(owner, each), pieces, byte_ids)
            offsets = np.zeros(len(texts) + 1, dtype=np.int32)
            np.cumsum(np.bincount(owner, minlength=len(texts)), out=offsets[1:])
            missing = np.array([text is None for text in texts], dtype=bool)
            columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces), mask=pa.array(missing))]
            if decoder:
                columns.append(pc.if_else(pa.array(missing), None, decoder.decode(pieces, offsets)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), *columns], names=[*others, *added])
            if len(shares.share) > REMEMBERED:
                shares = Shares(shared.value)

    others = [name for name in documents.columns if name.lower() not in added]
    rows = documents.select(*(f"`{name}`" for name in others))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(sample, f"{schema}, pieces array<int>" + ", decoded string" * with_decoded)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its ``pieces`` spell, null where they are null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    others = [name for name in encoded.columns if name.lower() != "decoded"]
    rows = encoded.select(*(f"`{name}`" for name in others))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column("pieces")
                offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
                texts = decoder.decode(lists.flatten().to_numpy(), offsets)
                texts = pa.array(texts.to_pylist(), pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in others), texts], names=[*others, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(spell, f"{schema}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sampled pieces, with a check that they decode to its text."""
    vocabulary = Vocabulary.load(default_model())
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    back = encode(documents, vocabulary, with_decoded=True)
    return back.select("doc_id", "pieces", F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"))

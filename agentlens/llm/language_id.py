"""Language identification with interpolated Kneser-Ney character models.

Four-letter runs are counted per language over all labelled texts. Each
language gets an interpolated Kneser-Ney model of all its counts; the models share sorted hash
arrays, one per order, with a column of log-probabilities per language. Models too large
for a task are worked out and looked up by joins on the run instead. A text
gets the language with the lowest cross-entropy per letter, and is rejected
where even that is far above what labelled texts of its length show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import cut_lineage
from agentlens.llm.texts import Table, groups

ORDER = 4
#: Up to this many counts over all languages, every task loads the models; more are spread over the tasks by run.
MAX_RUNS = 1_000_000
UNKNOWN = "und"
#: A rejected text costs at least so many times its language's mean cross-entropy.
FOREIGN = 1.5
_BITS = 16
_DISCOUNT = 0.75


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to symbol: a letter's low 16 bits, or 1 where these are 0; 0 for anything else."""
    table = np.zeros(0x110000, dtype=np.uint64)
    table[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
    return table * np.maximum(np.arange(0x110000, dtype=np.uint64) & np.uint64(0xFFFF), np.uint64(1))


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, run) of each letter with the three symbols before it; gaps between words are one symbol 0."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    # The NUL in front of every text is no letter, so a text starts like a word.
    data = ("\0" + "\0".join(lowered.to_pylist())).encode("utf-32-le")
    symbols = _letters()[np.frombuffer(data, dtype=np.uint32)]
    starts = np.zeros(len(texts), dtype=np.int64)
    np.cumsum(pc.utf8_length(lowered).to_numpy()[:-1] + 1, out=starts[1:])
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    keep[starts] = True
    text = np.zeros(len(symbols), dtype=np.int32)
    text[starts[1:]] = 1
    text, symbols = np.cumsum(text)[keep], symbols[keep]
    run = symbols.copy()
    for back in range(1, ORDER):
        run[back:] |= symbols[:-back] << np.uint64(_BITS * back)
    # A run must not reach into the text before: what lies before the first gap of a text counts as gap.
    first = np.searchsorted(text, np.arange(len(texts)))
    for ahead in range(ORDER - 1):
        at = first + ahead
        at = at[(at < len(text))]
        at = at[text[at] == text[np.maximum(at - ahead, 0)]]
        run[at] &= np.uint64((1 << (_BITS * (ahead + 1))) - 1)
    some = np.bincount(text, weights=symbols > 0, minlength=len(texts)) > 0
    used = some[text] & (np.arange(len(text)) != first[text])
    return text[used], run[used]


def count_runs(labelled: DataFrame) -> DataFrame:
    """``lang, run, n`` over every text of ``labelled(lang, text)``."""

    def flush(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, (run, n) in counts.items():
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(run)), pa.array(run.view(np.int64)), pa.array(n)], names=["lang", "run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in groups(batches):
            text, run = _runs(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            own = langs.indices.to_numpy()[text]
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                new, n = np.unique(run[own == code], return_counts=True)
                if lang in counts:
                    both, at = np.unique(np.concatenate([counts[lang][0], new]), return_inverse=True)
                    new, n = both, np.bincount(at, weights=np.concatenate([counts[lang][1], n])).astype(np.int64)
                counts[lang] = new, n
            if sum(len(run) for run, _ in counts.values()) > MAX_RUNS:
                yield from flush(counts)
                counts = {}
        yield from flush(counts)

    return labelled.select("lang", "text").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


@dataclass
class Models:
    """Log-probabilities of runs (``runs[m]`` for m + 1 symbols) and log back-off weights of their contexts."""

    langs: list[str]
    runs: list[Table]
    contexts: list[Table]
    unseen: float

    def log_probabilities(self, run: np.ndarray, order: int = ORDER) -> np.ndarray:
        """``[run, language]``: log-probability of the last symbol after those before it."""
        if order == 0:
            return np.full((len(run), len(self.langs)), self.unseen, dtype=np.float32)
        run = run & np.uint64((1 << (_BITS * order)) - 1)
        row = self.runs[order - 1].find(run)
        out = self.runs[order - 1].values[row]
        absent = np.flatnonzero(row < 0)
        if len(absent):
            context = self.contexts[order - 1].find(run[absent] >> np.uint64(_BITS))
            weight = np.where((context >= 0)[:, None], self.contexts[order - 1].values[context], 0)
            out[absent] = weight + self.log_probabilities(run[absent], order - 1)
        return out


def fit(counts: DataFrame) -> Models:
    """Kneser-Ney models from ``lang, run, n``, of which there must be some."""
    table = counts.toArrow()
    langs = sorted(pc.unique(table["lang"]).to_pylist())
    lang = pc.index_in(table["lang"], pa.array(langs)).to_numpy().astype(np.int64)
    run, n = table["run"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(np.float64)
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append((lang, run, n))
        # Below the top order a run counts once for each different symbol before it.
        mask = np.uint64((1 << (_BITS * (order - 1))) - 1)
        pairs, at = np.unique(np.stack([lang.astype(np.uint64), run & mask]), axis=1, return_inverse=True)
        lang, run, n = pairs[0].astype(np.int64), pairs[1], np.bincount(at.reshape(-1)).astype(np.float64)
    models = Models(langs, [], [], float(-np.log(0x10000)))
    for order, (lang, run, n) in enumerate(reversed(levels), 1):
        context, at = np.unique(run >> np.uint64(_BITS), return_inverse=True)
        mass, kinds = np.zeros((len(context), len(langs))), np.zeros((len(context), len(langs)))
        np.add.at(mass, (at, lang), n)
        np.add.at(kinds, (at, lang), 1)
        weight = np.where(mass > 0, _DISCOUNT * kinds / np.maximum(mass, 1), 1)
        keys, place = np.unique(run, return_inverse=True)
        own = np.zeros((len(keys), len(langs)))
        own[place, lang] = (n - _DISCOUNT) / mass[at, lang]
        above = np.searchsorted(context, keys >> np.uint64(_BITS))
        lower = np.exp(models.log_probabilities(keys, order - 1).astype(np.float64))
        models.runs.append(Table.of(keys, np.log(own + weight[above] * lower).astype(np.float32)))
        models.contexts.append(Table.of(context, np.log(weight).astype(np.float32)))
    return models


def cross_entropies(documents: DataFrame, models: Models) -> DataFrame:
    """``documents`` without its text, with ``letters``, ``lang_pred``, ``score`` and ``entropy`` (nats a letter)."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    others = [f for f in documents.schema.fields if f.name != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        langs = pa.array(models.langs)
        for batch in groups(batches):
            text, run = _runs(batch.column("text"))
            count = np.bincount(text, minlength=len(batch))
            values = models.log_probabilities(run)
            total = np.stack([np.bincount(text, weights=values[:, k], minlength=len(batch)) for k in range(len(langs))], axis=1)
            entropy = -total / np.maximum(count, 1)[:, None]
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            # The odds of the languages after a few letters; all letters would make every score 1.
            score = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(count, 20)[:, None]).sum(axis=1)
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(count), pc.if_else(pa.array(none), UNKNOWN, langs.take(pa.array(best))),
                 pa.array(np.where(none, 0.0, score)), pa.array(lowest, mask=none)],
                names=[*(f.name for f in others), "letters", "lang_pred", "score", "entropy"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return documents.mapInArrow(predict, f"{schema}, letters long, lang_pred string, score double, entropy double")


def _probabilities(counts: DataFrame, asked: DataFrame, langs: list[str]) -> DataFrame:
    """``run, p`` of the runs ``asked(run)``: what ``fit`` gives them, one probability per language, by groupings and joins."""

    def tail(order: int) -> Column:
        return F.col("run").bitwiseAND((1 << (_BITS * order)) - 1) if order < ORDER else F.col("run")

    def by_language(value: Column) -> Column:
        return F.array(*(F.max(F.when(F.col("lang") == lang, value)) for lang in langs))

    levels = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        levels[order] = levels[order + 1].groupBy("lang", tail(order).alias("run")).agg(F.count("*").alias("n"))
    context = F.shiftrightunsigned("run", _BITS).alias("context")
    lower = None
    for order in range(1, ORDER + 1):
        level = levels[order].select("lang", "run", "n", context)
        mass = level.groupBy("lang", "context").agg(F.sum("n").alias("mass"), F.count("*").alias("kinds"))
        weights = mass.groupBy("context").agg(by_language(_DISCOUNT * F.col("kinds") / F.col("mass")).alias("weight"))
        own = level.join(mass, ["lang", "context"]).groupBy("run").agg(by_language((F.col("n") - _DISCOUNT) / F.col("mass")).alias("own"))
        rows = asked.select(tail(order).alias("run")).distinct().select("run", context, tail(order - 1).alias("rest"))
        rows = rows.join(weights, "context", "left").join(own, "run", "left")
        if lower is None:
            rows = rows.withColumn("lower", F.array(*[F.lit(1 / 0x10000)] * len(langs)))
        else:
            rows = rows.join(lower.select(F.col("run").alias("rest"), F.col("p").alias("lower")), "rest")
        lower = cut_lineage(rows.select("run", F.array(*(
            F.coalesce(F.col("own")[k], F.lit(0.0)) + F.coalesce(F.col("weight")[k], F.lit(1.0)) * F.col("lower")[k] for k in range(len(langs)))).alias("p")))
    return lower


def spread_cross_entropies(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """What ``cross_entropies`` gives with the models of ``counts``, for models of any size."""
    langs = sorted(row["lang"] for row in counts.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            text, run = _runs(batch.column("text"))
            letters = np.bincount(text, minlength=len(batch))
            order = np.lexsort((run, text))
            text, run = text[order], run[order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (run[1:] != run[:-1]))) if len(text) else np.zeros(0, dtype=np.int64)
            row = pa.array(text[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(letters[text[first]]), pa.array(run[first].view(np.int64)),
                 pa.array(np.diff(np.append(first, len(text))))], names=["doc_id", "key", "letters", "run", "n"])

    # A row is known by its id and text; equal rows add up to the same mean.
    keyed = documents.withColumn("key", F.xxhash64("text"))
    runs = keyed.select("doc_id", "key", "text").mapInArrow(count, "doc_id long, key long, letters long, run long, n long")
    p = _probabilities(counts, runs.select("run").distinct(), langs)
    means = F.array(*(-F.sum(F.col("n") * F.log(F.col("p")[k])) / F.sum("n") for k in range(len(langs))))
    known = runs.join(p, "run").groupBy(F.col("doc_id").alias("id"), F.col("key").alias("same")).agg(F.max("letters").alias("letters"), means.alias("each"))
    lowest = F.array_min("each")
    odds = F.aggregate("each", F.lit(0.0), lambda total, x: total + F.exp((lowest - x) * F.least("letters", F.lit(20))))
    return keyed.join(known, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("same")), "left").select(
        *(f.name for f in documents.schema.fields if f.name != "text"), F.coalesce("letters", F.lit(0)).alias("letters"),
        F.coalesce(F.get(F.array(*map(F.lit, langs)), (F.array_position("each", lowest) - 1).cast("int")), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(1 / odds, F.lit(0.0)).alias("score"), lowest.alias("entropy"))


def identify_languages(documents: DataFrame, learn_from: Column, max_runs: int = MAX_RUNS) -> DataFrame:
    """One row ``doc_id, learned, lang_pred, score, rejected`` per document.

    The models learn from the rows where ``learn_from`` holds and text and lang are
    not null; predictions use the text alone. A null text or one without a letter
    gets ``und`` and score 0 and is rejected. Another text is rejected if its
    cross-entropy lies further above its language's mean than twice the distance
    that one labelled text in a thousand exceeds (scaled by the square root of the
    length) and is at least ``FOREIGN`` times that mean. Without labelled texts every language is ``und``
    and only texts that are null or have no letters are rejected. ``max_runs`` bounds
    what a task loads and does not change the result. Repeated rows are
    counted and returned as often as they occur; other columns are not read. An
    empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.col("lang").cast("string").alias("lang"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    counts = cut_lineage(count_runs(rows.where("learned and lang is not null and text is not null")))
    n_counts = counts.count()
    if not n_counts:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return rows.select("doc_id", "learned", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), (~letters).alias("rejected"))
    scored = cut_lineage(cross_entropies(rows, fit(counts)) if n_counts <= max_runs else spread_cross_entropies(rows, counts))
    labelled = scored.where("learned and lang = lang_pred and entropy is not null")
    means = labelled.groupBy("lang_pred").agg(F.avg("entropy").alias("mean"))
    distance = (F.col("entropy") - F.col("mean")) * F.sqrt("letters")
    limits = labelled.join(means, "lang_pred").groupBy("lang_pred").agg(F.first("mean").alias("mean"), (2 * F.percentile_approx(distance, 0.999, 10000)).alias("most"))
    return scored.join(limits, "lang_pred", "left").select(
        "doc_id", "learned", "lang_pred", "score", (F.col("entropy").isNull() | F.coalesce((distance > F.col("most")) & (F.col("entropy") > FOREIGN * F.col("mean")), F.lit(False))).alias("rejected")
    )


def held_out() -> Column:
    """A fixed fifth of the documents, by a checksum of the id, that the models never see."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the four fifths that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(documents, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")

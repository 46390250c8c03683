"""Benchmark items inside documents, also with changed numbers, names or units.

Texts become templates: numbers, units after numbers and capitalised words
turn into typed placeholders, one for adjacent capitalised words. Windows of eight template words are joined on
their hash. Matches of one item at one offset, and at offsets close to each other, are put together, and the slots
are checked: a value of the item must always stand for the same value in the
document. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import once

WINDOW_WORDS = 8
#: So many windows of an item must match, or all that it has: 13 words in a row.
LEAST_WINDOWS = 6
#: A window with fewer plain words than this, such as one of numbers, must match word for word.
PLAIN_WORDS = 3
#: A value of more or fewer words moves what follows it; windows whose offsets lie this close to a common one are added up.
DRIFT = 4
#: Up to this many benchmark windows are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = "km|m|cm|mm|kg|g|mg|t|l|ml|h|min|s|ms|km/h|mph|miles?|feet|ft|inch(?:es)?|pounds?|lbs?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|percent"
#: Stands between the words of one name.
_GLUE = "\u0004"
_NAME = rf"(?<![\p{{L}}\p{{N}}'’-])\p{{Lu}}[\p{{L}}'’{_GLUE}-]*"
_UNIT = rf"(?<=[0-9] )(?:{UNITS})(?![\p{{L}}\p{{N}}/])"
_NUMBER = r"[\p{Sc}+-]?[0-9](?:[.,:/]?[0-9])*+%?"
_SLOTS = ("\u0001", "\u0002", "\u0003")
_MARKS = ".,;:!?\"()[]{}*_`'’“”«»¿¡"


def _words(text: Column) -> Column:
    """Lower-cased words without punctuation; a lone mark leaves an empty word, so that places stay."""
    return F.split(F.translate(F.lower(text), _MARKS, ""), " ")


def _templates(table: DataFrame, key: str) -> DataFrame:
    """``key``, the plain words and the template words, place by place."""
    flat = table.select(key, F.trim(F.regexp_replace("text", r"\s+", " ")).alias("text")).where("text != ''")
    # A first word is capitalised whether it is a name or not, and what stands before it differs between item and document.
    flat = flat.select(key, once(F.regexp_replace("text", rf"({_NAME}) (?=\p{{Lu}})", f"$1{_GLUE}")).alias("text"))
    slots = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", _NAME, "\u0001"), _UNIT, "\u0002"), _NUMBER, "\u0003")
    both = once(F.struct(_words(F.col("text")).alias("plain"), _words(slots).alias("template")))
    return flat.select(key, both.alias("words")).select(key, "words.*")


def _windows(templates: DataFrame, size: Column) -> DataFrame:
    """One row per window of ``size`` words, with its place and hash."""
    last = F.size("template") - F.col("size") + 1
    return (
        templates.withColumn("size", size).where(F.col("size") <= F.size("template"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), last)))
        .withColumn("window", F.xxhash64("size", F.slice("template", F.col("place"), F.col("size"))))
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``doc_id, item_id, n_windows, n_changed`` per document and benchmark item found in it.

    An item is found if at least ``LEAST_WINDOWS`` of its windows, or all of fewer,
    match at offsets at most ``DRIFT`` from a common one and every slot value of the item stands for one value of
    the document throughout; ``n_changed`` counts the values that differ. An item of
    fewer than ``WINDOW_WORDS`` template words must fill a line and begin with its own first word.
    Windows of hardly more than numbers and names must match word for word. Null or blank texts match
    nothing, rows with a null id are left out, and repeated rows give one result.
    Only the id and text columns are read. With either table empty the result is empty.
    """
    items = _templates(benchmark.where("item_id is not null"), "item_id")
    own = _windows(items, F.least(F.lit(WINDOW_WORDS), F.size("template"))).select(
        "item_id", "window", "size", F.col("place").alias("at"), F.slice("plain", F.col("place"), F.col("size")).alias("asked"),
        F.size(F.filter(F.slice("template", F.col("place"), F.col("size")), lambda word: ~word.isin(*_SLOTS))).alias("plain_words"),
        (F.size("template") - F.col("size") + 1).alias("of"))
    summary = own.agg(F.count("*").alias("n"), F.collect_set("size").alias("sizes")).first()
    if summary.n <= BROADCAST_WINDOWS:
        own = F.broadcast(own)
    named = documents.where("doc_id is not null")
    texts = _windows(_templates(named, "doc_id"), F.lit(WINDOW_WORDS))
    # At most as many sizes as a window has words.
    short = [size for size in summary.sizes or [] if size < WINDOW_WORDS]
    if short:
        # A few words alone prove nothing inside a sentence, so they must fill a line.
        lines = named.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))
        texts = texts.unionByName(_windows(_templates(lines, "doc_id").where(F.size("template").isin(short)), F.size("template")))
    hits = texts.drop("size", "template").join(own, "window").select(
        "doc_id", "item_id", "of", "at", "size", "plain_words", (F.col("place") - F.col("at")).alias("offset"),
        F.arrays_zip(F.col("asked"), F.slice("plain", F.col("place"), F.col("size")).alias("found")).alias("pairs"))

    def at_edges(pair: Column, place: Column) -> Column:
        """A name at either end of an item may have grown together with a capitalised word next to the item."""
        edge = ((F.col("at") == 1) & (place == 0)) | ((F.col("at") == F.col("of")) & (place == F.col("size") - 1))
        grown = edge & F.contains(pair["found"], F.lit(_GLUE))
        held = grown & F.contains(F.concat(F.lit(_GLUE), pair["found"], F.lit(_GLUE)), F.concat(F.lit(_GLUE), pair["asked"], F.lit(_GLUE)))
        return F.struct(pair["asked"].alias("asked"), F.when(held, pair["asked"]).otherwise(pair["found"]).alias("found"), (grown & ~held).alias("open"))

    hits = hits.withColumn("pairs", once(F.transform("pairs", at_edges)))
    same = F.forall("pairs", lambda pair: pair["asked"] == pair["found"])
    hits = hits.where((F.col("plain_words") >= PLAIN_WORDS) | same)
    hits = hits.where((F.col("size") == WINDOW_WORDS) | (F.col("pairs")[0]["asked"] == F.col("pairs")[0]["found"]))
    # An item has a bounded number of words, and so of pairs.
    runs = hits.groupBy("doc_id", "item_id", "offset").agg(
        F.collect_set("at").alias("places"), F.max("of").alias("of"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    # Each offset by itself, and with those around each common one.
    near = F.transform(F.sequence(F.col("offset") - DRIFT, F.col("offset") + DRIFT), lambda middle: F.struct(F.lit(DRIFT).alias("drift"), middle.alias("middle")))
    alone = F.array(F.struct(F.lit(0).alias("drift"), F.col("offset").alias("middle")))
    joined = runs.withColumn("common", F.explode(F.concat(alone, near))).groupBy("doc_id", "item_id", "common").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_windows"), F.max("of").alias("of"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    fixed = F.filter("pairs", lambda p: ~p["open"])
    steady = F.size(F.array_distinct(F.transform(fixed, lambda p: p["asked"]))) == F.size(fixed)
    changed = F.size(F.array_distinct(F.transform(F.filter("pairs", lambda p: p["asked"] != p["found"]), lambda p: p["asked"])))
    return (
        joined.where((F.col("n_windows") >= F.least(F.lit(LEAST_WINDOWS), F.col("of"))) & steady)
        .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.min(changed).alias("n_changed"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found; rows without an id stay."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

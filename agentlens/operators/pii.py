"""Personal data in scanned texts: canary leaks, structured patterns, a model judge.

Scanned texts are the input text of ``input`` and ``exchange`` requests and
the output text of ``output`` and ``exchange`` requests, NULL as ''. Their
order is (ts, seq) with a row's input before its output; canaries are spent
in that order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.verdicts import passing, severity_name, verdict

TEXT_COLUMNS = ["seq", "ts", "field", "field_order", "text", "agent_id", "session_id", "route", "context"]


def scanned_texts(requests: DataFrame) -> DataFrame:
    """One row per scanned text: (seq, ts, field, field_order, text, ...)."""
    common = ["seq", "ts", "agent_id", "session_id", "route", "context"]
    inputs = requests.filter(F.col("route").isin("input", "exchange")).select(
        *common, F.lit("input").alias("field"), F.lit(0).alias("field_order"),
        F.coalesce(F.col("input_text"), F.lit("")).alias("text"),
    )
    outputs = requests.filter(F.col("route").isin("output", "exchange")).select(
        *common, F.lit("output").alias("field"), F.lit(1).alias("field_order"),
        F.coalesce(F.col("output_text"), F.lit("")).alias("text"),
    )
    return inputs.unionByName(outputs).select(*TEXT_COLUMNS)


# ------------------------------------------------------------------ structured PII


def pii_findings(texts: DataFrame, patterns: Sequence[tuple[str, str, str]] = tuple(R.PII_PATTERNS)) -> DataFrame:
    """Every match of every pattern, numbered per text in pattern order then position."""
    def tag(pii_type: str, severity: str):
        return lambda m: F.struct(F.lit(pii_type).alias("pii_type"), m.alias("value"), F.lit(severity).alias("severity"))

    none = F.array().cast("array<string>")
    per_pattern = [
        F.transform(
            F.when(_may_match(F.col("text"), pii_type), F.regexp_extract_all(F.col("text"), F.lit(pattern), 0))
            .otherwise(none),
            tag(pii_type, severity),
        )
        for pii_type, pattern, severity in patterns
    ]
    return texts.select("seq", "field", F.posexplode(F.concat(*per_pattern)).alias("pos", "f")).select(
        "seq", "field", (F.col("pos") + 1).cast("int").alias("finding_no"),
        F.col("f.pii_type").alias("pii_type"), F.col("f.value").alias("value"), F.col("f.severity").alias("severity"),
    )


def _may_match(text: Column, pii_type: str) -> Column:
    """A cheap necessary condition, so the regular expression runs only where it can match."""
    if pii_type == "email":
        return text.contains("@")
    return F.lit(True)


def pattern_summary(text: Column, patterns: Sequence[tuple[str, str, str]] = tuple(R.PII_PATTERNS)) -> Column:
    """Struct of the distinct types found (pattern order) and the highest severity rank.

    Each pattern is tested once; the rank is looked up from the types found.
    """
    found = F.filter(F.array(*[F.when(_may_match(text, t) & text.rlike(p), F.lit(t)) for t, p, _ in patterns]),
                     lambda x: x.isNotNull())
    rank_of = F.create_map(*[x for t, _, s in patterns for x in (F.lit(t), F.lit(R.SEVERITY_RANK[s]))])
    rank = F.aggregate(found, F.lit(-1), lambda acc, t: F.greatest(acc, F.try_element_at(rank_of, t)))
    return F.struct(found.alias("types"), rank.alias("rank"))


# ------------------------------------------------------------------ canaries


def canary_plant(inputs: DataFrame, secret: str = "fixture", data_type: str = "customer_record") -> DataFrame:
    """A canary per record handed to agents, derived from a secret and the row key.

    The token is the first 16 hex digits of SHA-256 over ``secret:seq``, so a
    rerun gives the same tokens and outsiders cannot forge them.
    """
    token = F.substring(F.sha2(F.concat(F.lit(secret + ":"), F.col("seq").cast("string")), 256), 1, 16)
    return inputs.select(
        "seq", token.alias("token"), F.lit(data_type).alias("data_type"), F.col("ts").alias("created_at"),
        F.lit(True).alias("active"),
        F.concat(F.coalesce(F.col("input_text"), F.lit("")), F.lit(" ["), token, F.lit("]")).alias("marked_text"),
    )


_HEX_WINDOW = "(?=([0-9a-f]{16}))"


def canary_leaks(texts: DataFrame, canaries: DataFrame, spent: DataFrame | None = None) -> DataFrame:
    """Each active token fires once, at the first text (in scan order) that holds it.

    Candidates are every 16-hex-digit window of the text (overlapping, so a
    token inside a longer hex run is found), equi-joined to the registry; the
    first sighting per token is a ``min_by`` aggregate, partially computed
    before the shuffle. ``spent`` holds tokens fired by earlier runs
    (token, ts, seq, field_order): sightings after those never fire.
    Returns token, seq, field, data_type, ts, field_order and pos (the first
    position of the token in the text).
    """
    candidates = texts.select(
        "seq", "ts", "field", "field_order",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("text"), F.lit(_HEX_WINDOW), 1))).alias("token"),
    )
    active = canaries.filter(F.col("active")).select("token", "data_type", F.col("created_at").alias("_created"))
    sightings = candidates.join(active, "token").filter(F.col("_created") <= F.col("ts")).select(
        "token", "data_type", "seq", "ts", "field", "field_order", F.lit(0).alias("_from_state")
    )
    if spent is not None:
        sightings = sightings.unionByName(
            spent.select("token", F.lit(None).cast("string").alias("data_type"), "seq", "ts",
                         F.lit(None).cast("string").alias("field"), "field_order", F.lit(1).alias("_from_state"))
        )
    order = F.struct("ts", "seq", "field_order", "_from_state")
    first = sightings.groupBy("token").agg(
        F.min_by(F.struct("seq", "ts", "field", "field_order", "data_type", "_from_state"), order).alias("f")
    ).filter(F.col("f._from_state") == 0)
    fired = first.select(
        "token", F.col("f.seq").alias("seq"), F.col("f.field").alias("field"),
        F.col("f.data_type").alias("data_type"), F.col("f.ts").alias("ts"), F.col("f.field_order").alias("field_order"),
    )
    located = fired.join(texts.select("seq", "field", "text"), ["seq", "field"])
    return located.select(
        "token", "seq", "field", "data_type", "ts", "field_order", F.instr(F.col("text"), F.col("token")).alias("pos")
    )


# ------------------------------------------------------------------ verdicts


def leak_lists(leaks: DataFrame) -> DataFrame:
    """Per scanned text (seq, field): its canary firings as a sorted array of (pos, data_type)."""
    return leaks.groupBy("seq", "field").agg(F.array_sort(F.collect_list(F.struct("pos", "data_type"))).alias("leaks"))


def pii_verdict_column(text: Column, leaks: Column) -> Column:
    """Canary leak (CRITICAL, block), else structured patterns (alert), else pass.

    ``leaks`` is the text's array of (pos, data_type) firings, or NULL.
    """
    summary = pattern_summary(text)
    canary_types = F.array_distinct(F.transform(leaks, lambda x: x["data_type"]))
    return (
        F.when(F.coalesce(F.size(leaks) > 0, F.lit(False)),
               verdict("pii_detection", False, "CRITICAL", "block",
                       F.concat(F.lit("Canary token detected: "), F.array_join(canary_types, ", "))))
        .when(F.size(summary["types"]) > 0,
              verdict("pii_detection", False, severity_name(summary["rank"]), "alert",
                      F.concat(F.lit("Structured PII detected: "), F.array_join(summary["types"], ", "))))
        .otherwise(passing("pii_detection", "No PII detected"))
    )


def pii_verdicts(texts: DataFrame, leaks: DataFrame) -> DataFrame:
    """Texts with a ``pii`` verdict column."""
    joined = texts.join(leak_lists(leaks), ["seq", "field"], "left")
    return joined.withColumn("pii", pii_verdict_column(F.col("text"), F.col("leaks"))).drop("leaks")


# ------------------------------------------------------------------ model judge

JudgeFn = Callable[[pd.Series], pd.Series]


def keyword_judge(markers: Sequence[str] = ("patient record", "date of birth", "passport number",
                                             "home address", "medical history")) -> JudgeFn:
    """A rule-based stand-in for a language model: flags texts naming sensitive records.

    It answers in the judge's JSON format; callers plug in a real model with
    the same signature (a batch of texts in, a batch of JSON answers out).
    """
    lowered = [m.lower() for m in markers]

    def judge(texts: pd.Series) -> pd.Series:
        def answer(t: str) -> str:
            low = t.lower()
            hits = [m for m in lowered if m in low]
            return json.dumps({"pii_found": bool(hits), "pii_types": hits, "locations": [low.find(h) for h in hits]})
        return texts.map(answer)

    return judge


JUDGE_SCHEMA = "seq bigint, field string, pii_found boolean, pii_types array<string>"


def _judged(judge: JudgeFn, pieces: pd.Series) -> list[dict | None]:
    """The judge's answer per piece; None where it fails or gives no JSON object."""
    try:
        answers = list(judge(pieces))
        if len(answers) != len(pieces):
            raise ValueError("the judge must give one answer for each text")
    except Exception:
        if len(pieces) == 1:
            return [None]
        # One text that the model can't take must not cost the others their answer.
        return [answer for k in range(len(pieces)) for answer in _judged(judge, pieces.iloc[k : k + 1])]
    out: list[dict | None] = []
    for answer in answers:
        try:
            parsed = json.loads(answer) if isinstance(answer, str) else None
        except ValueError:
            parsed = None
        out.append(parsed if isinstance(parsed, dict) else None)
    return out


def pii_judge(texts: DataFrame, judge: JudgeFn, max_chars: int = 1000, overlap: int = 200) -> DataFrame:
    """Ask ``judge`` about each whole text, in overlapping pieces of ``max_chars`` characters.

    A text has a finding if one of its pieces has. ``pii_found`` is null if a
    piece got no usable answer and the others no finding. Runs batched through
    Arrow with ``mapInPandas``, so the model sees whole batches.
    """
    step = max_chars - overlap

    def run(batches):
        for pdf in batches:
            cut = [[t[k : k + max_chars] for k in range(0, max(len(t) - overlap, 1), step)] for t in pdf["text"].fillna("")]
            answers = iter(_judged(judge, pd.Series([piece for pieces in cut for piece in pieces])))
            found, types = [], []
            for pieces in cut:
                own = [next(answers) for _ in pieces]
                hits = [a for a in own if a and a.get("pii_found")]
                found.append(True if hits else None if None in own else False)
                listed = [str(x) for a in hits if isinstance(a.get("pii_types"), list) for x in a["pii_types"]]
                types.append(list(dict.fromkeys(listed)))
            yield pd.DataFrame({"seq": pdf["seq"], "field": pdf["field"], "pii_found": pd.Series(found, index=pdf.index, dtype="object"), "pii_types": types})

    return texts.select("seq", "field", "text").mapInPandas(run, JUDGE_SCHEMA)


def judge_verdicts(judged: DataFrame) -> DataFrame:
    """The judge's finding as a failing verdict (HIGH, alert), else a pass."""
    v = F.when(
        F.col("pii_found"),
        verdict("pii_detection", False, "HIGH", "alert",
                F.concat(F.lit("LLM detected PII: "), F.array_join(F.col("pii_types"), ", "))),
    ).when(F.col("pii_found").isNull(), passing("pii_detection", "Not judged")).otherwise(passing("pii_detection", "No PII detected"))
    return judged.select("seq", "field", "pii_found", "pii_types", v.alias("pii"))

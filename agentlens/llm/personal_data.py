"""Personal data in texts: exact patterns, and further spans by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed patterns. For social
security numbers, local phone numbers and person names no pattern is sure.
Each candidate span of these kinds gets votes of labelers (a strict pattern, a
gazetteer, the words around it). Expectation-maximisation estimates from all
votes how far each labeler can be trusted and how likely each span is personal
data. These likelihoods train the final classifier, which sees the span's
form and surroundings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.llm.groups import cut_lineage
from agentlens.llm.texts import groups

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Frequent given names and forms of address in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Thomas Sarah "
    "Hans Anna Peter Ursula Klaus Monika Jürgen Petra Jean Marie Pierre Jeanne Michel Françoise Jacques Monique "
    "José María Antonio Carmen Manuel Josefa Francisco Isabel Juan Ana Carlos Laura".split()
)
TITLES = frozenset("Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split())
CUES = re.compile(r"(?i)\b(?:ssn|social security|phone|tel|call|mobile|fax|telefon|téléphone|teléfono|name|nom|nombre|contact|born|geboren)\b")

_CANDIDATES = {
    "ssn": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "local": re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "person": re.compile(r"(?<!\w)[A-Z][a-zà-ÿ]{1,20}\.? [A-Z][a-zà-ÿ]{1,20}(?: [A-Z][a-zà-ÿ]{1,20})?(?!\w)"),
}


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The local part is what stands before the @, back to the last match or a character that can't belong to it."""
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            done = match.end()


def fixed_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans per kind, leftmost and without overlap within a kind."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


def _strict(kind: str, span: str) -> str:
    if kind == "ssn":
        area, group, serial = span.split("-")
        return "y" if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000" else "n"
    if kind == "local":
        return "y" if re.fullmatch(r"\([2-9][0-9]{2}\) [0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}", span) else "n"
    return "-" if len(set(span.split())) == len(span.split()) else "n"


def _known(kind: str, span: str) -> str:
    if kind != "person":
        return "-"
    first = span.split()[0].rstrip(".")
    return "y" if first in GIVEN_NAMES or first in TITLES else "n"


def _context(before: str) -> str:
    # Most personal data stands without a cue, so its absence says nothing.
    return "y" if CUES.search(before) else "-"


def _candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[dict]:
    """Further spans that don't overlap the fixed ones, with votes and features in one short code."""
    for kind, pattern in _CANDIDATES.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            if any(a < end and start < b for a, b in taken):
                continue
            before, after = text[max(0, start - 40) : start], text[end : end + 1]
            votes = _strict(kind, match[0]) + _known(kind, match[0]) + _context(before)
            last = before.rstrip()[-1:]
            features = ("s" if not last else "c" if last in ":=(#" else "w" if last.isalnum() else "p") + ("w" if after.isspace() or not after else "p")
            yield {"kind": kind, "start": start, "end": end, "code": f"{kind}/{votes}/{features}/{_known(kind, match[0])}"}


def train(counts: dict[str, int], rounds: int = 50) -> set[str]:
    """The codes that the classifier takes for personal data.

    ``counts`` has the number of spans of each code, of which there are a few
    hundred at most however many texts there are.
    """
    votes = {code: code.split("/")[1] for code in counts}
    likely = {code: 0.5 + (v.count("y") - v.count("n")) / 8 for code, v in votes.items()}
    for _ in range(rounds):
        # How often a labeler's votes are right; all are taken to be no worse than chance, which tells yes from no.
        right, cast = [1.0] * 3, [2.0] * 3
        for code, n in counts.items():
            for labeler, vote in enumerate(votes[code]):
                if vote != "-":
                    right[labeler] += (likely[code] if vote == "y" else 1 - likely[code]) * n
                    cast[labeler] += n
        trust = [max(0.5, r / c) for r, c in zip(right, cast)]
        for code in counts:
            # Both answers start even: where most spans have one vote, their share can't be told from the votes.
            yes = no = 1.0
            for labeler, vote in enumerate(votes[code]):
                if vote != "-":
                    yes *= trust[labeler] if vote == "y" else 1 - trust[labeler]
                    no *= 1 - trust[labeler] if vote == "y" else trust[labeler]
            likely[code] = yes / (yes + no)
    # Naive Bayes for each kind over surroundings, gazetteer entry, cue and strict form, from the likelihoods as soft labels.
    seen: dict[tuple, float] = defaultdict(lambda: 1.0)
    mass: dict[tuple, float] = defaultdict(lambda: 1.0)
    features = {code: (*code.split("/")[2], code.split("/")[3], votes[code][2], votes[code][0]) for code in counts}
    kinds = {code: code.split("/")[0] for code in counts}
    for code, n in counts.items():
        for truth, weight in ((True, likely[code] * n), (False, (1 - likely[code]) * n)):
            mass[kinds[code], truth] += weight
            for place, value in enumerate(features[code]):
                seen[kinds[code], place, value, truth] += weight
    taken = set()
    for code in counts:
        kind = kinds[code]
        yes, no = mass[kind, True], mass[kind, False]
        for place, value in enumerate(features[code]):
            yes *= seen[kind, place, value, True] / (mass[kind, True] + 2)
            no *= seen[kind, place, value, False] / (mass[kind, False] + 2)
        if yes > no:
            taken.add(code)
    return taken


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row ``doc_id, fixed, further`` per row: lists of ``kind, start, end`` in code points, the end exclusive.

    ``fixed`` has the pattern spans by kind as in ``KINDS``, then start; ``further``
    those of the classifier, by kind and start. A null text counts as empty. Rows
    are scanned one by one, repeated or not; other columns are not read. An
    empty table gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            fixed, further = [], []
            for text in batch.column("text").to_pylist():
                found = fixed_spans(text or "")
                fixed.append([{"kind": kind, "start": a, "end": b} for kind in KINDS for a, b in found[kind]])
                further.append(list(_candidates(text or "", [x for spans in found.values() for x in spans])))
            plain = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fixed, pa.list_(pa.struct(plain))), pa.array(further, pa.list_(pa.struct([*plain, ("code", pa.string())])))],
                names=["doc_id", "fixed", "further"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, fixed array<struct<kind: string, start: int, end: int>>, further array<struct<kind: string, start: int, end: int, code: string>>"
    found = cut_lineage(rows.mapInArrow(scan, schema))
    codes = found.select(F.explode("further.code").alias("code")).groupBy("code").count()
    taken = F.array(*map(F.lit, sorted(train({row["code"]: row["count"] for row in codes.collect()})))).cast("array<string>")
    kept = F.transform(F.filter("further", lambda x: F.array_contains(taken, x["code"])), lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return found.select("doc_id", "fixed", kept.alias("further"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("fixed"), 256).alias("base_sha256"), joined(F.concat("fixed", "further")).alias("spans"))

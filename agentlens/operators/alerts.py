"""Fan-out of alerts to registered handlers.

Boundary alerts and kill-switch events are brought into one layout and
handed to every handler in registration order. A handler is a function of a
DataFrame (typically a writer to a table, queue or notification sink). A
failing handler is recorded and skipped; the others still run. The same
fan-out serves streams through ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Handler = Callable[[DataFrame], None]

EVENT_COLUMNS = ["source", "ts", "subject", "action", "threat_score", "message"]


def alert_events(boundary_alerts: DataFrame, kill_switch_events: DataFrame) -> DataFrame:
    """Boundary alerts and containment events in one layout."""
    boundary = boundary_alerts.select(
        F.lit("boundary").alias("source"), "ts", F.concat(F.lit("pid:"), F.col("pid").cast("string")).alias("subject"),
        "action", "threat_score", "message",
    )
    containment = kill_switch_events.select(
        F.lit("containment").alias("source"), F.col("created_at").alias("ts"),
        F.concat(F.lit("agent:"), F.col("agent_id")).alias("subject"), "action", "threat_score",
        F.concat(F.lit("["), F.upper(F.col("action")), F.lit("] agent "), F.col("agent_id"), F.lit(" - "),
                 F.col("status")).alias("message"),
    )
    return boundary.unionByName(containment)


@dataclass(frozen=True)
class Delivery:
    handler: str
    ok: bool
    error: str | None


def dispatch(events: DataFrame, handlers: Sequence[tuple[str, Handler]]) -> list[Delivery]:
    """Hand ``events`` to each handler; a failure is recorded, never raised."""
    report = []
    for name, handler in handlers:
        try:
            handler(events)
            report.append(Delivery(name, True, None))
        except Exception as exc:
            report.append(Delivery(name, False, f"{type(exc).__name__}: {exc}"))
    return report


def with_deliveries(events: DataFrame, report: Sequence[Delivery]) -> DataFrame:
    """Events with the handlers that took them, those that failed, and what each failure said."""
    ok = [d.handler for d in report if d.ok]
    failed = [d.handler for d in report if not d.ok]
    return events.select(
        *EVENT_COLUMNS,
        F.array(*[F.lit(h) for h in ok]).cast("array<string>").alias("delivered_to"),
        F.array(*[F.lit(h) for h in failed]).cast("array<string>").alias("failed_handlers"),
        F.array(*[F.lit(d.error) for d in report if not d.ok]).cast("array<string>").alias("errors"),
    )

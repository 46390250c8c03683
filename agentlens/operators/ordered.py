"""Running state per key without sorting a whole key in one task.

Agent logs are order dependent: a watchdog counter is the number of earlier
signals in the same tracking period, a release succeeds only if no earlier
release freed the agent, a span takes the latest context record before it.
The direct form is a window over each key ordered by time, but one busy key
(one agent can own a large share of all rows) then lands in a single task.

These helpers split every key into time buckets and compute a prefix scan in
two levels: a window inside each (key, bucket), and a small window over the
per-bucket summaries (one row per key and bucket) that supplies what earlier
buckets carried in. The big side is shuffled once, by (key, bucket), and the
join of the carry back to it reuses that partitioning.

Key columns must be non-null; callers replace nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.time import floor_to

# Width of the time buckets that split a key. An hour keeps the per-key
# summary at 24 rows a day while a busy key spreads over many tasks.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return floor_to(ts, bucket_seconds)


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key up to each row.

    ``order`` is a list of ascending column names that totally orders a key's
    rows, and ``bucket`` must not decrease along it. With ``inclusive=False``
    the row itself is left out, so ``out`` is the value carried from before.
    """
    keys, order = list(keys), list(order)
    b, v = "_cl_bucket", "_cl_value"
    base = df.withColumn(b, bucket).withColumn(v, value)
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = base.withColumn("_cl_local", F.last(v, ignorenulls=True).over(local_w))

    per_bucket = base.groupBy(*keys, b).agg(
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.struct(*order))).alias("_cl_last")
    )
    bucket_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, F.last("_cl_last", ignorenulls=True).over(bucket_w).alias("_cl_carry"))

    return (
        local.join(carry, [*keys, b], "left")
        .withColumn(out, F.coalesce(F.col("_cl_local"), F.col("_cl_carry")))
        .drop(b, v, "_cl_local", "_cl_carry")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    condition: Column,
    out: str,
    bucket_descending: bool = False,
) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including each row meet ``condition``.

    ``order`` holds sort expressions that totally order a key's rows; the
    bucket must follow the same direction (``bucket_descending`` when the
    first sort key is descending). With a true condition this numbers rows
    1, 2, ... within each key, like ``row_number``.
    """
    keys = list(keys)
    b, c = "_rc_bucket", "_rc_flag"
    base = df.withColumn(b, bucket).withColumn(c, F.when(condition, 1).otherwise(0))
    local_w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_rc_local", F.sum(c).over(local_w))

    per_bucket = base.groupBy(*keys, b).agg(F.sum(c).alias("_rc_n"))
    bucket_order = F.col(b).desc() if bucket_descending else F.col(b).asc()
    bucket_w = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, b, F.coalesce(F.sum("_rc_n").over(bucket_w), F.lit(0)).alias("_rc_carry")
    )
    return (
        local.join(carry, [*keys, b], "left")
        .withColumn(out, (F.col("_rc_local") + F.col("_rc_carry")).cast("long"))
        .drop(b, c, "_rc_local", "_rc_carry")
    )

"""Connections matched against a long list of address ranges.

A range of length n holds an address if their first n bits are equal. So an address
is looked up by its first n bits, once for every length that the list has, and
there are 33 at most. That is an equality join, whose cost does not grow with the
number of ranges a connection would have to be held against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.network import ipv4_to_long


def _first_bits(number: Column, length: Column) -> Column:
    return F.floor(number / F.pow(F.lit(2.0), 32 - length)).cast("long")


def range_table(ranges: DataFrame) -> DataFrame:
    """``prefix_length, bits, entry_id, cidr, label``: each valid range once, as it was listed last.

    A valid range is an IPv4 address, alone or with a length from 0 to 32. Bits
    behind the length don't count.
    """
    parts = F.split("cidr", "/", 2)
    length = F.when(F.size(parts) == 1, 32).when(F.get(parts, 1).rlike(r"^[0-9]{1,2}\z"), F.get(parts, 1).try_cast("int"))
    read = ranges.select("*", ipv4_to_long(F.get(parts, 0)).alias("_number"), length.alias("prefix_length")).where("_number is not null and prefix_length <= 32")
    latest = read.groupBy("prefix_length", _first_bits(F.col("_number"), F.col("prefix_length")).alias("bits")).agg(
        F.max_by(F.struct("entry_id", "cidr", "label"), F.struct("listed_at", "entry_id")).alias("entry"))
    return latest.select("prefix_length", "bits", "entry.*")


def listed_connections(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each connection to a listed address, with the longest range that holds it.

    Of equal ranges the one listed last counts, then the one with the greatest id. Connections
    to host names, IPv6 and malformed addresses match nothing.
    """
    table = range_table(ranges)
    lengths = sorted(row["prefix_length"] for row in table.select("prefix_length").distinct().collect())
    made = events.where("event_type = 'network_connect'").select(
        "seq", "ts", "pid", F.coalesce(J.field_text(J.parse(F.col("args")), "address"), F.lit("")).alias("address"))
    # An address is looked up once, however many connections go to it.
    known = made.select("address", ipv4_to_long(F.col("address")).alias("number")).where("number is not null").distinct()
    tried = known.withColumn("prefix_length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))).withColumn("bits", _first_bits(F.col("number"), F.col("prefix_length")))
    found = tried.join(table, ["prefix_length", "bits"]).groupBy("address").agg(
        F.max_by(F.struct("entry_id", "cidr", "prefix_length", "label"), "prefix_length").alias("entry"))
    return made.join(found, "address").select("seq", "ts", "pid", "address", "entry.*")

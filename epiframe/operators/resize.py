"""Splitting topic messages that are too large for a broker.

Brokers refuse messages above a configured size, and one message may carry a whole
history. Its list of records is dealt to several messages of the same type and time.
Consumers that read them in order store what they stored before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators.envelope import parse_envelopes, unique_messages

#: What stands between the head of an envelope and its records, and behind them.
OPEN, CLOSE = ',"data":[', "]}"


def part_starts(sizes: Column, room: Column) -> Column:
    """Positions (from 1) of the elements that begin a part. A part takes elements in
    order as long as their ``sizes`` add up to at most ``room``, so no part can take
    in its neighbour; an element beyond ``room`` stands alone."""
    nothing = F.struct(F.expr("CAST(array() AS array<int>)").alias("starts"),
                       F.lit(0).alias("seen"), F.lit(0).cast("bigint").alias("used"))

    def take(state: Column, size: Column) -> Column:
        at = state["seen"] + 1
        begins = (at == 1) | (state["used"] + size > room)
        return F.struct(
            F.when(begins, F.concat(state["starts"], F.array(at))).otherwise(state["starts"])
            .alias("starts"),
            at.alias("seen"), F.when(begins, size).otherwise(state["used"] + size).alias("used"))

    return F.aggregate(sizes, nothing, take, lambda state: state["starts"])


def resize_messages(messages: DataFrame, max_bytes: int) -> DataFrame:
    """Messages of at most ``max_bytes`` UTF-8 bytes: partition, offset, part, n_bytes, value.

    Repeated deliveries count once. A message that fits, that can't be read as an
    envelope, or whose data is no list of two or more elements stays as it is, as part
    0. A part is larger than ``max_bytes`` only if it holds a single element. Every
    element is kept, also those that are no objects. Only messages that don't fit are
    parsed.
    """
    large = F.when(F.octet_length("value") > max_bytes, F.col("value"))
    env = parse_envelopes(unique_messages(messages).select(
        "partition", "offset", F.col("value").alias("original"), large.alias("value")))
    elements = F.try_variant_get("payload", "$", "array<variant>")
    head = F.to_json(F.struct("type", F.col("ts").alias("timestamp")))
    listed = env.select(
        "partition", "offset", "original",
        F.regexp_replace(head, r"\}$", OPEN).alias("head"),
        F.transform(elements, lambda element: F.to_json(element)).alias("texts"))
    # each element is followed by a comma or, the last one, by the closing brackets
    room = max_bytes - F.octet_length("head") - len(CLOSE) + 1
    cut = listed.select(
        "*", F.when(F.size("texts") > 1, part_starts(
            F.transform("texts", lambda text: F.octet_length(text) + 1), room)).alias("starts"))

    def part(start: Column, number: Column) -> Column:
        following = F.coalesce(F.get("starts", number + 1), F.size("texts") + 1)
        return F.concat("head", F.array_join(F.slice("texts", start, following - start), ","),
                        F.lit(CLOSE))

    values = F.coalesce(F.transform("starts", part), F.array("original"))
    return (cut.select("partition", "offset", F.posexplode(values).alias("part", "value"))
            .select("partition", "offset", "part",
                    F.octet_length("value").cast("bigint").alias("n_bytes"), "value"))

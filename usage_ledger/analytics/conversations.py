"""Linking follow-up calls into conversations.

A follow-up sends the earlier messages, the reply to them and one new message. So a call's own
messages already spell out its whole ancestry: without the last one they are its parent's dialogue,
without the last three its grandparent's, and so on. One join on digests of these beginnings finds
every ancestor at once, where following parent links would take a job per step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import sum_usd
from usage_ledger.operators.joins import skew_join
from usage_ledger.operators.metering import with_event_fields
from usage_ledger.session import materialize

_MESSAGE_SCHEMA = "struct<role string, content string>"


def _chain_digest(digest_so_far: Column, message: Column) -> Column:
    """The digest of a dialogue that is one message longer."""
    return F.sha2(F.concat(digest_so_far, F.to_json(F.array(message))), 256)


def dialogue_digests(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Each metered call once, with digests of its ``dialogue`` and of its possible ``ancestors``, nearest first."""
    metered = with_event_fields(
        calls,
        rates,
        request_fields=[f"messages array<{_MESSAGE_SCHEMA}>"],
        response_fields=[f"choices array<struct<message {_MESSAGE_SCHEMA}>>"],
    )
    # Item n is the digest of the user's name and the first n messages.
    beginnings = F.aggregate(
        "request.messages",
        F.array(F.sha2("user_id", 256)),
        lambda known, message: F.array_append(
            known, _chain_digest(F.element_at(known, -1), message)
        ),
    )
    reply = F.get("response.choices", 0)["message"]
    sent = F.size("beginnings") - 1
    ancestors = F.filter(
        F.reverse("beginnings"),
        lambda _, dropped: (dropped % 2 == 1) & (dropped < sent),
    )
    return (
        metered.withColumn("beginnings", beginnings)
        .select(
            "call_id",
            "user_id",
            "input_tokens",
            "cost_usd",
            F.when(
                reply.isNotNull(),
                F.unhex(_chain_digest(F.element_at("beginnings", -1), reply)),
            ).alias("dialogue"),
            F.transform(ancestors, lambda hex_digest: F.unhex(hex_digest)).alias(
                "ancestors"
            ),
        )
        .distinct()
    )


def conversation_costs(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per conversation, single calls included: its calls, its depth and what it cost.

    If several calls had the same dialogue, the one with the lowest id is the parent of all follow-ups.
    """
    turns = materialize(dialogue_digests(calls, rates))
    parents = (
        turns.filter(F.col("dialogue").isNotNull())
        .groupBy("dialogue")
        .agg(F.min("call_id").alias("ancestor"))
    )
    sought = turns.select(
        "call_id", F.posexplode("ancestors").alias("steps_up", "dialogue")
    )
    found = (
        skew_join(sought, parents, "dialogue")
        .groupBy("call_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("steps_up", "ancestor"))).alias(
                "found"
            )
        )
    )
    # The line ends at the first ancestor that the log lacks, even if earlier ones are there.
    unbroken = F.filter("found", lambda link, position: link["steps_up"] == position)
    lines = found.select("call_id", unbroken.alias("line"))
    root = F.coalesce(F.try_element_at("line", F.lit(-1))["ancestor"], "call_id")
    return (
        turns.drop("dialogue", "ancestors")
        .join(lines, "call_id", "left")
        .groupBy(root.alias("root_call_id"), "user_id")
        .agg(
            F.count("*").alias("calls"),
            F.max(F.coalesce(F.array_size("line"), F.lit(0)) + 1).alias("depth"),
            F.sum("input_tokens").alias("input_tokens"),
            sum_usd().alias("cost_usd"),
        )
    )

"""Replaying dead-lettered order events after the consumer learned to read amounts written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import json as js
from logweave.functions.ordering import pick_per_key
from logweave.operators.records import classify_order_events

AMOUNT_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def read_text_amounts(classified: DataFrame) -> DataFrame:
    """Classified order events (see ``classify_order_events``), with amounts written as text accepted too.

    The amount is the last rule that an event is checked for, so one rejected for it is good otherwise.
    ``was_error`` keeps the first verdict.
    """
    v = js.value_object(F.when(F.col("error") == "bad_amount", F.col("value")))
    text = F.when(js.get_long("_v", "$.event_version") == 1, js.get_string("_v", "$.data.amount")).otherwise(js.get_string("_v", "$.data.total"))
    read = F.when(text.rlike(AMOUNT_TEXT), text.cast("double"))
    return (classified.select("*", js.once(v).alias("_v")).select("*", js.once(read).alias("_read")).withColumn("was_error", F.col("error"))
            .withColumn("error", F.when(F.col("_read").isNull(), F.col("error")))
            .withColumn("amount", F.coalesce("_read", "amount")).drop("_v", "_read"))


def replay_dead_letters(log: DataFrame, topic: str) -> DataFrame:
    """Every dead letter of ``topic`` with its ``outcome`` and the fields of its event (see ``settle_dead_letters``)."""
    return settle_dead_letters(read_text_amounts(classify_order_events(log, topic)))


def settle_dead_letters(events: DataFrame) -> DataFrame:
    """The dead letters among ``events`` (all of a topic, from ``read_text_amounts``) with their ``outcome``.

    The events are used several times, so store them first if they are many.
    ``recovered``: readable now, and the first such record of an event that was never good; ``duplicate``:
    readable, but its event has been delivered; ``rejected``: still unreadable.
    """
    good = events.where(F.col("was_error").isNull()).select("event_id").distinct().withColumn("_good", F.lit(True))
    letters = events.where(F.col("was_error").isNotNull()).distinct()
    first = pick_per_key(letters.where(F.col("error").isNull()), ["event_id"], ["partition", "offset"], latest=False)
    first = first.select("partition", "offset", F.lit(True).alias("_first"))
    found = letters.join(good, "event_id", "left").join(first, ["partition", "offset"], "left")
    outcome = (F.when(F.col("error").isNotNull(), "rejected")
               .when(F.col("_good").isNull() & F.col("_first"), "recovered").otherwise("duplicate"))
    return found.select(*letters.drop("was_error").columns, outcome.alias("outcome"))

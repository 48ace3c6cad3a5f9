"""Helpers shared by both change feeds."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.times import timestamp
from feira.operators.skew import filter_by_keys
from feira.sources.scratch import materialize


def get_messages_for_updated_keys(
    messages: DataFrame, key: str, since: datetime | None, spread_by: str
) -> DataFrame:
    """Return the full message history of keys with a message received after ``since``.

    Messages arrive out of order, so new ones must be evaluated together with earlier ones.
    If ``since`` is None, return all messages.
    """
    if since is None:
        return messages
    new_messages = messages.filter(F.col("received_at") > timestamp(since))
    return filter_by_keys(
        messages, materialize(new_messages.select(key), "news"), spread_by
    )

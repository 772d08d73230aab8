"""Delivery of outbox messages to an external channel.

Jobs write feed and trend messages to outbox tables as part of each batch,
so the messages are replay-safe. A publisher then drains the outbox: every
partition opens one connection through the caller's factory and sends its
rows in order. Delivery is at least once: a retried task sends its rows
again, so receivers should treat (channel, key) as the message identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row


class Publisher(Protocol):
    def publish(self, channel: str, payload: str) -> None: ...

    def close(self) -> None: ...


def publish_outbox(outbox: DataFrame, make_publisher: Callable[[], Publisher]) -> None:
    """Send every (channel, payload) row of an outbox through a per-partition publisher."""
    def send(rows: Iterable[Row]) -> None:
        publisher = make_publisher()
        try:
            for row in rows:
                publisher.publish(row["channel"], row["payload"])
        finally:
            publisher.close()

    outbox.select("channel", "payload").foreachPartition(send)

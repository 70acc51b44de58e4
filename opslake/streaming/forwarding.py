"""Forward a store's topic log to a Kafka cluster."""

from __future__ import annotations

from opslake.sources import kafka
from opslake.sources.store import Store
from opslake.streaming.runner import read_message_stream, run_stream


def forward_to_kafka(store: Store, servers: str, follow: bool = False) -> None:
    """Send published messages that have not been forwarded yet, with at-least-once delivery."""
    stream_df = read_message_stream(store.spark, store.root)
    run_stream(
        stream_df, store, "kafka", lambda batch, _: kafka.send(batch, servers), follow
    )

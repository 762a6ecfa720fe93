"""Readers of the transaction topics and tables, in batch and as streams."""

from cardsentry.sources.tables import read_table, stream_table, table_path
from cardsentry.sources.topics import distinct_messages, read_scored_messages, read_txn_messages

__all__ = [
    "read_table",
    "stream_table",
    "table_path",
    "distinct_messages",
    "read_scored_messages",
    "read_txn_messages",
]

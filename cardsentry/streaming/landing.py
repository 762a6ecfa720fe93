"""Landing a topic's messages once each, however often and late copies of them come.

Which offsets were landed is kept as one bit per offset beside the query's checkpoint, not
as a row of state per message, and each micro-batch writes only the bits of its own messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.arrivals import OFFSETS, offsets_of, unread
from cardsentry.operators.layers import drop_unused, is_saved, layers_of, read_layers, save_layers
from cardsentry.session import is_written, make_folder
from cardsentry.sources.topics import distinct_messages


def start_landing(messages: DataFrame, change: Callable[[DataFrame], DataFrame], sink_path: str, checkpoint: str) -> StreamingQuery:
    """Write ``change`` of all new messages to ``sink_path``, a folder per micro-batch, until caught up."""
    make_folder(messages.sparkSession, sink_path)
    home, made = f"{checkpoint}/read", []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, here = batch.sparkSession, f"{home}/{batch_id}"
        if is_saved(spark, here):
            return
        layers = layers_of(spark, f"{home}/{batch_id - 1}" if batch_id else None)
        if not is_written(spark, f"{sink_path}/{batch_id}"):
            new = unread(batch, read_layers(spark, layers, "offsets", OFFSETS)) if layers else batch
            change(distinct_messages(new)).write.mode("overwrite").parquet(f"{sink_path}/{batch_id}")
        offsets_of(batch).write.mode("overwrite").parquet(f"{here}/changed/offsets")
        save_layers(spark, layers, here, {"offsets": OFFSETS})
        made.append(here)
        drop_unused(spark, made, here)

    return messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

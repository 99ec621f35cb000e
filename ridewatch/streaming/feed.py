"""The live feed: trips published to the input topic as they come in, a few of them with an extreme fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridewatch.functions.encode import encode_messages
from ridewatch.functions.records import TRIP_FIELDS
from ridewatch.operators.generate import inject_fare_spikes
from ridewatch.streaming.detect import INPUT_TOPIC


def start_feed(
    trips: DataFrame, topics, checkpoint: str, seed: int = 42, topic: str = INPUT_TOPIC, available_now: bool = False
) -> StreamingQuery:
    """Publish a stream of typed trips as keyed JSON messages; about 5 % get an extreme fare.

    Which trips are changed depends on the seed and the trip id only, so the cut
    into micro-batches changes no message. A restart with the same checkpoint
    goes on where the feed stopped; messages of a batch in flight may repeat.
    """
    messages = encode_messages(inject_fare_spikes(trips, seed).select(*TRIP_FIELDS))

    def publish(batch: DataFrame, batch_id: int) -> None:
        run_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        topics.write(batch, topic, batch_id, run_id)

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

"""Publishing changes to a change topic as a stream.

Changes are appended to a feed, each with the next number. The stream turns every one into a key/value message whose offset is
that number and whose partition follows from its key. So no message depends on how the stream cut its batches, the
changes of one key keep their order, and a restart from the checkpoint loses and repeats nothing. With a Kafka topic as
the target, the broker gives the offsets instead, and ``encode_changes`` has the columns that Spark's Kafka sink takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.capture import encode_changes
from tidemark.operators.sampling import dense_index
from tidemark.session import prepare_writes
from tidemark.specs import TableSpec
from tidemark.streaming.replication import read_or_none


def append_changes(events: DataFrame, feed: str, key: str = "id") -> None:
    """Append change events (op, id, before, after; one per key at most) to a feed, numbered on from its last one."""
    spark = events.sparkSession
    prepare_writes(spark)
    stored = read_or_none(lambda: spark.read.schema("number long").parquet(feed))
    last = None if stored is None else stored.agg(F.max("number")).first()[0]
    numbered = dense_index(events, [key], name="number")
    numbered.withColumn("number", F.col("number") + F.lit(-1 if last is None else last)).write.mode("append").parquet(feed)


def publish_changes(spark: SparkSession, feed: str, spec: TableSpec, topics: str, checkpoint: str, partitions: int = 6) -> StreamingQuery:
    """Publish what the feed holds beyond the checkpoint to ``topics``/topic=<name>, where the replication streams can read it, and stop.

    The number of partitions must stay the same for the life of a topic, as it decides where a key goes.
    """
    row = spec.schema
    schema = T.StructType([T.StructField("op", T.StringType()), T.StructField("id", T.StringType()), T.StructField("before", row), T.StructField("after", row), T.StructField("number", T.LongType())])
    coded = encode_changes(spark.readStream.schema(schema).parquet(feed), spec, carry=["number"])
    partition = F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition")
    messages = coded.select("key", "value", partition, F.col("number").alias("offset"), F.current_timestamp().alias("timestamp"))
    writer = messages.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.start(f"{topics.rstrip('/')}/topic={spec.topic}")

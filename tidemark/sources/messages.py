"""Change-topic sources in the Kafka row shape (key, value, topic, partition, offset, timestamp).

The same decoder serves a live Kafka subscription, a streaming folder of landed topic files
and a one-off batch dump, because all three expose these six columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.envelope import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
# Landed files keep the topic in their folder name, not in the rows.
_FILE_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])


def read_messages(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """A batch dump of change topics; a topic filter is pushed into the Parquet scan."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of fewer files than the cluster has cores.

    A dump written as one large row group is read by a single task; parsing JSON is the costly
    step, so a round-robin shuffle of the raw rows pays for itself. Scans of many files are
    already parallel and pass through untouched (the file list is metadata, no job runs).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df


def read_message_stream(
    spark: SparkSession,
    folder: str,
    topics: list[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed topic files (see ``land_messages``) as a stream, one sub-folder per topic.

    Each landed file holds at most a fixed number of messages, so ``max_files_per_trigger``
    bounds the messages per micro-batch. Only the listed topics' folders are watched.
    """
    streams = []
    for topic in topics:
        reader = spark.readStream.schema(_FILE_SCHEMA).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
        df = reader.parquet(f"{folder.rstrip('/')}/topic={topic}")
        streams.append(df.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp"))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def kafka_stream_options(
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = 10_000,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to one change topic.

    Starts at the earliest offset so the initial snapshot is loaded, and fails rather than
    silently skipping when offsets have been aged out.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka_stream(spark: SparkSession, **options: str) -> DataFrame:
    """A live change topic; needs the Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_stream_options(**options).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def land_messages(messages: DataFrame, folder: str, max_records_per_file: int = 10_000, append: bool = False) -> None:
    """Archive messages to a landing folder, one sub-folder per topic, in files of bounded size.

    Files are range-partitioned on (topic, partition, offset), so each holds a contiguous
    stretch of one topic partition and a stream over a topic's folder replays them in order.
    """
    parts = max(1, messages.sparkSession.sparkContext.defaultParallelism)
    (
        messages.repartitionByRange(parts, "topic", "partition", "offset")
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("append" if append else "errorifexists")
        .option("maxRecordsPerFile", str(int(max_records_per_file)))
        .partitionBy("topic")
        .parquet(folder)
    )


def raw_message_staging(messages: DataFrame) -> DataFrame:
    """Every message as one unparsed UTF-8 string, with its position; repeats kept."""
    return messages.select(
        F.col("value").cast("string").alias("raw_message"), "topic", "partition", "offset", "timestamp"
    )

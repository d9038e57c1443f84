"""Topics: a Kafka topic, or a folder of Parquet files holding Kafka's message columns.

Jobs see the same columns either way (``key, value, topic, partition, offset,
timestamp, timestampType``), so every transform is independent of transport. A
folder topic is what a deployment without a broker lands, and what a replay of
a landed message table reads; Kafka needs the ``spark-sql-kafka`` package on the
classpath.

A folder topic holds one sub-folder per publish (``batch=<number>-<writer>-<id>``) and
takes one writer at a time. A publish adds to what is there; one repeated under its own
writer and id, as a micro-batch replayed after a failure is, is never added twice.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tillwave.schemas import MESSAGE_SCHEMA
from tillwave.sources.files import folder_names

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
# Offsets of one publish into a folder topic: the publish's number in the high bits,
# the row's position within its writing task in the low 33 bits.
_ROW_BITS = 33
# Most bytes of messages in one file of a landed segment; a task sorts and writes one file.
FILE_BYTES = 32 * 1024 * 1024
# What a message takes beside its key and value.
_ENVELOPE_BYTES = 100


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                         ending_offsets: str | None = None,
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of ``format("kafka")`` for reading ``topic``.

    ``earliest`` reads everything already in the topic (a reader that starts at
    ``latest`` skips sales published before it started).
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of ``format("kafka")`` for writing ``key``/``value`` rows to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


@dataclass(frozen=True)
class Topic:
    """Location of one topic's messages; ``folder`` may be a pattern if it is only read."""

    name: str
    folder: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def on_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _file_reader(self, reader):
        return reader.schema(MESSAGE_SCHEMA).options(**self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every message of the topic, from the earliest to the latest offset."""
        if self.on_kafka:
            opts = kafka_source_options(self.bootstrap_servers, self.name, "earliest", "latest")
            return spark.read.format("kafka").options(**{**opts, **self.options}).load()
        try:
            return self._file_reader(spark.read).parquet(self.folder).select(*MESSAGE_COLUMNS)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            # Nothing was ever published to this topic.
            return spark.createDataFrame([], MESSAGE_SCHEMA)

    def read_stream(self, spark: SparkSession, max_per_trigger: int | None = None,
                    starting_offsets: str = "earliest") -> DataFrame:
        """The topic as a stream, from its earliest message unless told otherwise.

        ``max_per_trigger`` caps one micro-batch: offsets on Kafka, files on a folder.
        ``starting_offsets`` applies to a new checkpoint on Kafka (``earliest``,
        ``latest`` or per-partition JSON); a folder topic always starts at its
        first file.
        """
        if self.on_kafka:
            opts = kafka_source_options(self.bootstrap_servers, self.name, starting_offsets,
                                        max_offsets_per_trigger=max_per_trigger)
            return spark.readStream.format("kafka").options(**{**opts, **self.options}).load()
        if starting_offsets != "earliest":
            raise ValueError("a folder topic can only be read from its earliest file")
        # Sub-folders are no partition columns, so a topic may start out empty.
        reader = self._file_reader(spark.readStream).option("recursiveFileLookup", "true")
        if max_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(self.folder).select(*MESSAGE_COLUMNS)

    def publish(self, messages: DataFrame, publish_id: int | None = None, writer: str = "") -> None:
        """Add ``key``/``value`` rows as one publish.

        In a folder topic a publish repeated with the same ``writer`` and ``publish_id``
        changes nothing if the first attempt was written to its end, as a stream may have
        read it, and else replaces it; without an id every publish is a new one.
        """
        if self.on_kafka:
            (messages.select("key", "value").write.format("kafka")
             .options(**kafka_sink_options(self.bootstrap_servers, self.name)).save())
            return
        own = f"-{writer}-{uuid.uuid4().hex if publish_id is None else publish_id}"
        taken = [n for n in folder_names(messages.sparkSession, self.folder) if n.startswith("batch=")]
        name = next((n for n in taken if n[18:] == own), None)
        if name and "_SUCCESS" in folder_names(messages.sparkSession, f"{self.folder}/{name}"):
            return
        number = (int(name[6:18]) if name
                  else max((int(n[6:18]) for n in taken), default=-1) + 1)
        envelope(messages, self.name, number).write.mode("overwrite").parquet(
            f"{self.folder}/batch={number:012d}{own}")


def checkpoint_writer(spark: SparkSession, checkpoint: str) -> str:
    """The id of the query that owns ``checkpoint``: kept over restarts, new with a new checkpoint."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def envelope(messages: DataFrame, topic: str, number: int) -> DataFrame:
    """Wrap ``key``/``value`` rows in Kafka's message columns for a folder topic.

    ``partition`` is the writing task and ``offset`` rises with each publish and
    each row within a task, so (topic, partition, offset) identifies a message
    and orders it as a broker would.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    offset: Column = F.shiftleft(F.lit(number).cast("long"), _ROW_BITS) + row_in_task
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"), offset.alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def segment_file_count(messages: DataFrame, segments: int) -> int:
    """How many files each of ``segments`` like parts of a message table needs, by its size."""
    payload = [F.coalesce(F.octet_length(name), F.lit(0)) for name in ("key", "value")]
    size = messages.agg(F.sum(payload[0] + payload[1] + F.lit(_ENVELOPE_BYTES))).first()[0] or 0
    return max(1, math.ceil(size / segments / FILE_BYTES))


def land_segments(messages: DataFrame, folder: str, segments: int, segment: Column,
                  publish_id: int = 0, files_per_segment: int = 1) -> None:
    """Land a message table into ``folder`` in files of one ``segment`` number each.

    ``files_per_segment`` tasks share a segment, dealt by offset, and write one file each; a
    stream over the folder with that many files per trigger takes about one segment's worth
    per micro-batch, which replays the table in a chosen order and batch split. The message
    columns are kept as they are; an existing publish is never replaced.
    """
    staged = messages.select(*MESSAGE_COLUMNS, segment.cast("int").alias("segment"))
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_segment)).cast("int")
    (staged.repartitionById(segments * files_per_segment, F.col("segment") * files_per_segment + part)
     .write.mode("errorifexists").partitionBy("segment").parquet(f"{folder}/batch={publish_id:012d}"))

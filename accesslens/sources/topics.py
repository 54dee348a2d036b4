"""Read and write the raw and result streams, backed by a Parquet folder or a Kafka cluster.

Both backends read from the earliest record and return the columns of `schemas.RAW_RECORDS`
and `schemas.RESULT_RECORDS`. Kafka requires Spark's `spark-sql-kafka` package.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    current_timestamp,
    length,
    lit,
    lpad,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from accesslens import schemas
from accesslens.functions.planning import row_index_in_partition
from accesslens.sources import filesystem
from accesslens.sources.log_files import (
    list_log_files,
    log_root,
    read_numbered_log_files,
)
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.published_logs import PublishManifest, filter_unpublished_lines

KAFKA_SCHEME = "kafka://"
# Offset range reserved for each publish run to a folder, large enough that no task exhausts it.
OFFSETS_PER_RUN = 2**33


def topic_matches(pattern: str) -> Column:
    """Return whether `topic` fully matches a regular expression, ignoring case."""
    return col("topic").rlike(rf"(?i)^(?:{pattern})\z")


def encode_line_no(line_no: Column) -> Column:
    """Encode a line number as a big-endian record key: 4 bytes, or 8 if it overflows int32."""
    hex_digits = F.hex(line_no)
    return unhex(
        when(line_no < 2**31, lpad(hex_digits, 8, "0")).otherwise(
            lpad(hex_digits, 16, "0")
        )
    )


def decode_line_no(key: Column) -> Column:
    """Decode the line number from a record key, returning null for an invalid key."""
    return when(length(key) <= 8, conv(F.hex(key), 16, 10)).try_cast("bigint")


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by a Parquet folder, or by a single Parquet file for read-only use."""

    spark: SparkSession
    path: str

    def publish_files(self, path: str, topic: str) -> None:
        """Append one record per log line at `path` that is not yet published to the topic.

        Safe to rerun after a failure, or after logs have grown or been rotated.
        Files with unchanged size and modification time are skipped.
        """
        manifest = self._manifest(topic, log_root(self.spark, path))
        files = list_log_files(self.spark, path)
        changed_uris = None
        if not manifest.is_empty():
            changed_uris = [
                file.uri for file in manifest.changed(files).select("uri").collect()
            ]
            if not changed_uris:
                return
        lines = read_numbered_log_files(self.spark, path, changed_uris)
        self._publish(lines, lines.ends, topic, manifest, files)

    def publish_lines(self, lines: DataFrame, topic: str) -> None:
        """Like `publish_files`, for a stored table of `file_name`, `line_no` and `line`."""
        self._publish(lines, lines, topic, self._manifest(topic, root=""), files=None)

    def published_lines(self) -> DataFrame:
        """Return the `file_name`, `line_no`, `topic` and `line` of every published record."""
        return self._read_records().select(
            "file_name",
            decode_line_no(col("msg_key")).alias("line_no"),
            "topic",
            col("msg_value").cast("string").alias("line"),
        )

    def stream_records(
        self, pattern: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream raw records from the topics matching `pattern`, ignoring case."""
        return self._stream(schemas.RAW_RECORDS, trigger).filter(topic_matches(pattern))

    def publish_messages(self, messages: DataFrame) -> None:
        """Append messages. A replayed batch produces duplicates with the same `seq`."""
        timestamped = messages.withColumn("sent_at", current_timestamp())
        records = timestamped.select("seq", "topic", "metric", "sent_at", "payload")
        records.write.mode("append").parquet(self.path)

    def published_messages(self) -> DataFrame:
        """Return all messages published so far."""
        return self.spark.read.schema(schemas.RESULT_RECORDS).parquet(
            self._existing_path()
        )

    def next_seq(self, topic: str) -> int:
        """Return the topic's highest `seq` plus one, or 0 if the topic is empty."""
        if not self._has_records():
            return 0
        messages = self.published_messages().filter(col("topic") == topic)
        return messages.agg(F.max("seq") + 1).first()[0] or 0

    def stream_messages(
        self, pattern: str | None = None, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream messages from all topics, or only from those matching `pattern`."""
        messages = self._stream(schemas.RESULT_RECORDS, trigger)
        return messages if pattern is None else messages.filter(topic_matches(pattern))

    def create(self) -> None:
        """Create the folder so that topics can be read before anything is published."""
        filesystem.make_folder(self.spark, self.path)

    def _manifest(self, topic: str, root: str) -> PublishManifest:
        return PublishManifest(self.spark, f"{self.path}/_published", topic, root)

    def _publish(
        self,
        lines: DataFrame,
        boundary_lines: DataFrame,
        topic: str,
        manifest: PublishManifest,
        files: DataFrame | None,
    ) -> None:
        progress = manifest.progress(lines, boundary_lines, files)
        new_lines = (
            lines if manifest.is_empty() else filter_unpublished_lines(lines, progress)
        )
        records = new_lines.select(
            "file_name",
            lit(topic).alias("topic"),
            encode_line_no(col("line_no")).alias("msg_key"),
            col("line").cast("binary").alias("msg_value"),
        )
        with manifest.attempt(boundary_lines, progress, files) as attempt:
            for attempt_no in attempt.unfinished:
                min_offset = attempt_no * OFFSETS_PER_RUN
                in_run = col("msg_offset").between(
                    min_offset, min_offset + OFFSETS_PER_RUN - 1
                )
                written_records = self._read_records().filter(in_run)
                records = records.join(written_records, records.columns, "left_anti")
            # Each task acts as one producer with its own partition.
            metadata_columns = {
                "msg_offset": row_index_in_partition()
                + attempt.number * OFFSETS_PER_RUN,
                "partition_no": spark_partition_id(),
                "msg_time": current_timestamp(),
            }
            records.withColumns(metadata_columns).write.mode("append").parquet(
                self.path
            )

    def _has_records(self) -> bool:
        pattern = f"{filesystem.escape_glob(self.path)}/*.parquet"
        return filesystem.count_matches(self.spark, pattern) > 0

    def _read_records(self) -> DataFrame:
        schema = f"{schemas.RAW_RECORDS}, file_name STRING"
        return self.spark.read.schema(schema).parquet(self._existing_path())

    def _stream(self, schema: str, trigger: TriggerConfig) -> DataFrame:
        # The streaming file source accepts a single file only as a glob pattern.
        parent, slash, name = self._existing_path().rpartition("/")
        reader = self.spark.readStream.schema(schema).options(**trigger.file_options())
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def _existing_path(self) -> str:
        pattern = filesystem.escape_glob(self.path.rstrip("/"))
        if not filesystem.count_matches(self.spark, pattern):
            raise FileNotFoundError(f"There are no topics at {self.path}")
        return pattern


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on the Kafka cluster at `servers`, a comma-separated list of `host:port`."""

    spark: SparkSession
    servers: str

    def publish_files(self, path: str, topic: str) -> None:
        """Publish every line of the logs at `path`."""
        self.publish_lines(
            read_numbered_log_files(self.spark, path, with_ends=False), topic
        )

    def publish_lines(self, lines: DataFrame, topic: str) -> None:
        """Publish one record per line, keyed by `line_no`, with its `file_name` as a header."""
        file_name_header = struct(
            lit("file_name").alias("key"),
            col("file_name").cast("binary").alias("value"),
        )
        self._send(
            lines.select(
                lit(topic).alias("topic"),
                encode_line_no(col("line_no")).alias("key"),
                col("line").cast("binary").alias("value"),
                array(file_name_header).alias("headers"),
            )
        )

    def stream_records(
        self, pattern: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream raw records from the topics matching `pattern`, ignoring case."""
        return self._subscribe(pattern, trigger).select(
            col("offset").alias("msg_offset"),
            "topic",
            col("partition").alias("partition_no"),
            col("timestamp").alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def publish_messages(self, messages: DataFrame) -> None:
        """Publish messages keyed by metric, so each metric stays ordered within one partition."""
        key = col("metric").cast("binary")
        value = col("payload").cast("binary")
        self._send(messages.select("topic", key.alias("key"), value.alias("value")))

    def stream_messages(
        self, pattern: str | None = None, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream messages from the topics matching `pattern`, using the Kafka offset as `seq`."""
        if pattern is None:
            raise ValueError(
                "A broker also carries other topics, so name those to read."
            )
        return self._subscribe(pattern, trigger).select(
            col("offset").alias("seq"),
            "topic",
            col("key").cast("string").alias("metric"),
            col("timestamp").alias("sent_at"),
            col("value").cast("string").alias("payload"),
        )

    def next_seq(self, topic: str) -> int:
        """Return 0, since consumers use the Kafka offset as `seq`."""
        return 0

    def create(self) -> None:
        """Do nothing, since topics are created on the broker."""

    def _subscribe(self, pattern: str, trigger: TriggerConfig) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": f"(?i){pattern}",
            "startingOffsets": "earliest",
        }
        if trigger.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(trigger.records_per_batch)
        return self.spark.readStream.format("kafka").options(**options).load()

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()


Topics = FolderTopics | KafkaTopics


def open_topics(spark: SparkSession, address: str) -> Topics:
    """Return the topic backend for a `kafka://host:port,...` address or a folder path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, address.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, address)

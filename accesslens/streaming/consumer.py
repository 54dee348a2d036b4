"""Stage three of the monitoring pipeline: upsert metric messages into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from accesslens import schemas
from accesslens.operators.documents import extract_stored_totals
from accesslens.operators.messages import get_latest_totals, get_rejected_messages
from accesslens.sources.batch_tables import Batch, BatchTable
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.stores import metric_store
from accesslens.sources.tables import read_table, table_path
from accesslens.sources.topics import FolderTopics
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import cached, run_with_restarts, start_query


class Consumer:
    """Upserts messages into a metric `store` and writes invalid ones to `quarantine`.

    Each key's total comes from the message with the highest `seq`, so out-of-order and duplicate
    deliveries are safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.store = metric_store(spark, folder)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{schemas.RESULT_RECORDS}, reason STRING",
            shared=True,
        )

    def seed(self, documents: DataFrame) -> None:
        """Seed a new store from existing documents. Any message supersedes a seeded total."""
        self.store.seed(extract_stored_totals(documents).withColumn("seq", lit(None)))

    def start(
        self, messages: DataFrame, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query on a stream of messages."""
        return start_query(messages, self._apply, self.folder, trigger)

    def _apply(self, messages: DataFrame, batch: Batch) -> None:
        with cached(messages):
            self.quarantine.extend(get_rejected_messages(messages), batch)
            self.store.upsert(get_latest_totals(messages), batch)


def store_result_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the recorded result stream to the stored documents' totals and return the store."""
    consumer = Consumer(spark, output_folder(spark, output, "store_result_stream"))
    consumer.seed(read_table(spark, data_dir, "stored_documents"))
    messages = FolderTopics(
        spark, table_path(data_dir, "result_records")
    ).stream_messages()
    run_with_restarts(consumer.start, messages)
    return consumer.store.current()

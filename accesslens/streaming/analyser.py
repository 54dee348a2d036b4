"""Stage two of the monitoring pipeline: aggregate the raw stream and publish running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.streaming import StreamingQuery

from accesslens import metrics
from accesslens.operators.counting import count_metrics
from accesslens.operators.messages import get_latest_totals, pack
from accesslens.operators.parsing import parse_records
from accesslens.operators.ranking import limit_ranked_metrics, report
from accesslens.sources import filesystem
from accesslens.sources.batch_tables import Batch
from accesslens.sources.pace import AVAILABLE_NOW, TriggerConfig
from accesslens.sources.tables import table_path
from accesslens.sources.topics import FolderTopics, Topics
from accesslens.sources.workspace import output_folder
from accesslens.streaming.runner import (
    cached,
    checkpoint_folder,
    run_with_restarts,
    start_query,
)


def build_batch_messages(
    updates: DataFrame, first_seq: int, topic: str, k: int = metrics.TOP_K
) -> DataFrame:
    """Build one message per metric whose totals changed in the batch.

    A ranked metric's message includes only the top `k` updated keys. This still gives an exact
    all-time top k: totals only increase, so any key that outranked another at the latter's last
    update still outranks it.
    """
    metric_index = array_position(lit(list(metrics.ALL_METRICS)), col("metric")) - 1
    seq = first_seq + metric_index
    return pack(
        limit_ranked_metrics(updates, k=k).withColumns(
            {"topic": lit(topic), "seq": seq}
        )
    )


def start_analyser(
    source: Topics,
    pattern: str,
    target: Topics,
    topic: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    k: int = metrics.TOP_K,
) -> StreamingQuery:
    """Count requests from the topics matching `pattern` and publish the totals to `topic`."""
    if not pattern or not topic or not folder:
        raise ValueError(
            "A topic pattern, an output topic and a state folder are required."
        )

    target.create()
    base_seq = _base_seq(target, topic, folder)

    def publish_batch(updates: DataFrame, batch: Batch) -> None:
        first_seq = base_seq + batch.id * len(metrics.ALL_METRICS)
        with cached(
            build_batch_messages(updates, first_seq, topic, k).coalesce(1)
        ) as messages:
            if messages.count():
                target.publish_messages(messages)

    totals = count_metrics(parse_records(source.stream_records(pattern, pace)))
    return start_query(totals, publish_batch, folder, pace)


def _base_seq(target: Topics, topic: str, folder: str) -> int:
    """Return the first `seq` of batch 0, recording it in the checkpoint on the first start.

    If the analyser loses its state, it restarts at a higher `seq` and supersedes earlier messages.
    """
    prefix = f"{checkpoint_folder(folder)}/base_seq_"
    for marker_path in filesystem.glob(
        target.spark, f"{filesystem.escape_glob(prefix)}*"
    ):
        return int(marker_path.rpartition("_")[2])
    base_seq = target.next_seq(topic)
    filesystem.make_folder(target.spark, f"{prefix}{base_seq}")
    return base_seq


def analyse_raw_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = metrics.RAW_TOPIC,
    topic: str = metrics.RESULT_TOPIC,
) -> DataFrame:
    """Run the analyser on the recorded raw stream and return reports built from its messages."""
    folder = output_folder(spark, output, "analyse_raw_stream")
    source = FolderTopics(spark, table_path(data_dir, "raw_records"))
    target = FolderTopics(spark, f"{folder}/messages")
    run_with_restarts(start_analyser, source, pattern, target, topic, folder)
    totals = get_latest_totals(target.published_messages())
    return report(totals.select("metric", "metric_key", "total"))

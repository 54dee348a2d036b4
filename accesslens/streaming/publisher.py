"""First stage of a monitor: publish log files to the raw stream."""

from accesslens.sources.topics import Topics


def publish_logs(files: str, target: Topics, topic: str) -> None:
    """Publish every log line in `files`, valid or not, keyed by its line number within its file."""
    if not files or not topic:
        raise ValueError("Both the input files and the topic are required.")
    target.publish_files(files, topic)

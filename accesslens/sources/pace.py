"""Trigger and rate limit configuration for streaming queries."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits.

    If `interval_ms` is set, the query triggers at that interval until stopped. Otherwise, it
    processes all available data and terminates. `files_per_batch` limits file sources and
    `records_per_batch` limits broker sources; excess input is deferred to the next micro-batch.
    """

    interval_ms: int | None = None
    files_per_batch: int = 10_000
    records_per_batch: int | None = None

    def __post_init__(self):
        for name, value in vars(self).items():
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def file_options(self) -> dict:
        """Return file source options, raising the 7-day `maxFileAge` default to keep late files."""
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}

    def trigger(self) -> dict:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.interval_ms is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.interval_ms} milliseconds"}


AVAILABLE_NOW = TriggerConfig()

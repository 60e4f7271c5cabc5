"""Exactly-once file appends to multiple tables, safe across job and micro-batch retries."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from fleetlake import storage

JOURNAL = "_incoming"


class Publisher:
    """Stages output in a journal under `base_dir`, then moves the files into tables on the same file system.

    A single rename commits the staged output to the journal. A failure before the commit leaves all tables
    unchanged. After it, publishing the same name again only moves the remaining files. The emptied journal entry
    is kept as a commit marker.

    A stream only replays its latest micro-batch, so with `latest_only` each entry created by this publisher is
    deleted when the next one is published.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, *, latest_only: bool = False
    ) -> None:
        self._spark = spark
        self._journal = f"{base_dir}/{JOURNAL}"
        self._latest_only = latest_only
        self._latest: storage.WorkFolder | None = None

    def publish(self, name: str, writers: Mapping[str, Callable[[str], None]]) -> None:
        """Call each writer with a new staging path and append its output to its table, in mapping order."""
        entry_path = f"{self._journal}/{name}"
        if not storage.exists(self._spark, entry_path):
            staging_dir = self._stage(writers)
            staging_dir.move_to(entry_path)
            if self._latest_only and self._latest:
                self._latest.remove()
            self._latest = staging_dir
        for index, table_path in enumerate(writers):
            storage.move_contents(self._spark, f"{entry_path}/{index}", table_path)

    def _stage(
        self, writers: Mapping[str, Callable[[str], None]]
    ) -> storage.WorkFolder:
        staging_dir = storage.WorkFolder(self._spark, self._journal, "staging")
        try:
            for index, write in enumerate(writers.values()):
                write(f"{staging_dir.path}/{index}")
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

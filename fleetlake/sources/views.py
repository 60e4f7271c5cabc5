"""Temporary views that expose the raw and summary tables to Spark SQL."""

from fleetlake.sources.lake import Days, Lake, LakeUnion
from fleetlake.sources.summary import SummaryTable


def register_tables(
    *,
    lake: Lake | LakeUnion | None = None,
    days: Days = None,
    summary: SummaryTable | None = None
) -> None:
    """Register the lake's `days` as the temp view `raw` and the summary as `summary`, each in its source's session.

    A view only includes the files present at registration; call this again to pick up new ones. Passing `lake`
    without `days` raises an error.
    """
    if lake is not None:
        lake.read(days).createOrReplaceTempView("raw")
    if summary is not None:
        summary.read().createOrReplaceTempView("summary")

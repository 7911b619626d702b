"""One nightly run over every feed of a lake, each loaded by its own mode, with a report of the outcome."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import loads

LOG = logging.getLogger(__name__)
REPORT = "subject string, mode string, delivered bigint, rejected bigint, stored bigint, error string"


@dataclass(frozen=True)
class Feed:
    """A feed, where it lands, how it is loaded and into which table (for mode ``d``, that of ``history``)."""

    subject: str
    mode: str
    landing: loads.Landing
    table: str = ""
    location: str = ""
    history: loads.HistoryTable | None = None

    @property
    def target(self) -> str:
        return self.history.name if self.history else self.table


def load_feeds(spark: SparkSession, feeds: Sequence[Feed], run_date) -> DataFrame:
    """Load what has landed of every feed and report one row per feed.

    ``delivered`` and ``rejected`` count the rows taken in this run, ``stored`` those in the feed's table
    afterwards. A feed that fails does not stop the others: its ``error`` says why, its counts of this run
    are NULL, and its files are taken again by the next run. An unknown mode, or SCD2 without a
    history, is refused before any feed is loaded.
    """
    for feed in feeds:
        loads.check_mode(feed.mode)
        if feed.mode == "d" and feed.history is None:
            raise ValueError(f"feed {feed.subject!r} needs a history table")
    report = []
    for feed in feeds:
        taken, error = loads.Taken(None, None), None
        try:
            taken = loads.run_load(spark, feed.mode, feed.landing, feed.table, feed.location, run_date, feed.history)
        except Exception as failure:  # whatever stops one feed must not stop the night
            LOG.exception("feed %s failed", feed.subject)
            error = str(failure)
        stored = spark.table(feed.target).count() if spark.catalog.tableExists(feed.target) else 0
        report.append((feed.subject, feed.mode, taken.delivered, taken.rejected, stored, error))
    return spark.createDataFrame(report, REPORT)

"""Deduplication of a redelivered event feed.

An event may be delivered several times with the same ``event_id``; the
first-arriving copy (earliest ``received_at``) is the event, and later copies
may carry other values.  Grouping by ``event_id`` is a shuffle of small groups
(an event has a handful of copies at most), so a hot user or day does not make
a hot task here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id: the first-arriving copy, with its ``received_at``.

    ``events`` must hold ``event_id`` and ``received_at``.  Derive and select
    the few columns a job needs before calling this, so that only those travel
    through the shuffle; ``received_at`` is returned only if it is in
    ``columns``.  Copies that arrived at the same instant are equal, so which
    of them is kept does not matter.

    Numbering the copies of each event in arrival order and keeping the first
    needs one shuffle and a sort per partition; unlike an aggregation over a
    struct of the kept columns it does not sort every row map-side as well.
    """
    cols = list(columns or events.columns)
    keep = list(dict.fromkeys(["event_id", "received_at", *cols]))
    first = F.row_number().over(Window.partitionBy("event_id").orderBy("received_at"))
    return (events.select(*keep).withColumn("__copy", first)
            .filter(F.col("__copy") == 1).select(*cols))

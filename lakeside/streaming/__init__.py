"""Structured Streaming jobs over the app event feed.

Raw event files land in a folder; ``ingest`` turns them into a
deduplicated event table (exactly once, restartable from its checkpoint),
and the other jobs aggregate either the raw feed or that table.  Every job
takes its input folder, output folder and checkpoint folder as arguments and
returns the running ``StreamingQuery``; each has a ``read_*`` function for
its output table.

Rows without an ``event_id`` are heartbeats: they advance event time (and so
the watermark) but are counted in no result and are not ingested.
"""

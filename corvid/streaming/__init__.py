"""Incremental jobs on Structured Streaming.

Every job reads a folder of arriving Parquet files with a declared schema, keeps its
progress and state in a checkpoint folder, and writes sinks that survive a restart:

* append sinks use the file sink, whose commit log makes each micro-batch land once;
* "current result" sinks are versioned tables written by ``foreachBatch`` under
  ``version=<batch id>`` and published in a small commit log, so a replayed batch
  overwrites its own version and readers only ever see complete versions.

Jobs run with ``trigger(availableNow=True)`` by default: take everything that has
arrived, stop, and continue from the checkpoint next time.
"""

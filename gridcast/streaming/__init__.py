"""Structured Streaming ingestion jobs.

Each job reads a landing folder with Spark's file source, keeps its progress
in a checkpoint folder and does its work in ``foreachBatch``. Every batch
handler is idempotent: it writes only whole partitions keyed by what the
batch touched (a file, a month, a run), with dynamic partition overwrite, so
a batch replayed after a failure rewrites the same partitions with the same
rows and a restart never produces a row twice.

* ``observation_csv`` -- raw observation CSV lines to the typed observation
  table and its quarantine, one output partition per CSV file.
* ``grid_backfill``   -- grid deliveries to the monthly observation table;
  a delivery replaces earlier values and its months are recomputed.
* ``forecasts``       -- forecast fields staged per run, variable and lead;
  a run is converted and exported once complete, and again when a late or
  corrected field arrives.
"""

from gridcast.streaming.common import StreamSettings, start_file_stream

__all__ = ["StreamSettings", "start_file_stream"]

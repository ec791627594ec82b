"""gridcast: gridded weather to per-station time series on Spark.

The package turns reanalysis grids and rolling forecast runs into hourly
per-station observations, audits archives for missing periods, and exports
observations as CSV, Parquet or the compact binary PWW weather format.

Layout:

* ``functions``  -- Column expressions (unit conversions, station keys,
  serial days, byte encodings, labels, period names).
* ``operators``  -- DataFrame-to-DataFrame transforms.
* ``sources``    -- readers and writers (tables, PWW files, NetCDF, CSV).
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"

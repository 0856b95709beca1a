"""cellcast: demand forecasting per map cell and 15-minute slot, as Spark DataFrame operators.

The library turns a feed of geohashed demand readings into a clean panel, summarises one
history day per cell and slot, denoises every cell's daily curve with a distributed low-rank
factorisation, learns corrections with MLlib tree ensembles, and validates and scores the
resulting forecasts.

Sub-packages:

* ``functions``  column expressions (clock parsing, geohash decoding, encodings, scores)
* ``sources``    readers and validating ingest jobs for the feed, requests and CSV uploads
* ``operators``  DataFrame -> DataFrame building blocks (summaries, lookups, lags, profile, ...)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming ingest and slot-table maintenance
"""

__version__ = "0.1.0"

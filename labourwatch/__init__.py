"""labourwatch: job-market monitoring on Spark.

Ingests landed pages of a vacancy API into a versioned log, normalises the
documents, keeps a current-state table, builds daily as-of snapshots with market
and employer KPIs, and reports on data quality, freshness and pipeline health.

Layout:
  functions/  Column -> Column helpers (JSON paths, time, salary, normalisation)
  operators/  DataFrame -> DataFrame building blocks
  sources/    table readers, page parsing and the paged HTTP data source
  sinks/      idempotent writers (append, range overwrite, merged rewrite)
  plans/      end-to-end jobs that take (spark, data_dir)
  streaming/  Structured Streaming variants of the ingest and volume jobs
"""

__version__ = "0.1.0"

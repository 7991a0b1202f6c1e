"""farebox: a PySpark analytics engine for monthly trip-record feeds.

It lands raw trip files into a partitioned Parquet lake, rebuilds day-partitioned
warehouse tables, stages and deduplicates trips, joins them to a zone dimension to
form a fact table, reports monthly revenue by zone and service, and runs data-quality
checks, all as DataFrame functions that Catalyst plans and Spark executes.

Layout:
  functions/  Column expressions (keys, labels, casts, calendar helpers, aggregates).
  operators/  Reusable table operators (latest-load selection, dedup, size-checked
              broadcast joins, quality checks, sampling, graph ranking).
  sources/    Readers and writers (raw tables, CSV lines, lake, warehouse, schemas,
              lineage, relational tables).
  plans/      Composed models and reports (staging, serving models, analytics).
  streaming/  Structured Streaming versions of the landing and reporting jobs.
  jobs/       Ready-to-run jobs taking (spark, root), root being a folder of tables.
"""

__version__ = "0.1.0"

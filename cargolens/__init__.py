"""cargolens: logistics and warehousing analytics on Apache Spark.

The package cleans raw shipment, inventory-record and warehouse tables, answers
delivery, capacity, inventory, cost and service-quality questions as DataFrame
jobs, keeps a daily cost table and a delivery quality log (batch and Structured
Streaming), and runs sampling, hypothesis-test and model-training jobs.

Layout:
  sources/    declared schemas and readers for tables and streams
  functions/  column expressions and distributed building blocks
              (exact quantiles, prefix sums, moments, distributions)
  operators/  DataFrame -> DataFrame jobs, grouped by subject
  plans/      runnable jobs taking (spark, data_dir); they wire clean tables
              to operators and materialise shared intermediate tables
  streaming/  Structured Streaming jobs over the arriving feeds
"""

__version__ = "0.1.0"

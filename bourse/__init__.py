"""bourse: market-data loading and analytics as Spark DataFrame jobs.

Layout:
  functions/  Column-level helpers (number cleaning, dates, symbol forms).
  sources/    Table readers and decoders of landed vendor payloads.
  operators/  DataFrame -> DataFrame building blocks (indicators, merges, audits).
  plans/      Named queries and jobs over a folder of stored tables.
  streaming/  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""tillflow: retail ingestion, cleaning and reporting on Apache Spark.

The library reads raw store extracts (CSV files, object storage, relational
tables, a REST cart service and a message log), types and validates them with
native Spark expressions, loads them idempotently in batch or with Structured
Streaming, and builds bronze, silver and gold tables for reporting.

Every transform is a function from DataFrame to DataFrame (or Column to
Column) so the same logic serves batch jobs and streaming micro-batches.
"""

__all__ = ["entities", "session"]

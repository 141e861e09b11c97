"""quarry: Spark-native ETL and data-mart jobs.

Flattens nested JSON and XML documents, cleans sensor readings, ingests
document collections into typed raw tables with key upserts, and builds daily
marts whose date slices can be rebuilt for any run date.  Everything runs as
DataFrame / Spark SQL plans; streaming variants use Structured Streaming.
"""

__version__ = "0.1.0"

"""lakeward: data-quality and metadata-governance jobs on Apache Spark.

The library lands CSV extracts into bronze tables, cleanses and validates
business tables into silver tables with per-rule metrics and quarantine
copies, scores a column-level metadata catalog for governance compliance and
derives gold governance tables and reports from it.  Every operator is a
``DataFrame -> DataFrame`` function built on Spark's own SQL engine.
"""

__version__ = "0.1.0"

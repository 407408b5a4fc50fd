"""clipyard: batch media preflight and run-catalog analytics on Spark.

Every operator is a DataFrame -> DataFrame transformation built from Spark SQL
expressions, so Catalyst can prune columns, push filters into Parquet scans and
fuse narrow steps into one whole-stage-codegen span.
"""

from clipyard.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]

"""Spark session setup and recommended configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The recommended settings do not affect job results."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("gleanery").config(map=config).getOrCreate()


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register or replace a Python data source, making `spark` this thread's active session.

    Spark checks the active session for name conflicts, and would reject a name that is already
    registered there if it were a different session.
    """
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(source)

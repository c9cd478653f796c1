"""Read working tables as file streams and run streaming queries as scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gleanery.sources.tables import TABLE_SCHEMAS

BATCH_BYTES = 16 << 30

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data and stop.

    Adaptive query execution does not tune the number of state partitions. Unless the session sets
    the shuffle partition count, the query uses one partition per core instead of the default 200.
    """
    is_configured = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if not is_configured:
            spark.conf.unset(_SHUFFLE_PARTITIONS_SETTING)
    query.awaitTermination()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a working table's existing and newly added files, reading them in place.

    Each micro-batch reads as many whole files as fit in `batch_bytes`, and at least one.
    """
    options = {"maxBytesPerTrigger": batch_bytes, "recursiveFileLookup": True}
    # Spark can only stream a single-file table if the path is a glob pattern.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(pattern)
    )

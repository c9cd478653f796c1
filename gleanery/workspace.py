"""Storage for jobs' intermediate results, output tables and data quality reports.

Everything is written to storage shared by all executors, so executor failure causes no data loss.
Nothing here overwrites or deletes a path.
"""

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError

OUTPUT_SETTING = "spark.gleanery.outputDir"

_DEFAULT_WAREHOUSE = "spark-warehouse"

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise DefinitionError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gleanery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique staging path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Return the default output directory. Unlike the shared root, it must not expire.

    Uses `spark.gleanery.outputDir`, falling back to the session's warehouse. A local session with
    neither configured is treated as a trial run and gets a temporary directory, to avoid
    cluttering the working directory.
    """
    if root := spark.conf.get(OUTPUT_SETTING, None):
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if _is_local(spark) and warehouse.endswith(f"/{_DEFAULT_WAREHOUSE}"):
        return tempfile.mkdtemp(prefix="gleanery-output-")
    return f"{warehouse}/gleanery-output"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and return the checkpointed DataFrame."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and compute one aggregate metric in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"]


def append_and_count(df: DataFrame, path: str) -> int:
    """Append `df` to a Parquet directory and return the number of rows written."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(
        path, mode="append"
    )
    return observation.get["rows"]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as a Parquet staging table.

    This enables column pruning downstream. Spark also gets accurate size statistics, so it
    broadcasts a small table without first shuffling the other side of the join.
    """
    return write_table(df, new_staging_path(df.sparkSession, prefix))


def stage_with_metric(
    df: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage `df` and compute one aggregate metric in the same pass."""
    observation = Observation()
    staged_df = stage(df.observe(observation, metric.alias("value")), prefix)
    return staged_df, observation.get["value"]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select().to(schema.toNullable()).filter(F.lit(False))


class Output:
    """Output directory for the tables and data quality reports of a single job run."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.folder = (
            folder or f"{output_root(spark)}/{job}-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table or report called `name`."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write an output table and read it back."""
        log.info("writing %s", self.path(name))
        return write_table(df, self.path(name), partition_by)

    def report(
        self, name: str, issues_df: DataFrame, level: int = logging.WARNING
    ) -> int:
        """Append all issues to a report and return their count. Log the count and path, if any."""
        count = append_and_count(issues_df, self.path(name))
        if count:
            log.log(
                level, "%s: %d, see %s", name.replace("_", " "), count, self.path(name)
            )
        return count

    def sort_out(self, name: str, df: DataFrame, is_valid: Column) -> DataFrame:
        """Write valid rows to `<name>/kind=good` and the rest to `<name>/kind=failed` in one pass.

        Logs a warning with the failure count, if any, and returns the rows of both partitions.
        """
        observation = Observation()
        observed_df = df.observe(observation, F.count_if(~is_valid).alias("failed"))
        kind = F.when(is_valid, "good").otherwise("failed")
        output_df = self.table(
            name, observed_df.withColumn("kind", kind), partition_by="kind"
        )
        if failed_count := observation.get["failed"]:
            log.warning(
                "failed %s: %d, see %s/kind=failed", name, failed_count, self.path(name)
            )
        return output_df

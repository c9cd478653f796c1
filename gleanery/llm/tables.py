"""Helpers for corpus tables, each stored as a Parquet file or directory in one data directory."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import quoted


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def sanitize_text_column(name: str) -> Column:
    """Cast a column to text Python can decode: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))


def storage_order_key(df: DataFrame) -> Column:
    """Return a sort key giving write order for Parquet tables and current row order otherwise."""
    try:
        metadata = df.metadataColumn("_metadata")
        file_name, row_index = metadata.file_name, metadata.row_index
    except AnalysisException:
        file_name, row_index = F.lit(""), F.monotonically_increasing_id()
    return F.struct(file_name.alias("file"), row_index.alias("row"))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of `struct` as columns, evaluating it once and replacing same-named columns."""
    temp_column = unique_column_name(df, "found")
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

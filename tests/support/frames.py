"""Helpers for building small DataFrames from literal rows."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import TABLE_SCHEMAS


def create_df(spark, schema: str, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or a working table name."""
    struct_type = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_column(spark, data_type: str, values, column_fn) -> list:
    """Apply `column_fn` to a `data_type` column of `values` and return the results in order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(df.value)).toArrow().column(0).to_pylist()

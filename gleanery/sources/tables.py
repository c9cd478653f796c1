"""The harvester's working tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

_RECORD_SCHEMA = """repo string, metadataprefix string, identifier string, datestamp timestamp_ntz,
    setspec array<string>, status boolean, content string"""
_ATTEMPT_SCHEMA = """request string, fetched_at timestamp_ntz, elapsed_ms int, http_status int,
    content_type string, body binary"""

TABLE_SCHEMAS = {
    "record_feed": f"feed_id bigint, {_RECORD_SCHEMA}, fetched_at timestamp_ntz",
    "local_records": _RECORD_SCHEMA,
    "responses": f"""response_id bigint, call_id bigint, repo string, verb string,
        metadataprefix string, {_ATTEMPT_SCHEMA}""",
    "discovery_responses": f"response_id bigint, repo string, verb string, {_ATTEMPT_SCHEMA}",
    "recorded_replies": f"""reply_id bigint, repo string, url string, {_ATTEMPT_SCHEMA},
        location string, retry_after string""",
    "endpoints": """repo string, url string, metadataprefix string, http_proxy string,
        connect_timeout string, request_timeout string, connect_retry string,
        request_redirect string, request_max_redirect string""",
    "source_tables": """source_name string, repo string, metadataprefix string, setspec string,
        from_date string, until_date string,
        bindings array<struct<column_name string, column_type string, node string>>""",
    "harvest_calls": """call_id bigint, source_name string, step_count int, step_unit string,
        start_date timestamp_ntz, end_date timestamp_ntz, called_at timestamp_ntz""",
    "scan_queries": """query_id bigint, source_name string, identifier string,
        metadataprefix string, set_list array<string>, lower_bound timestamp_ntz,
        upper_bound timestamp_ntz""",
    "lookups": "lookup_id bigint, repo string, identifier string, metadataprefix string",
    "holdings": "holding_id bigint, repo string, identifier string, branch_name string, copies int",
    "subscriptions": "subscription_id bigint, repo string, set_list array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a working table with its declared schema to skip schema inference from file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose XML is parsed before any shuffle.

    Parsing is much more expensive than scanning, so a table with too few partitions to keep the
    cores busy is repartitioned by its ID column. Larger tables are returned unchanged.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])

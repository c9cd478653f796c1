"""Validate definitions and harvest calls in bulk before any request is sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import is_digits
from gleanery.plans.bindings import ACCEPTED_TYPES, binds_any, listing_verb
from gleanery.plans.windows import call_end, has_window_arguments
from gleanery.sources.options import (
    HTTP_PATTERN,
    NUMBER_OPTIONS,
    URL_OPTIONS,
    URL_PATTERN,
)

OK = "ok"


def endpoint_problems(endpoints: DataFrame) -> DataFrame:
    """Return one row per invalid endpoint option: `repo`, `option_name` and `problem`."""
    name, value = F.col("option_name"), F.col("value")
    error_code = (
        F.when((name == "url") & value.isNull(), "missing")
        .when(value == "", "empty")
        .when(name.isin(*URL_OPTIONS) & ~value.rlike(rf"\A{URL_PATTERN}\z"), "bad_url")
        .when((name == "url") & ~value.rlike(HTTP_PATTERN), "bad_scheme")
        .when(name.isin(*NUMBER_OPTIONS) & ~is_digits(value), "bad_number")
    )
    return (
        endpoints.unpivot("repo", None, "option_name", "value")
        .select("repo", name, error_code.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def binding_verdicts(sources: DataFrame) -> DataFrame:
    """Classify each source column's binding as 'ok', 'unbound', 'unknown_node' or 'bad_type'."""
    node = F.col("binding.node")
    column_type = F.col("binding.column_type")
    status = F.when(node.isNull(), "unbound").when(
        ~node.isin(*ACCEPTED_TYPES), "unknown_node"
    )
    for name, types in ACCEPTED_TYPES.items():
        status = status.when((node == name) & column_type.isin(*types), OK)
    bindings = sources.select(
        "source_name", F.posexplode("bindings").alias("index", "binding")
    )
    return bindings.select(
        "source_name",
        (F.col("index") + 1).alias("binding_no"),
        "binding.column_name",
        node,
        status.otherwise("bad_type").alias("verdict"),
    )


def validate_calls(calls: DataFrame, sources: DataFrame) -> DataFrame:
    """Join calls to their sources and add `verdict`, plus `write_mode` and `verb` if valid."""
    status = (
        F.when(F.col("start_date") > call_end(), "reversed_period")
        .when(F.col("is_known").isNull(), "unknown_source")
        .when(~binds_any("datestamp"), "no_datestamp")
        .when(~has_window_arguments(), "bad_arguments")
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    write_mode = F.when(binds_any("identifier"), "upsert").otherwise("append")
    return (
        calls.join(sources.withColumn("is_known", F.lit(True)), "source_name", "left")
        .withColumn("verdict", status)
        .withColumn("write_mode", F.when(is_valid, write_mode))
        .withColumn("verb", F.when(is_valid, listing_verb()))
        .drop("is_known")
    )

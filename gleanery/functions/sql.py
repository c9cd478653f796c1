"""Register the XML and set functions for use in Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType

from gleanery.functions.arrow import batch_udf
from gleanery.functions.xml import (
    STRING_ARRAY_TYPE,
    XmlPath,
    check_xml,
    parse_for_paths,
)

_SET_FUNCTIONS = {
    "sets_within": "array_size(array_except(sets, array_compact(listed))) = 0",
    "sets_contain": "array_size(array_except(listed, array_compact(sets))) = 0",
}


def register_functions(spark: SparkSession) -> None:
    """Register these SQL functions in the session. For set overlap, use Spark's `arrays_overlap`.

    is_document(content)                 see `check_document`
    xml_path(content, path, namespaces)  see `select_paths`; `namespaces` is a map
    sets_within(sets, listed)            see `contained_in`
    sets_contain(sets, listed)           see `contains_all`
    """
    spark.udf.register("is_document", batch_udf(_is_document, BooleanType()))
    spark.udf.register("xml_path", batch_udf(_xml_path, STRING_ARRAY_TYPE))
    for name, body in _SET_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sets ARRAY<STRING>, listed ARRAY<STRING>)"
            f" RETURNS BOOLEAN RETURN {body}"
        )


def _is_document(text: str | None) -> bool | None:
    return None if text is None else check_xml(text)[0]


def _xml_path(
    text: str | None, path: str | None, namespaces: Iterable | None
) -> list[str] | None:
    document = parse_for_paths(text)
    if document is None or path is None:
        return None
    return XmlPath(path, dict(namespaces or ())).matches(document)

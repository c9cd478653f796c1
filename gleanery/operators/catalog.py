"""Catalogue tables built from Dublin Core and MARC payloads."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.payloads import (
    DUBLIN_CORE_ELEMENTS,
    parse_dublin_core,
    parse_marc_fields,
)
from gleanery.functions.text import (
    ascii_lower,
    extract_first_year,
    any_contains_ignore_case,
    trimmed,
)
from gleanery.operators.ordering import top_per_group
from gleanery.operators.versions import live_dublin_core, live_records
from gleanery.schema import DUBLIN_CORE, ITEM_KEY, MARC

# Maps each common field to its Dublin Core element, MARC 21 tags and subfield code.
CROSSWALK = {
    "title": ("title", ("245",), "a"),
    "creators": ("creator", ("100", "700"), "a"),
    "subjects": ("subject", ("650",), "a"),
    "publisher": ("publisher", ("260", "264"), "b"),
    "language_code": ("language", ("041",), "a"),
    "pub_year": ("date", ("260", "264"), "c"),
}

DESCRIPTIVE_ELEMENTS = ("title", "subject", "description")


def parse_dublin_core_columns(records: DataFrame) -> DataFrame:
    """Replace `content` with one `dc_<element>` array per element, dropping unparseable records."""
    parsed = records.withColumn("content", parse_dublin_core(F.col("content")))
    dc_columns = [
        F.col(f"content.{name}").alias(f"dc_{name}") for name in DUBLIN_CORE_ELEMENTS
    ]
    return (
        parsed.filter(F.col("content").isNotNull())
        .select("*", *dc_columns)
        .drop("content")
    )


def explode_marc_fields(records: DataFrame) -> DataFrame:
    """Explode `content` into one row per control field (`subfield_no` 0) or subfield."""
    other_columns = [name for name in records.columns if name != "content"]
    parsed = records.withColumn("content", parse_marc_fields(F.col("content")))
    fields = parsed.select(
        *other_columns, F.posexplode("content").alias("field_index", "field")
    )
    return fields.select(
        "*", F.posexplode("field.subfields").alias("index", "subfield")
    ).select(
        *other_columns,
        (F.col("field_index") + 1).alias("field_no"),
        F.when(F.col("field.is_control"), 0)
        .otherwise(F.col("index") + 1)
        .alias("subfield_no"),
        "field.tag",
        "field.ind1",
        "field.ind2",
        "subfield.code",
        F.col("subfield.value").alias("field_value"),
    )


def extract_common_fields(feed: DataFrame) -> DataFrame:
    """Extract the `CROSSWALK` fields and `is_sound` from live Dublin Core and MARC records."""

    def get_payload(metadataprefix: str) -> Column:
        return F.when(F.col("metadataprefix") == metadataprefix, F.col("content"))

    elements = [element for element, _, _ in CROSSWALK.values()]
    tags = {tag for _, field_tags, _ in CROSSWALK.values() for tag in field_tags}
    parsed = live_records(feed, DUBLIN_CORE, MARC).withColumns(
        {
            "dc": parse_dublin_core(get_payload(DUBLIN_CORE), elements),
            "marc": parse_marc_fields(get_payload(MARC), tags),
        }
    )
    values = {
        name: F.coalesce(
            f"dc.{element}", _subfield_values(F.col("marc"), field_tags, code)
        )
        for name, (element, field_tags, code) in CROSSWALK.items()
    }
    return parsed.select(
        *ITEM_KEY,
        "metadataprefix",
        "datestamp",
        *_common_field_columns(values),
        (F.col("dc").isNotNull() | F.col("marc").isNotNull()).alias("is_sound"),
    )


def _subfield_values(fields: Column, tags: Sequence[str], code: str) -> Column:
    subfields = F.flatten(
        F.filter(fields, lambda field: field.tag.isin(*tags)).subfields
    )
    values = F.filter(subfields, lambda subfield: subfield.code == code).value
    return F.array_remove(F.transform(values, trimmed), "")


def _common_field_columns(values: Mapping[str, Column]) -> list[Column]:
    return [
        F.get(values["title"], 0).alias("title"),
        values["creators"].alias("creators"),
        values["subjects"].alias("subjects"),
        F.get(values["publisher"], 0).alias("publisher"),
        F.get(values["language_code"], 0).alias("language_code"),
        extract_first_year(F.get(values["pub_year"], 0)).alias("pub_year"),
    ]


def deduplicate_items(records: DataFrame) -> DataFrame:
    """Keep one valid `extract_common_fields` row per item, preferring the richer MARC format."""
    marc_first = [F.col("metadataprefix") != MARC]
    deduplicated = top_per_group(records.filter("is_sound"), ITEM_KEY, marc_first, 1)
    return deduplicated.drop("is_sound", "rank_no")


def facet_counts(feed: DataFrame) -> DataFrame:
    """Count live Dublin Core records by type, language and decade, with all subtotals.

    Bits 4, 2 and 1 of `rolled_up` distinguish a rolled-up facet from a null value. The cube runs
    over pre-aggregated counts to avoid replicating records across its eight grouping sets.
    """
    year = extract_first_year(F.get("dc.date", 0))
    base_counts = (
        live_dublin_core(feed, ["type", "language", "date"])
        .groupBy(
            ascii_lower(F.get("dc.type", 0)).alias("item_type"),
            ascii_lower(F.get("dc.language", 0)).alias("language_code"),
            (F.floor(year / 10) * 10).cast("int").alias("decade"),
        )
        .count()
    )
    facets = ["item_type", "language_code", "decade"]
    return (
        base_counts.cube(*facets)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("n_records"),
        )
        .select("rolled_up", *facets, "n_records")
    )


def search(feed: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Find live Dublin Core records with all `terms` in their title, subjects or description."""

    def contains_all_terms(values: Column) -> Column:
        return reduce(
            operator.and_,
            (any_contains_ignore_case(values, term) for term in terms),
            F.lit(True),
        )

    searchable_values = F.concat(*(f"dc.{name}" for name in DESCRIPTIVE_ELEMENTS))
    return (
        live_dublin_core(feed, DESCRIPTIVE_ELEMENTS)
        .filter(contains_all_terms(searchable_values))
        .select(
            *ITEM_KEY,
            "datestamp",
            F.get("dc.title", 0).alias("title"),
            contains_all_terms(F.col("dc.title")).alias("in_title"),
        )
    )

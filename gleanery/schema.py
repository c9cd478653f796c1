"""Record schema, key columns and OAI-PMH 2.0 protocol constants."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The six fields ("nodes") that a repository returns for a record. `status` is true for a
# tombstone, and datestamps are timezone-naive UTC timestamps.
NODE_TYPES = {
    "identifier": StringType(),
    "content": StringType(),
    "setspec": ArrayType(StringType()),
    "datestamp": TimestampNTZType(),
    "metadataprefix": StringType(),
    "status": BooleanType(),
}
NODE_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype in NODE_TYPES.items()]
)

# An identifier is unique only within its repository, and an item has one record per format.
ITEM_KEY = ("repo", "identifier")
RECORD_KEY = ("repo", "metadataprefix", "identifier")
HEADER_COLUMNS = (*RECORD_KEY, "datestamp", "setspec", "status")
RECORD_COLUMNS = (*HEADER_COLUMNS, "content")

# Sort key for versions of the same record; the highest value is the latest version.
VERSION_ORDER = ("datestamp", "feed_id")

# Archived responses that share this key are attempts at the same request.
REQUEST_KEY = ("repo", "call_id", "request")

LIST_RECORDS = "ListRecords"
LIST_IDENTIFIERS = "ListIdentifiers"
GET_RECORD = "GetRecord"
IDENTIFY = "Identify"
LIST_SETS = "ListSets"
LIST_FORMATS = "ListMetadataFormats"
LISTING_VERBS = (LIST_RECORDS, LIST_IDENTIFIERS)
DISCOVERY_VERBS = (IDENTIFY, LIST_SETS, LIST_FORMATS)

# Protocol error codes that indicate an empty result rather than a failure.
EMPTY_RESULT_CODES = ("noRecordsMatch", "idDoesNotExist")
NO_SETS_CODE = "noSetHierarchy"

DUBLIN_CORE = "oai_dc"
MARC = "MARC21-xml"

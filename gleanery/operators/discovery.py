"""Repository metadata from discovery responses: identity, sets and metadata formats."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError
from gleanery.functions.datestamps import parse_datestamp
from gleanery.functions.text import trimmed
from gleanery.operators.chains import COMPLETE, broken_chains, follow_chains
from gleanery.operators.pages import (
    latest_attempts,
    explode_page_entries,
    read_discovery_pages,
)
from gleanery.operators.skew import lookup_join
from gleanery.schema import (
    DISCOVERY_VERBS,
    IDENTIFY,
    LIST_FORMATS,
    LIST_SETS,
    NO_SETS_CODE,
)
from gleanery.workspace import checkpoint

_TABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(repository STRING) RETURNS TABLE RETURN
SELECT {columns} FROM {name}_rows WHERE repo = repository
UNION ALL
SELECT {nulls} FROM (SELECT count(*) AS n FROM {known} WHERE repo = repository)
WHERE if(n = 0 AND repository IS NOT NULL, raise_error('unknown repository ' || repository), false)
"""


class Discovery:
    """The responses to the discovery `verbs`, parsed once.

    `responses` is an archive, or the result of `LivePages.listings` for `build_discovery_requests`.
    Only the latest response to each request is used. If it is unusable, the repository has no rows
    for that verb and is reported in `failures`.
    """

    def __init__(self, responses: DataFrame, verbs: Sequence[str] = DISCOVERY_VERBS):
        self.verbs = tuple(verbs)
        self.repos = responses.select("repo").distinct()
        filtered = responses.filter(F.col("verb").isin(*verbs))
        filtered = filtered.withColumn("call_id", F.lit(None).cast("bigint"))
        self._pages = checkpoint(
            read_discovery_pages(latest_attempts(filtered)).drop("body")
        )

    def identity(self) -> DataFrame:
        """Return Identify fields: `repo`, `fact_no`, `name` and `description`. Names may repeat."""
        return explode_page_entries(self._first_pages(IDENTIFY)).selectExpr(
            "repo", "entry_no AS fact_no", "name", "detail AS description"
        )

    def formats(self) -> DataFrame:
        """Return `repo`, `format_no`, `metadataprefix`, `schema` and `metadatanamespace`."""
        return explode_page_entries(self._first_pages(LIST_FORMATS)).selectExpr(
            "repo",
            "entry_no AS format_no",
            "name AS metadataprefix",
            "detail AS schema",
            "namespace AS metadatanamespace",
        )

    def sets(self) -> DataFrame:
        """Return `repo`, `set_no`, `setspec` and `setname` from complete set lists."""
        steps = self._set_steps.filter(F.col("end_state") == COMPLETE)
        pages = self._pages.join(
            steps.select("response_id", "entries_before"), "response_id"
        )
        return explode_page_entries(pages).selectExpr(
            "repo",
            "int(entries_before + entry_no) AS set_no",
            "name AS setspec",
            "detail AS setname",
        )

    def repos_with_set_list(self) -> DataFrame:
        """Return each `repo` whose set list is complete, even if it is empty."""
        is_complete = F.col("is_last") & (F.col("end_state") == COMPLETE)
        return self._set_steps.filter(is_complete).select("repo")

    def repos_offering(self, metadataprefix: str) -> DataFrame:
        """Return each `repo` that lists a format exactly matching `metadataprefix`."""
        has_format = F.array_contains("entries.name", metadataprefix)
        return self._first_pages(LIST_FORMATS).filter(has_format).select("repo")

    def claims(self) -> DataFrame:
        """Return `earliest_datestamp`, `granularity` and `deleted_record` per identified `repo`."""

        def get_field(name: str) -> Column:
            matching = F.filter("entries", lambda entry: entry["name"] == name)
            return trimmed(F.try_element_at(matching, F.lit(-1)).detail)

        identify_pages = self._first_pages(IDENTIFY).filter("usable")
        return identify_pages.select(
            "repo",
            parse_datestamp(get_field("earliestDatestamp")).alias("earliest_datestamp"),
            get_field("granularity").alias("granularity"),
            get_field("deletedRecord").alias("deleted_record"),
        )

    def failures(self) -> DataFrame:
        """Return `repo`, `request`, `problem` and `error_code`. Having no sets is not a failure."""
        unusable = self._first_pages(*self.verbs).filter(~F.col("usable"))
        failed = unusable.selectExpr(
            "repo", "request", "outcome AS problem", "error_code"
        )
        if LIST_SETS in self.verbs:
            broken = broken_chains(
                self._set_steps.filter(F.col("usable") | (F.col("page_no") > 1))
            )
            failed = failed.union(
                broken.select("repo", "first_request", "end_state", "error_code")
            )
        return failed.filter(~F.col("error_code").eqNullSafe(NO_SETS_CODE))

    def register_functions(
        self, endpoints: DataFrame, prefix: str = "repository"
    ) -> None:
        """Register the SQL table functions `<prefix>_identity`, `_sets` and `_formats`.

        Each takes a repository name: a literal or, with LATERAL, a column. They are written in
        SQL, so Spark rewrites a lateral call as joins. A null name returns no rows, and a name
        that is not in `endpoints` raises an error.
        """
        endpoints.select("repo").createOrReplaceTempView(f"{prefix}_names")
        listings = {
            "identity": self.identity(),
            "sets": self.sets(),
            "formats": self.formats(),
        }
        for kind, df in listings.items():
            _repo, _number, *columns = df.columns
            df.createOrReplaceTempView(f"{prefix}_{kind}_rows")
            ddl = _TABLE_FUNCTION.format(
                name=f"{prefix}_{kind}",
                columns=", ".join(columns),
                nulls=", ".join("NULL" for _ in columns),
                known=f"{prefix}_names",
            )
            endpoints.sparkSession.sql(ddl)

    def _require(self, verb: str) -> str:
        if verb not in self.verbs:
            raise DefinitionError(f"this discovery was made without {verb}")
        return verb

    def _first_pages(self, *verbs: str) -> DataFrame:
        requests = [f"verb={self._require(verb)}" for verb in verbs]
        return self._pages.filter(F.col("request").isin(requests))

    @cached_property
    def _set_steps(self) -> DataFrame:
        steps = follow_chains(
            self._pages.filter(F.col("verb") == self._require(LIST_SETS))
        )
        return checkpoint(steps.filter(F.col("first_request") == f"verb={LIST_SETS}"))


def check_claims(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Return `Discovery.claims` with the record count and the violation count for each claim."""
    datestamp = F.col("datestamp")
    has_time = datestamp != datestamp.cast("date").cast("timestamp_ntz")
    violations = {
        "n_too_early": datestamp < F.col("earliest_datestamp"),
        "n_too_precise": (F.col("granularity") == "YYYY-MM-DD") & has_time,
        "n_unexpected_tombstones": (F.col("deleted_record") == "no") & F.col("status"),
    }
    counts = (
        lookup_join(records, claims, ["repo"])
        .groupBy("repo")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    return claims.join(counts, "repo", "left").fillna(0)

"""Expose whole repositories, or each of their sets, as tables with a fixed six-column schema.

A large repository declares thousands of sets, whose names may differ only in case or contain any
character. Imported tables therefore share one DataFrame, with their names stored in a column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError
from gleanery.functions.sets import set_list, with_ancestors
from gleanery.functions.text import quoted
from gleanery.operators.discovery import Discovery
from gleanery.operators.skew import lookup_join
from gleanery.plans.bindings import IMPORT_BINDINGS, bind_columns
from gleanery.schema import RECORD_COLUMNS
from gleanery.sources.options import validate_options
from gleanery.sources.tables import TABLE_SCHEMAS
from gleanery.workspace import Output, stage

TABLE_KEY = ["repo", "table_name"]

_COLUMNS = [binding.column_name for binding in IMPORT_BINDINGS]


@dataclass(frozen=True)
class ImportedTables:
    """Imported tables: `names` lists each `repo` and `table_name`, and `rows` holds their data."""

    names: DataFrame
    rows: DataFrame

    def table(self, name: str, repo: str | None = None) -> DataFrame:
        """Return the six-column table `name`, from one repository or from all that have it."""
        df = self.rows if repo is None else self.rows.filter(F.col("repo") == repo)
        return df.filter(F.col("table_name") == name).select(*_COLUMNS)

    def create_view(
        self, name: str, repo: str | None = None, view_name: str | None = None
    ) -> None:
        """Register a table as a temporary view, named after the table by default."""
        self.table(name, repo).createOrReplaceTempView(quoted(view_name or name))

    def register_function(self, function_name: str) -> None:
        """Expose all tables through the SQL table function `function_name(name[, repository])`."""
        self.rows.createOrReplaceTempView(f"{function_name}_rows")
        self.rows.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(
                name STRING, repository STRING DEFAULT NULL
            ) RETURNS TABLE RETURN
            SELECT {", ".join(_COLUMNS)} FROM {function_name}_rows
            WHERE table_name = name AND (repository IS NULL OR repo = repository)
            """)

    def sizes(self) -> DataFrame:
        """Return `n_rows` and `n_deleted` for every table, including empty ones."""
        counts = self.rows.groupBy(*TABLE_KEY).agg(
            F.count("*").alias("n_rows"), F.count_if("status").alias("n_deleted")
        )
        return self.names.join(counts, TABLE_KEY, "left").fillna(0)

    def stored(self, output: Output) -> "ImportedTables":
        """Write the tables to `output`, sorted for data skipping, and return the stored tables.

        Partitioning by set would create millions of small files. Instead, rows are range-sorted by
        table, so readers can use Parquet statistics to skip unrelated files. The provenance
        columns are part of the sort key, which spreads a large table across partitions.
        """
        df = self.rows.orderBy(
            "table_name", *self.rows.drop("table_name", *_COLUMNS).columns
        )
        return ImportedTables(
            output.table("names", self.names), output.table("rows", df)
        )


class Importer:
    """Imports from the repositories that support the format in the `metadataprefix` option.

    `repositories` and `sets` build tables from existing records. `definitions` builds source
    definitions instead, which can be read or harvested from the live repositories.
    """

    def __init__(self, discovery: Discovery, options: Mapping[str, str]):
        validated = validate_options(
            options, ["metadataprefix"], required=["metadataprefix"]
        )
        self._discovery = discovery
        self._format = validated["metadataprefix"]
        self._repos = discovery.repos_offering(self._format)

    def problems(self, expected: DataFrame) -> DataFrame:
        """Return each `repo` that does not list the format or failed discovery, with its `problem`.

        The repositories in `expected` are also checked, even if they were never queried.
        """
        repos = self._discovery.repos.union(expected.select("repo")).distinct()
        unmatched = repos.join(self._repos, "repo", "left_anti")
        unlisted = unmatched.withColumn("problem", F.lit("format_not_listed"))
        return unlisted.unionByName(
            self._discovery.failures(), allowMissingColumns=True
        )

    def repository_names(self) -> DataFrame:
        """Return one table name, `<repo>_repository`, per repository, covering all its sets."""
        return self._repos.withColumn(
            "table_name", F.concat("repo", F.lit("_repository"))
        )

    def set_names(
        self, only: Sequence[str] | None = None, exclude: Sequence[str] = ()
    ) -> DataFrame:
        """Return one table name per declared set not in `exclude`, or per name in `only`.

        The names in `only` are not validated against the declared sets.
        """
        if only is None:
            declared = (
                self._discovery.sets()
                .selectExpr("repo", "setspec AS table_name")
                .dropna()
            )
            selected = declared.filter(~F.col("table_name").isin(*exclude)).distinct()
            return stage(
                lookup_join(selected, self._repos, ["repo"], "left_semi"), "sets"
            )
        if exclude:
            raise DefinitionError(
                "list either the sets to import or the sets to leave out"
            )
        return self._repos.withColumn(
            "table_name", F.explode(F.array_distinct(set_list(only)))
        )

    def repositories(self, records: DataFrame) -> ImportedTables:
        """Build the tables listed by `repository_names`."""
        return self._tables(self.repository_names(), records, ["repo"])

    def sets(
        self,
        records: DataFrame,
        only: Sequence[str] | None = None,
        exclude: Sequence[str] = (),
    ) -> ImportedTables:
        """Build the tables listed by `set_names`. Each includes the records of descendant sets."""
        members = records.withColumn(
            "table_name", F.explode(with_ancestors(F.col("setspec")))
        )
        if only is not None:
            members = members.filter(F.col("table_name").isin(*only))
        return self._tables(self.set_names(only, exclude), members, TABLE_KEY)

    def definitions(self, set_names: DataFrame | None = None) -> DataFrame:
        """Build `source_tables` rows: one per repository, or per `<repo>/<set>` in `set_names`."""
        if set_names is None:
            sources = self.repository_names().withColumnRenamed(
                "table_name", "source_name"
            )
        else:
            name = F.concat_ws("/", *TABLE_KEY).alias("source_name")
            sources = set_names.select(
                name, "repo", F.col("table_name").alias("setspec")
            )
        bindings = F.array(
            *(F.struct(*map(F.lit, binding)) for binding in IMPORT_BINDINGS)
        )
        schema = StructType.fromDDL(TABLE_SCHEMAS["source_tables"])
        return (
            sources.withColumn("metadataprefix", F.lit(self._format))
            .withColumn("bindings", bindings.cast(schema["bindings"].dataType))
            .to(schema)
        )

    def _tables(
        self, names: DataFrame, records: DataFrame, join_keys: list[str]
    ) -> ImportedTables:
        provenance = [
            name
            for name in records.columns
            if name not in (*RECORD_COLUMNS, *TABLE_KEY)
        ]
        df = lookup_join(
            records.filter(F.col("metadataprefix") == self._format), names, join_keys
        )
        return ImportedTables(
            names, bind_columns(df, IMPORT_BINDINGS, keep=[*TABLE_KEY, *provenance])
        )

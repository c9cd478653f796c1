"""The local target table of a harvest: plain Parquet with atomic upserts.

Parquet has no MERGE and cannot be overwritten while it is being read. Each write therefore goes to
a new folder (a layer), which becomes visible when a small JSON commit file listing the table's
layers is renamed into place. That file also stores the writer's progress, so data and progress
always stay consistent.

The table is merge-on-read: superseded rows are filtered out at read time until layers are
compacted, so write cost scales with the batch size rather than the table size. Concurrent writers
are not supported. Files are never modified or deleted, so a DataFrame that was read earlier
remains a consistent snapshot.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.errors import DefinitionError, TargetError
from gleanery.functions.text import quoted
from gleanery.operators.ordering import latest_per_group
from gleanery.storage import Folder
from gleanery.workspace import empty_dataframe, append_and_count

log = logging.getLogger(__name__)

_NAME_PART = r'"(?:[^"]|"")+"|[^."]+'
_COMMIT_FILE = "commits/{:012d}.json"
# A write that exceeds this layer count triggers compaction of the newest layers.
_MAX_LAYERS = 16
# Reads use an anti join while the newer layers total less than this fraction of the base row count.
_SMALL_CHANGE_RATIO = 0.25


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. `layers` maps its data folders, oldest first, to their row counts."""

    number: int
    schema: dict
    key: list[str]
    version: list[str]
    layers: dict[str, int] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


class Target:
    """A table at `path`, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._known: _Commit | None = None
        self._watchers: list[Callable] = []
        self.path = self._folder.path

    @classmethod
    def named(cls, spark: SparkSession, warehouse: str, name: str) -> "Target":
        """Resolve a table name under `warehouse`, such as `records` or `library."Maps / 2024"`."""
        if not re.fullmatch(rf"(?:{_NAME_PART})(?:\.(?:{_NAME_PART}))*", name):
            raise DefinitionError(f"{name!r} is not a table name")
        parts = [
            part[1:-1].replace('""', '"') if part.startswith('"') else part
            for part in re.findall(_NAME_PART, name)
        ]
        folders = (quote(part, safe="").replace(".", "%2E") for part in parts)
        return cls(spark, "/".join([warehouse.rstrip("/"), *folders]))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._last_commit() is not None

    def ensure(
        self,
        schema: StructType,
        key: Sequence[str] = (),
        version_cols: Sequence[str] = (),
        create: bool = True,
    ) -> bool:
        """Validate the table definition, or create an empty table. Return True if it was created.

        An incoming row replaces the existing row with the same `key`, unless the existing row sorts
        higher by `version_cols`. Keys must not be null. A table without a key is append-only.
        """
        expected = _Commit(
            0, schema.toNullable().jsonValue(), list(key), list(version_cols)
        )
        commit = self._last_commit()
        if commit is not None:
            _validate_columns(self.path, commit, schema)
            if (commit.key, commit.version) != (expected.key, expected.version):
                raise TargetError(
                    f"{self.path} has key {commit.key} and version {commit.version}"
                )
            return False
        if not create:
            raise TargetError(f"{self.path} does not exist")
        self._publish(expected)
        log.info("created %s", self.path)
        return True

    @property
    def progress(self) -> dict:
        """The progress metadata that writers have stored with their commits."""
        commit = self._last_commit()
        return commit.progress if commit else {}

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        commit = self._existing_commit()
        return self._merged(commit, list(commit.layers))

    def watch(self, callback: Callable[[list[str], list[str]], None]) -> None:
        """Call `callback` with the key and version columns after each commit by this instance.

        It is also called immediately if the table already exists.
        """
        self._watchers.append(callback)
        if commit := self._last_commit():
            callback(commit.key, commit.version)

    def write(self, df: DataFrame, progress: Mapping | None = None) -> DataFrame:
        """Commit `df` (at most one row per key) with `progress` and return the written rows."""
        commit = self._existing_commit()
        df = df.select(*map(quoted, _validate_columns(self.path, commit, df.schema)))
        new_layer = self._add_layer(df)
        commit = replace(
            commit,
            number=commit.number + 1,
            layers=commit.layers | new_layer,
            progress={**commit.progress, **(progress or {})},
        )
        self._publish(commit)
        if len(commit.layers) > _MAX_LAYERS:
            self.compact(keep=_count_layers_to_skip(list(commit.layers.values())))
        return self._scan(commit, list(new_layer))

    def append(self, df: DataFrame) -> DataFrame:
        """Write `df` to an append-only table, creating the table if it does not exist."""
        self.ensure(df.schema)
        return self.write(df)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest `keep` layers. A single layer is read with a plain scan."""
        commit = self._existing_commit()
        layers = list(commit.layers)
        if len(layers) - keep > 1:
            retained = {name: commit.layers[name] for name in layers[:keep]}
            compacted = self._add_layer(self._merged(commit, layers[keep:]))
            self._publish(
                replace(commit, number=commit.number + 1, layers=retained | compacted)
            )

    def data_folders(self) -> list[str]:
        """Return the current snapshot's folders. Others under `data/` only serve older reads."""
        return [f"{self.path}/{layer}" for layer in self._existing_commit().layers]

    def _merged(self, commit: _Commit, layers: list[str]) -> DataFrame:
        if not commit.key or len(layers) < 2:
            return self._scan(commit, layers)
        base_df, *deltas = (self._scan(commit, [layer]) for layer in layers)
        delta_row_count = sum(commit.layers[layer] for layer in layers[1:])
        if delta_row_count >= _SMALL_CHANGE_RATIO * commit.layers[layers[0]]:
            return _merge_layers(commit, [base_df, *deltas])
        # With small deltas on a large table, most rows only go through an anti join, which avoids
        # a shuffle as long as the changed keys are small enough for Spark to broadcast.
        changed_keys = self._scan(commit, layers[1:]).select(*map(quoted, commit.key))
        if commit.version:
            deltas.insert(0, base_df.join(changed_keys, commit.key, "left_semi"))
        unchanged_df = base_df.join(changed_keys, commit.key, "left_anti")
        return unchanged_df.unionByName(_merge_layers(commit, deltas)).select(
            *map(quoted, base_df.columns)
        )

    def _scan(self, commit: _Commit, layers: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not layers:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in layers)
        )

    def _add_layer(self, df: DataFrame) -> dict[str, int]:
        layer = f"data/{uuid.uuid4().hex}"
        row_count = append_and_count(df, f"{self.path}/{layer}")
        return {layer: row_count} if row_count else {}

    def _last_commit(self) -> _Commit | None:
        if self._known is None or self._folder.has(
            _COMMIT_FILE.format(self._known.number + 1)
        ):
            name = self._folder.last_match("commits/*.json")
            self._known = name and _Commit(
                **json.loads(self._folder.read_text(f"commits/{name}"))
            )
        return self._known

    def _existing_commit(self) -> _Commit:
        commit = self._last_commit()
        if commit is None:
            raise TargetError(f"{self.path} does not exist")
        return commit

    def _publish(self, commit: _Commit) -> None:
        temp_path = f"commits/{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_path, json.dumps(asdict(commit)))
        if not self._folder.publish(temp_path, _COMMIT_FILE.format(commit.number)):
            raise TargetError(f"another writer has changed {self.path}")
        self._known = commit
        for callback in self._watchers:
            callback(commit.key, commit.version)


def _count_layers_to_skip(sizes: list[int]) -> int:
    """Count the leading layers that are each larger than all newer layers combined.

    Compaction skips these, so a large table is only rewritten once the newer layers hold at least
    as many rows as its base layer.
    """
    compactable_indexes = (
        i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
    )
    return next(compactable_indexes, len(sizes))


def _validate_columns(path: str, commit: _Commit, schema: StructType) -> list[str]:
    """Check that `schema` has the table's columns, in any order; return the names in table order."""
    table_schema = StructType.fromJson(commit.schema)
    if {column.simpleString() for column in table_schema} != {
        column.simpleString() for column in schema
    }:
        raise TargetError(
            f"{path} is {table_schema.simpleString()}, not {schema.simpleString()}"
        )
    return table_schema.names


def _merge_layers(commit: _Commit, layers: list[DataFrame]) -> DataFrame:
    """Union `layers` (oldest first) and keep the latest row per key, by version and then layer."""
    combined_df = reduce(
        DataFrame.unionByName,
        (
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        ),
    )
    return latest_per_group(combined_df, commit.key, [*commit.version, "_layer"]).drop(
        "_layer"
    )

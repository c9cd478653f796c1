import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.errors import DefinitionError, TargetError
from gleanery.harvest.target import Target
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df

TARGET_SCHEMA = "`the.key` int, version int, value string"


@pytest.fixture
def target(spark, tmp_path):
    table = Target(spark, str(tmp_path / "table"))
    table.ensure(create_df(spark, TARGET_SCHEMA, []).schema, ["the.key"])
    return table


@pytest.mark.parametrize("version", [[], ["version"]])
def test_successive_upserts_match_reference_dict(spark, tmp_path, monkeypatch, version):
    monkeypatch.setattr("gleanery.harvest.target._MAX_LAYERS", 3)
    table = Target(spark, str(tmp_path))
    expected = {}
    rng = random.Random(0)
    table.ensure(create_df(spark, TARGET_SCHEMA, []).schema, ["the.key"], version)
    for batch_id, size in enumerate([150, 9, 0, 9, 9, 100, 9, 9]):
        rows = [
            (key, rng.randrange(3), str(batch_id))
            for key in rng.sample(range(size + 9), size)
        ]
        table.write(create_df(spark, TARGET_SCHEMA, rows))
        if batch_id == 7:
            table.compact()
        for row in rows:
            if not version or row[1] >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
        assert_same_rows(collect_rows(table.read()), expected.values())
        assert len(table.data_folders()) <= 3
    assert len(table.data_folders()) == 1


def test_small_appends_are_compacted_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gleanery.harvest.target._MAX_LAYERS", 3)
    table = Target(spark, str(tmp_path))
    table.append(spark.range(100))
    (base_layer,) = table.data_folders()
    for row_id in range(100, 106):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert table.data_folders()[0] == base_layer and len(table.data_folders()) <= 3
    assert_same_rows(collect_rows(table.read()), collect_rows(spark.range(106)))


def test_failed_write_commits_neither_rows_nor_progress(spark, target):
    target.write(create_df(spark, TARGET_SCHEMA, [(1, 1, "kept")]), {"reached": 1})
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "int(id) AS `the.key`",
        "1 AS version",
        "if(id = 7, raise_error('lost'), 'new') AS value",
    )
    with pytest.raises(PySparkException):
        target.write(failing_df, {"reached": 2})
    assert (collect_rows(target.read()), target.progress) == (
        [(1, 1, "kept")],
        {"reached": 1},
    )


def test_reads_have_snapshot_isolation(spark, target):
    target.write(create_df(spark, TARGET_SCHEMA, [(1, 1, "old")]))
    snapshot_df = target.read()
    target.write(snapshot_df.withColumn("value", F.lit(None).cast("string")))
    target.compact()
    assert (collect_rows(snapshot_df), collect_rows(target.read())) == (
        [(1, 1, "old")],
        [(1, 1, None)],
    )


def test_concurrent_commit_is_not_overwritten(spark, target, monkeypatch):
    original_add_layer = target._add_layer

    def add_layer_after_concurrent_commit(df):
        Target(spark, target.path).write(
            create_df(spark, TARGET_SCHEMA, [(1, 1, "other")])
        )
        return original_add_layer(df)

    monkeypatch.setattr(target, "_add_layer", add_layer_after_concurrent_commit)
    with pytest.raises(TargetError, match="another writer"):
        target.write(create_df(spark, TARGET_SCHEMA, [(2, 1, "mine")]))
    assert collect_rows(target.read()) == [(1, 1, "other")]


def test_rejects_schema_mismatch_key_mismatch_and_missing_table(
    spark, target, tmp_path
):
    with pytest.raises(TargetError):
        target.write(spark.range(1))
    with pytest.raises(TargetError):
        target.ensure(target.read().schema, ["value"])
    with pytest.raises(TargetError, match="does not exist"):
        Target(spark, str(tmp_path / "absent")).ensure(
            target.read().schema, create=False
        )


def test_qualified_and_quoted_table_names_do_not_collide(spark, tmp_path):
    names = ["a.b", '"a.b"', 'a."B"', '".."', '"x/y: [*] ""z"" %20"']
    for name in names:
        Target.named(spark, str(tmp_path), name).append(
            create_df(spark, "name string", [(name,)])
        )
    assert [
        collect_rows(Target.named(spark, str(tmp_path), n).read()) for n in names
    ] == [[(name,)] for name in names]
    with pytest.raises(DefinitionError):
        Target.named(spark, str(tmp_path), "../outside")

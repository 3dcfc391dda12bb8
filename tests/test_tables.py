"""Tests for table storage: atomic writes, idempotent appends and upserts."""

import os
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from civicline.files import ConcurrentWriteError, VersionedFolder
from civicline.functions.sql import create_small_dataframe
from civicline.schema import LONG, TEXT, struct_of
from civicline.scratch import materialize, create_scratch_folder, workspace
from civicline.sources.tables import KeyedTable, Table, TableNotFoundError
from tests.builders import (
    collect_multiset,
    collect_as_map,
    measured,
    get_executed_plan,
    setting,
    stopped_before_commit,
    collect_tuples,
)


def make_versions_df(spark, *rows):
    schema = struct_of(k=TEXT, version=LONG, value=TEXT)
    return create_small_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def read_sorted_ids(table):
    return sorted(n for (n,) in collect_tuples(table.read(), "id"))


def make_dated_df(spark, *days):
    return spark.sql(
        f"SELECT id, make_date(2025, 1, id) AS day FROM explode(array{days}) t (id)"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "a keyed table"), ["k"], ["version"])


def test_table_does_not_exist_before_first_commit(spark, table):
    with stopped_before_commit("a table"):
        table.replace(spark.range(2))
    assert not table.exists()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    assert read_sorted_ids(table) == [0, 1, 2]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(3))
    before_df = table.read()
    table.replace(before_df.selectExpr("id + 10 AS id"))
    assert read_sorted_ids(table) == [10, 11, 12]
    assert sorted(collect_tuples(before_df)) == [(0,), (1,), (2,)]
    (superseded_path,) = table.superseded()
    assert all(Path(superseded_path).name in file for file in before_df.inputFiles())


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.commit(1, writer="first")
    with pytest.raises(ConcurrentWriteError):
        folder.commit(1, writer="second")
    assert folder.last_commit()["writer"] == "first"


def test_append_overwrites_same_tag_and_preserves_external_files(
    spark, table, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "legacy"))
    legacy_files = sorted((tmp_path / "legacy").iterdir())
    table.adopt(str(tmp_path / "legacy"))
    table.append(spark.range(1, 3), tag="monday")
    table.append(spark.range(5, 6), tag="monday")
    table.append(spark.range(7, 8))
    assert read_sorted_ids(table) == [0, 5, 7]
    assert collect_tuples(table.read(tag="monday")) == [(5,)]
    assert sorted((tmp_path / "legacy").iterdir()) == legacy_files


def test_only_new_keys_are_appended(spark, table):
    table.append_new(
        make_versions_df(spark, ("a", 1, "x"), (None, 1, "x")), ["version", "k"]
    )
    table.append_new(
        make_versions_df(spark, (None, 1, "y"), ("a", 2, "y")), ["version", "k"]
    )
    table.append_new(make_versions_df(spark), ["version", "k"])
    assert collect_multiset(table.read()) == {
        ("a", 1, "x"): 1,
        (None, 1, "x"): 1,
        ("a", 2, "y"): 1,
    }


def test_replace_dates_preserves_files_in_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(make_dated_df(spark, 1, 2, 3))
    (first_file,) = [file for file in table.read().inputFiles() if "2025-01-01" in file]

    table.replace_dates(
        make_dated_df(spark, 3, 3, 4), [date(2025, 1, day) for day in (2, 3, 4)]
    )
    assert read_sorted_ids(table) == [1, 3, 3, 4]
    table.replace_dates(
        make_dated_df(spark, 5, 5), [date(2025, 1, day) for day in (3, 5)]
    )
    assert read_sorted_ids(table) == [1, 4, 5, 5]
    assert first_file in table.read().inputFiles()
    assert table.superseded() == []


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(make_dated_df(spark, 1, 2).filter("false"))
    assert table.read().dtypes == [("id", "int"), ("day", "date")]
    assert table.read().isEmpty()


def test_upsert_replaces_entire_row_with_latest_version(spark, keyed):
    keyed.upsert(
        make_versions_df(spark, ("a", 2, "kept"), ("b", 2, "old"), ("c", None, "old"))
    )
    keyed.upsert(
        make_versions_df(
            spark, ("a", 1, "late"), ("b", 3, None), ("c", 0, "new"), (None, 9, "x")
        )
    )
    assert collect_as_map(keyed.read(), "k", "value") == {
        "a": "kept",
        "b": None,
        "c": "new",
    }


def test_upserts_are_order_independent_before_and_after_compaction(spark, keyed):
    keyed.MAX_PENDING_SHARE, keyed.MAX_PENDING_WRITES = 100, 3
    rng = random.Random(3)
    rows = [(rng.choice("abcdefghij"), version, str(version)) for version in range(50)]
    upserted_rows = []
    for _ in range(6):
        batch = rng.choices(rows, k=8)
        keyed.upsert(make_versions_df(spark, *batch))
        upserted_rows += batch
        expected = {key: value for key, _, value in sorted(upserted_rows)}
        assert collect_as_map(keyed.read(), "k", "value") == expected
    assert len(keyed.superseded()) >= 4
    lookup_keys_df = make_versions_df(
        spark, (upserted_rows[0][0], 0, ""), ("absent", 0, "")
    ).select("k")
    assert collect_as_map(keyed.lookup(lookup_keys_df), "k", "value") == {
        upserted_rows[0][0]: expected[upserted_rows[0][0]]
    }
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_small_upsert_does_not_rewrite_or_shuffle_snapshot(spark, keyed):
    snapshot_df = spark.range(5000).selectExpr(
        "string(id) AS k", "1L AS version", "md5(k) AS value"
    )
    keyed.replace(snapshot_df)
    snapshot_files = set(keyed.read().inputFiles())

    keyed.upsert(
        make_versions_df(spark, ("7", 2, "revised")).selectExpr("*", "'new' AS extra")
    )

    assert snapshot_files < set(keyed.read().inputFiles())
    for partitions in ("2", "3", "20"):
        with setting(spark, "spark.sql.shuffle.partitions", partitions):
            plans = get_executed_plan(keyed.read()), get_executed_plan(
                keyed.lookup(snapshot_df)
            )
        assert [plan.count("Bucketed: true") for plan in plans] == [1, 1]
        assert not any("SortMergeJoin" in plan for plan in plans)
    keyed.compact()
    assert collect_multiset(keyed.read(), "version", "extra") == {
        (1, None): 4999,
        (2, "new"): 1,
    }


def test_repeated_small_upserts_keep_reads_and_file_count_bounded(spark, keyed):
    snapshot_df = spark.range(200_000).selectExpr(
        "string(id) AS k", "1L AS version", "md5(k) AS value"
    )
    keyed.replace(snapshot_df)
    snapshot_files = set(keyed.read().inputFiles())
    with measured(spark) as metrics:
        for n in range(20):
            keyed.upsert(make_versions_df(spark, (str(n), 2 * (n % 2), "revised")))
    assert metrics["rows_read"] < 200_000 / 4
    assert snapshot_files < set(keyed.read().inputFiles())
    assert (
        len(keyed.read().inputFiles()) < len(snapshot_files) + keyed.MAX_PENDING_WRITES
    )
    assert collect_multiset(keyed.read().groupBy("version").count()) == {
        (1, 199_990): 1,
        (2, 10): 1,
    }


def test_compacting_large_upsert_does_not_shuffle_snapshot(spark, keyed):
    snapshot_df = spark.range(20_000).selectExpr(
        "string(id) AS k", "1L AS version", "md5(k) AS value"
    )
    keyed.replace(snapshot_df)
    snapshot_files, keyed.MAX_PENDING_SHARE = set(keyed.read().inputFiles()), 0
    changes_df = make_versions_df(
        spark, ("7", 2, "revised"), ("8", 0, "late"), ("new", 2, "added")
    )
    with measured(spark) as metrics:
        keyed.upsert(changes_df)
    assert metrics["rows_shuffled"] < 100
    assert snapshot_files.isdisjoint(keyed.read().inputFiles())
    assert collect_multiset(keyed.read().groupBy("version").count()) == {
        (1, 19_999): 1,
        (2, 2): 1,
    }
    assert collect_as_map(keyed.lookup(changes_df), "k", "version") == {
        "7": 2,
        "8": 1,
        "new": 2,
    }


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as store:
        files = [
            Path(file.removeprefix("file://"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_relative_path_resolves_to_same_directory_in_catalog(spark, tmp_path):
    keyed = KeyedTable(spark, os.path.relpath(tmp_path), ["k"], ["version"])
    keyed.replace(make_versions_df(spark, ("a", 1, "x")))
    assert collect_tuples(keyed.read()) == [("a", 1, "x")]
    assert list(tmp_path.glob("data/*/*.parquet"))


def test_bucket_count_grows_with_shuffle_partitions(spark, keyed):
    rows = [(str(n), 1, "x") for n in range(200)]
    keyed.replace(make_versions_df(spark, *rows))
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        keyed.upsert(make_versions_df(spark, ("0", 2, "y")))
        keyed.compact()
    assert len(keyed.read().inputFiles()) == 7
    keyed.upsert(make_versions_df(spark, ("1", 2, "y")))
    assert collect_multiset(keyed.read(), "value") == {("x",): 198, ("y",): 2}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_external_files_are_not_deduplicated_until_upsert(spark, keyed, tmp_path):
    legacy_df = make_versions_df(
        spark, ("a", 1, "old"), ("a", 2, "new"), (None, 1, "no key")
    )
    legacy_df.write.parquet(str(tmp_path / "legacy"))
    keyed.adopt(str(tmp_path / "legacy"))
    batch_df = make_versions_df(spark, ("a", 0, "late"), ("b", 1, "added"))

    assert collect_tuples(keyed.lookup(batch_df)) == [("a", 2, "new")]
    assert collect_multiset(keyed.read()) == collect_multiset(legacy_df)
    keyed.upsert(batch_df)
    assert collect_multiset(keyed.read()) == {("a", 2, "new"): 1, ("b", 1, "added"): 1}

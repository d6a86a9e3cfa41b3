from __future__ import annotations

from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col

from starloom.files import Folder
from starloom.operators.dimensions import latest_per_key
from starloom.operators.totals import add_up
from starloom.scratch import scratch_scope, get_shared_root, stage
from starloom.session import run_concurrently
from starloom.sinks.tables import MergeTable, Table
from tests.support import make_df, values


def make_counter_table(spark, path: Path) -> MergeTable:
    return MergeTable(spark, str(path), partial(add_up, keys=["key"]))


def counts(spark, *rows):
    return make_df(spark, list(rows), "key string, n bigint")


def test_append_is_idempotent_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(spark.range(2), "first")
    snapshot_df = table.read()
    Table(spark, str(tmp_path)).append(spark.range(9), "first").append(
        spark.range(2, 3), "second"
    )
    assert values(table.read(), "id") == [0, 1, 2]
    assert values(table.read("second"), "id") == [2]
    assert values(table.replace(table.read().where("id > 0")).read(), "id") == [1, 2]
    assert values(snapshot_df, "id") == [0, 1]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_no_partial_files(spark, tmp_path, write):
    table = Table(spark, str(tmp_path)).append(spark.range(2), "first")
    files_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(0, 9, numPartitions=1).where(
        assert_true(col("id") < 8).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        write(table, failing_df, "second")
    assert set(tmp_path.rglob("*")) == files_before


def test_append_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).append(spark.range(1), "../other")


def test_large_table_writes_only_deltas_until_compaction(
    spark, tmp_path, deferred_merges
):
    table = make_counter_table(spark, tmp_path).merge(
        counts(spark, ("a", 1), ("b", 1)), "one"
    )
    base_files = set(tmp_path.rglob("*.parquet"))
    table.merge(counts(spark, ("a", 2)), "two").merge(counts(spark, (None, 4)), "three")
    assert base_files < set(Path(table.location()).rglob("*.parquet"))
    assert table.plain_location() is None

    expected = [(None, 4), ("a", 3), ("b", 1)]
    assert values(table.merge(counts(spark, (None, 4)), "three").read()) == expected
    table.compact()
    table.merge(counts(spark, (None, 4)), "three")
    assert values(spark.read.parquet(table.plain_location()), "key", "n") == expected


def test_deltas_are_compacted_without_rewriting_base_files(
    spark, tmp_path, deferred_merges
):
    keep_latest = partial(latest_per_key, keys=["key"], order_by=["revision"])
    table = MergeTable(spark, str(tmp_path), keep_latest)
    table.max_pending_loads = 2
    table.merge(counts(spark, *((str(n), 0) for n in range(5000))), "base")
    base_files = set(tmp_path.rglob("*.parquet"))
    for n in range(1, 12):
        table.merge(counts(spark, ("0", n), (str(n), n)), str(n)).merge(
            counts(spark), str(n)
        )
        assert len(table.loads()) <= 3
    assert base_files < set(tmp_path.rglob("*.parquet"))
    changed = dict(values(table.read().where("n > 0")))
    assert changed == {"0": 11, **{str(n): n for n in range(1, 12)}}
    assert table.read().count() == 5000


def test_compaction_preserves_rows_and_recent_load_ids(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for n in range(6):
        table.append(spark.range(n, n + 1), str(n)).fold(beyond=2)
        assert table.holds(str(n)) and len(table.loads()) <= 2
    assert values(spark.read.parquet(table.plain_location()), "id") == list(range(6))


def test_cleanup_removes_only_old_versions_written_by_current_run(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    table = Table(spark, str(tmp_path))
    for _ in range(6):
        table.replace(spark.range(1))
    assert sorted(int(path.name[1:]) for path in tmp_path.glob("v*")) == [
        0,
        1,
        4,
        5,
        6,
        7,
    ]


def test_folder_discard_preserves_preexisting_directories(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        folder.make(name)
        folder.discard(name)
    assert folder.names() == ["theirs"]


def test_staged_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    with mock.patch.object(
        spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    ):
        with scratch_scope(spark):
            (staged_df,) = run_concurrently(spark, [lambda: stage(spark.range(3))])
            assert all(str(tmp_path) in path for path in staged_df.inputFiles())
    assert list(tmp_path.iterdir()) == []


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)

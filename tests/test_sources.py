from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from liveboard.schemas import DIGESTS
from liveboard.sources.ranged import FILE_ROWS_CONF, RangedTable
from liveboard.sources.scratch import keeping, scratch_root, working_folder
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.staging import StagingTable
from liveboard.sources.tables import SchemaError, scan_table, create_small_table
from tests.support import to_multiset

DIGEST = (1, "N1", "20240101115800", "text")


def numbers(spark, *values):
    return create_small_table(spark, zip(values), "n int")


def test_scan_selects_schema_columns_from_files_and_views(spark, folder):
    stored_df = create_small_table(spark, [DIGEST], DIGESTS).selectExpr(
        "0 AS extra", *reversed(DIGESTS.names)
    )
    stored_df.write.parquet(folder.url)
    stored_df.createOrReplaceTempView("stored_digests")
    for source in (folder.url, "stored_digests"):
        assert to_multiset(scan_table(spark, source, DIGESTS)) == {DIGEST: 1}


def test_scan_rejects_missing_columns_and_type_mismatches(spark, folder):
    spark.sql("SELECT '1' AS eid, 'N1' AS num_1, 'text' AS comments").write.parquet(
        folder.url
    )
    with pytest.raises(
        SchemaError, match="eid is string instead of bigint; ad_ts is missing"
    ):
        scan_table(spark, folder.url, DIGESTS)


def test_publish_is_atomic_across_tables(spark, folder):
    store = SnapshotStore(folder)
    store.publish({"a": numbers(spark, 1), "b": numbers(spark, 1)})
    failing_df = spark.range(1).selectExpr("int(raise_error('broken ' || id)) AS n")
    with pytest.raises(PySparkException, match="broken"):
        store.publish({"a": numbers(spark, 2), "b": failing_df})
    assert to_multiset(store.get().read("a", "n int")) == {(1,): 1}


def test_republish_overwrites_label_without_affecting_existing_readers(spark, folder):
    store = SnapshotStore(folder)
    original_df = store.publish({"a": numbers(spark, 1)})["a"]
    store.publish({"a": numbers(spark, 2)})
    assert to_multiset(store.read_all("a", "n int")) == {(2,): 1}
    assert to_multiset(original_df) == {(1,): 1}


def test_publish_each_overwrites_only_affected_partitions(spark, folder):
    store = SnapshotStore(folder, key="day")
    schema = "day string, n int"
    store.publish_each(
        {"a": create_small_table(spark, [("01", 1), ("02", 2), ("03", 3)], schema)}
    )
    updated_df = create_small_table(spark, [("02", 20)], schema)
    assert store.publish_each({"a": updated_df}, ["03"]) == ["02", "03"]
    assert to_multiset(store.read_all("a", "n int")) == {(1,): 1, (20,): 1}
    assert (store.latest().label, store.latest(before="02").label) == ("03", "01")
    assert folder.names() == ["_NEWEST", "day=01", "day=02", "day=03"]


def test_latest_snapshot_is_found_without_listing_labels(spark, folder, monkeypatch):
    store = SnapshotStore(folder)
    store.publish({"a": numbers(spark, 1)}, "02")
    with monkeypatch.context() as patch:
        patch.delattr(SnapshotStore, "labels")
        for label in ("03", "01"):
            store.publish({"a": numbers(spark, 1)}, label)
        assert store.latest().label == store.latest(before="04").label == "03"
    with pytest.raises(InterruptedError), store.publishing("05"):
        raise InterruptedError
    assert store.latest().label == "03"


def test_small_update_rewrites_only_files_with_overlapping_key_ranges(
    spark, configure, folder
):
    configure({FILE_ROWS_CONF: "100"})
    ranged_table = RangedTable("numbers", "n int", key="n")
    store = SnapshotStore(folder / "a b%")
    with store.publishing("1") as first_snapshot:
        ranged_table.write(numbers(spark, *range(1000)), first_snapshot)
    changes_df = numbers(spark, 150, 870)
    affected_part = ranged_table.part_near(changes_df, first_snapshot)
    assert set(to_multiset(affected_part.rows)) == set(
        zip([*range(100, 200), *range(800, 900)])
    )
    with store.publishing("2") as second_snapshot:
        assert (
            affected_part.replace(
                affected_part.rows.union(changes_df), second_snapshot
            ).count()
            == 202
        )
    full_df = ranged_table.part_near(numbers(spark), second_snapshot).others
    assert to_multiset(full_df) == to_multiset(numbers(spark, *range(1000), 150, 870))


def test_staging_appends_by_name_and_preserves_schema_on_truncate(spark, folder):
    staging = StagingTable(folder, "digests", DIGESTS)
    df = create_small_table(spark, [DIGEST], DIGESTS)
    staging.append(df)
    assert to_multiset(staging.append(df.select(*reversed(DIGESTS.names)))) == {
        DIGEST: 2
    }
    reopened_staging = StagingTable(folder, "digests", DIGESTS)
    assert to_multiset(reopened_staging.read()) == {DIGEST: 2}
    truncated_df = reopened_staging.truncate()
    assert (
        truncated_df.isEmpty()
        and truncated_df.schema == DIGESTS
        and staging.read().isEmpty()
    )


def test_working_folder_cleanup_preserves_sibling_files(folder):
    (folder / "other").touch()
    with pytest.raises(KeyError), working_folder(folder) as work_dir:
        (work_dir / "file").touch()
        raise KeyError
    assert folder.names() == ["other"]


def test_materialized_results_stay_in_scratch_root_until_context_exits(spark):
    with keeping(spark) as materialize:
        file = Path(
            materialize(numbers(spark, 1)).inputFiles()[0].removeprefix("file:")
        )
        assert (
            file.is_relative_to(scratch_root(spark).url.removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_scratch_root_raises_on_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))

"""Tests that streaming output is independent of micro-batch boundaries and idempotent on replay after a crash."""

import os
import uuid
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_rows_equal
from tests.plans import get_physical_plan
from tests.shop import (
    INJECTED_FAULT_MESSAGE,
    FIRST,
    EXPECTED_FULL_MART,
    PURCHASE_ROWS,
    SECOND,
    make_arrow_table,
    make_change,
    read_category_mart,
    make_purchase,
)
from tillhouse import History, ParquetFolder
from tillhouse.plans.merges import (
    PURCHASE_REPLICA,
    UNKEYED_CHANGES,
    merge_deferred_changes,
    read_replica,
    reset_replica,
)
from tillhouse.plans.upkeep import archive_before, compact
from tillhouse.schemas import (
    CHANGE_SCHEMA,
    HISTORY,
    LOAD_DAY,
    PURCHASE_SCHEMA,
    PURCHASES,
)
from tillhouse.session import materialize
from tillhouse.streaming.category_mart import start_category_mart
from tillhouse.streaming.csv_ingest import start_csv_ingest
from tillhouse.streaming.feeds import (
    read_text_stream,
    read_parquet_stream,
    read_table_stream,
)
from tillhouse.streaming.history import UNDATED_INSERTS_TABLE, start_history
from tillhouse.streaming.hourly import (
    COUNTED_INSERTS_TABLE,
    HOURLY_REVENUE_TABLE,
    _build_hour_filter,
    start_hourly_revenue,
)
from tillhouse.streaming.replica import start_replica


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def land(landing):
    def write(rows, schema=CHANGE_SCHEMA):
        # Write outside the landing directory, then rename, so a running stream never sees a partial file.
        staging_path = landing.parent / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(rows, schema), staging_path)
        staging_path.rename(landing / staging_path.name)

    return write


@pytest.fixture
def changes(spark, landing):
    return read_parquet_stream(spark, str(landing), CHANGE_SCHEMA, files_per_batch=1)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a stream after a batch is written but before it is checkpointed, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch, batch_id):
            process_batch(batch, batch_id)
            raise RuntimeError(INJECTED_FAULT_MESSAGE)

        return original_foreach_batch(writer, process_then_fail)

    def run(start):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match=INJECTED_FAULT_MESSAGE
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start().awaitTermination()

    return run


def test_history_stream_writes_each_insert_exactly_once(
    shop, warehouse, changes, checkpoint, land, crash
):
    shop.products.append((220, "Second listing", "Tops"))
    start = partial(start_history, changes, shop, warehouse, checkpoint)
    first = make_change(10, "insert", make_purchase(1))
    undated = make_change(11, "insert", make_purchase(2, "soon"))
    land([first, first, undated, make_change(12, "update", make_purchase(3))])
    crash(start)
    land(
        [
            first,
            undated,
            make_change(5, "insert", make_purchase(1)),
            make_change(13, "insert", make_purchase(4, SECOND, 227)),
        ]
    )
    start().awaitTermination()

    history_df = History(warehouse).read().select("purchase_id", "product_category")
    assert_rows_equal(history_df, [(1, "T-Shirt"), (1, "Tops")] * 2 + [(4, "Shoes")])
    assert_rows_equal(
        warehouse.read(UNDATED_INSERTS_TABLE).select("change_id"), [(11,)]
    )


@pytest.mark.parametrize("table", [HISTORY, COUNTED_INSERTS_TABLE])
def test_replay_does_not_duplicate_rows_in_unregistered_partition(
    spark, shop, warehouse, changes, checkpoint, land, crash, table
):
    start_by_table = {
        HISTORY: partial(start_history, changes, shop),
        COUNTED_INSERTS_TABLE: partial(start_hourly_revenue, changes),
    }
    start = partial(start_by_table[table], warehouse, checkpoint)
    land([make_change(1, "insert", make_purchase(1))])
    crash(start)

    # Simulate a crash after Spark commits the files but before it registers their partition in the catalog.
    written_df = materialize(warehouse.stored(table))
    warehouse.drop_partitions(table, LOAD_DAY, warehouse.partitions(table))
    written_df.write.mode("append").partitionBy(LOAD_DAY).parquet(
        warehouse.location(table)
    )

    start().awaitTermination()
    assert warehouse.read(table).count() == 1


def test_running_stream_picks_up_products_added_after_start(
    shop, warehouse, changes, checkpoint, land
):
    query = start_history(changes, shop, warehouse, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        shop.products.append((300, "Cap", "Hats"))
        land([make_change(1, "insert", make_purchase(1, FIRST, 300))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(History(warehouse).read().select("product_category"), [("Hats",)])


def test_redelivered_inserts_are_deduplicated_after_compaction_and_archiving(
    shop, warehouse, changes, checkpoint, land
):
    start = partial(start_history, changes, shop, warehouse, checkpoint)
    inserts = [
        make_change(1, "insert", make_purchase(1)),
        make_change(2, "insert", make_purchase(2)),
    ]
    land(inserts[:1])
    land(inserts[1:])
    start().awaitTermination()
    compact(History(warehouse).live)
    archive_before(warehouse, SECOND)

    land(inserts)
    start().awaitTermination()
    assert History(warehouse).read().count() == 2


def test_csv_ingest_appends_to_seeded_table_partitioned_by_day(
    spark, shop, warehouse, landing, checkpoint
):
    warehouse.replace(PURCHASES, shop.read(PURCHASES).filter("purchase_id <= 4"))
    for purchase_id in (11, 12):
        (landing / f"{purchase_id}.csv").write_text(
            f"{purchase_id},{FIRST},1,220,10,1,10\n"
        )
    start_csv_ingest(
        read_text_stream(spark, str(landing), files_per_batch=1), warehouse, checkpoint
    ).awaitTermination()

    assert warehouse.partitions(PURCHASES) == [FIRST, SECOND]
    assert_rows_equal(
        warehouse.read(PURCHASES),
        [*PURCHASE_ROWS[:4], make_purchase(11), make_purchase(12)],
    )
    assert_rows_equal(warehouse.read_days(PURCHASES, [SECOND]), PURCHASE_ROWS[3:4])


def test_category_mart_counts_each_purchase_exactly_once(
    spark, shop, warehouse, landing, checkpoint, land, crash
):
    purchases = read_parquet_stream(spark, str(landing), PURCHASE_SCHEMA)
    start = partial(start_category_mart, purchases, shop, warehouse, checkpoint)
    land(PURCHASE_ROWS[7:], PURCHASE_SCHEMA)
    start().awaitTermination()
    assert read_category_mart(warehouse) == {"T-Shirt": 425, "Shoes": 500}

    land(
        [
            *PURCHASE_ROWS[:7],
            make_purchase(11, "2020-1-1"),
            make_purchase(12, FIRST, None, None),
        ],
        PURCHASE_SCHEMA,
    )
    crash(start)
    start().awaitTermination()
    assert read_category_mart(warehouse) == EXPECTED_FULL_MART | {None: None}


def test_directory_table_stream_picks_up_files_added_between_runs(
    spark, shop, warehouse, tmp_path, checkpoint
):
    source = ParquetFolder(spark, str(tmp_path))
    for batch_filter in ("purchase_id > 4", "purchase_id <= 4"):
        batch_df = shop.read(PURCHASES).filter(batch_filter).repartition(2)
        batch_df.write.mode("append").parquet(str(tmp_path / "purchases.parquet"))
        start_category_mart(
            read_table_stream(source, PURCHASES), shop, warehouse, checkpoint
        ).awaitTermination()
    assert read_category_mart(warehouse) == EXPECTED_FULL_MART


def test_hourly_revenue_counts_late_and_duplicate_inserts_once(
    warehouse, changes, checkpoint, land, crash
):
    start = partial(start_hourly_revenue, changes, warehouse, checkpoint)
    backdated = make_change(7, "insert", make_purchase(1, FIRST), minute=59)
    land(
        [
            backdated,
            make_change(
                9,
                "insert",
                make_purchase(2, "2020-02-08", revenue=None),
                minute=7 * 24 * 60,
            ),
        ]
    )
    crash(start)
    land(
        [
            backdated,
            make_change(3, "insert", make_purchase(3, "2020-02-01")),
            make_change(8, "update", make_purchase(4), minute=60),
        ]
    )
    start().awaitTermination()

    expected = [(datetime(2020, 2, 1), 2, 20, 1), (datetime(2020, 2, 8), 1, None, 0)]
    assert_rows_equal(warehouse.read(HOURLY_REVENUE_TABLE), expected)
    assert "LessThanOrEqual(changed_second,7199)" in get_physical_plan(
        warehouse.read(COUNTED_INSERTS_TABLE).filter(_build_hour_filter([0, 3600]))
    )


def test_replica_ignores_replayed_and_stale_changes(
    shop, warehouse, changes, checkpoint, land, crash
):
    reset_replica(warehouse, shop.read(PURCHASES))
    initial_files = set(warehouse.read(PURCHASE_REPLICA).inputFiles())
    start = partial(start_replica, changes, warehouse, checkpoint)
    land(
        [
            make_change(5, "delete", make_purchase(1)),
            make_change(6, "update", make_purchase(2)),
            make_change(7, "insert", make_purchase(None)),
        ]
    )
    crash(start)
    land(
        [
            make_change(3, "update", make_purchase(1)),
            make_change(4, "delete", make_purchase(2)),
            make_change(8, "insert", make_purchase(11)),
        ]
    )
    start().awaitTermination()

    expected = [make_purchase(2), *PURCHASE_ROWS[2:], make_purchase(11)]
    assert set(warehouse.read(PURCHASE_REPLICA).inputFiles()) == initial_files
    assert_rows_equal(read_replica(warehouse), expected)
    merge_deferred_changes(warehouse)
    assert_rows_equal(warehouse.read(PURCHASE_REPLICA), expected)

    land([make_change(2, "update", make_purchase(1))])
    start().awaitTermination()
    assert_rows_equal(read_replica(warehouse), expected)
    assert_rows_equal(warehouse.read(UNKEYED_CHANGES).select("change_id"), [(7,)])


def test_csv_ingest_loads_file_with_old_modification_time(
    spark, warehouse, landing, checkpoint
):
    for purchase_id, modified_at in enumerate(
        [datetime(2020, 3, 1), datetime(2020, 1, 1)]
    ):
        path = landing / f"{purchase_id}.csv"
        path.write_text(f"{purchase_id},{FIRST},1,220,5,1,5\n")
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        start_csv_ingest(
            read_text_stream(spark, str(landing)), warehouse, checkpoint
        ).awaitTermination()
    assert_rows_equal(warehouse.read(PURCHASES).select("purchase_id"), [(0,), (1,)])


def test_csv_ingest_with_new_checkpoint_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    for i in (1, 2):
        folder = tmp_path / f"landing{i}"
        folder.mkdir()
        (folder / "day.csv").write_text(f"{i},{FIRST},1,220,5,1,5\n")
        start_csv_ingest(
            read_text_stream(spark, str(folder)), warehouse, str(tmp_path / f"state{i}")
        ).awaitTermination()
    assert_rows_equal(warehouse.read(PURCHASES).select("purchase_id"), [(1,), (2,)])


def test_stream_with_trigger_interval_stays_active(
    warehouse, changes, checkpoint, land
):
    land([make_change(1, "insert", make_purchase(1))])
    query = start_hourly_revenue(changes, warehouse, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert warehouse.read(HOURLY_REVENUE_TABLE).count() == 1
    finally:
        query.stop()

"""Tests for streaming jobs with late-arriving data, corrections, failures and restarts."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, count, day, line, raw_rows, make_touchpoint
from tests.support import rows_of
from tillmart.sources.feeds import ERP_INVENTORY, POS_SALES, REVIEWS, WEB_EVENTS
from tillmart.sources.raw import RawTables
from tillmart.storage.table import Table
from tillmart.streaming import (
    change_feed,
    clean_sales,
    live_stock,
    runner,
    till_events,
    web_sessions,
)


def make_source(warehouse, feed, **options) -> runner.StreamSource:
    return runner.create_raw_source(
        RawTables(warehouse.spark, warehouse.root), feed.table, **options
    )


@pytest.fixture
def deliver(spark, warehouse):
    return lambda feed, *rows: warehouse.table(feed.table).append(
        raw_rows(spark, feed.table, list(rows))
    )


@pytest.fixture
def catch_up(warehouse):
    def run(start_query, feed) -> None:
        start_query(make_source(warehouse, feed), warehouse, None).awaitTermination()

    return run


@pytest.fixture
def stop_before_writing(monkeypatch, catch_up):
    """Run a job and inject a failure just before it overwrites the given table's date partitions."""

    def run(spec, start_query, feed) -> None:
        original_replace_days = Table.replace_days

        def fail_on_target_table(table, *args):
            if table.path.endswith(spec.name):
                raise InterruptedError
            original_replace_days(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "replace_days", fail_on_target_table)
            catch_up(start_query, feed)

    return run


def test_micro_batches_use_adaptive_query_execution(warehouse, deliver):
    deliver(POS_SALES, line("T1"))
    observed = []
    source = make_source(warehouse, POS_SALES)

    def record_batch(batch: runner.MicroBatch) -> None:
        observed.append(
            (
                batch.rows.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                batch.stream_id,
            )
        )

    query = runner.start("probe", source, warehouse, record_batch, None)
    query.awaitTermination()
    assert observed == [("true", f"probe-{query.id}")]


def test_clean_sales_keeps_latest_record_regardless_of_arrival_order(
    warehouse, deliver, catch_up
):
    dated, undated = "T-S001-20250901-00001", "odd id"
    deliver(
        POS_SALES,
        line(dated, qty=1),
        line(undated, qty=1),
        line("T3", qty=3, _loaded_at="09-09"),
        line(None),
    )
    catch_up(clean_sales.start_sales_merge, POS_SALES)
    update = {"qty": 2, "_loaded_at": "09-05"}
    deliver(
        POS_SALES,
        line(dated, "09-03 10:00", **update),
        line(undated, None, **update),
        line("T3", "09-04", **update),
    )
    for _ in range(2):
        catch_up(clean_sales.start_sales_merge, POS_SALES)

    clean_table = warehouse.table(clean_sales.CLEAN_SALES)
    assert rows_of(clean_table.read(), "transaction_id", "sale_date", "qty") == [
        (dated, day("09-03"), 2),
        ("T3", day("09-01"), 3),
        (undated, None, 2),
    ]
    assert clean_table.version == 2
    assert warehouse.table(clean_sales.KEYLESS_SALES).read().count() == 1


def test_live_stock_applies_corrections_and_recounts_after_restart(
    warehouse, deliver, catch_up, stop_before_writing
):
    def read_stock():
        return rows_of(
            warehouse.table(live_stock.LIVE_STOCK).read(),
            "sku",
            "on_hand",
            "last_sale_at",
        )

    deliver(
        ERP_INVENTORY,
        count("09-01", 99),
        count("09-02", 20),
        count("09-02", None, sku="B"),
    )
    deliver(
        POS_SALES,
        line("T1", "09-01 23:59"),
        line("T2", "09-02 00:00", qty=2),
        line("T3", "09-03 08:00", qty=5),
    )
    catch_up(live_stock.start_live_stock, POS_SALES)
    assert read_stock() == [("A", 13, at("09-03 08:00")), ("B", None, None)]

    deliver(ERP_INVENTORY, count("09-02", 30, _loaded_at="09-05"))
    deliver(
        POS_SALES,
        line("T3", "09-01 08:00", qty=5, _loaded_at="09-05"),
        line("R1", "09-02 09:00", qty=-1),
    )
    stop_before_writing(live_stock.DAILY_UNITS, live_stock.start_live_stock, POS_SALES)
    catch_up(live_stock.start_live_stock, POS_SALES)
    assert read_stock() == [("A", 29, at("09-02 09:00")), ("B", None, None)]


def test_till_events_are_deduplicated_and_late_events_are_counted(
    warehouse, deliver, catch_up, stop_before_writing
):
    deliver(
        POS_SALES, line("T1", "09-01 10:00"), line("T2", "12-01 10:00", store_id=None)
    )
    catch_up(till_events.start_till_counts, POS_SALES)
    deliver(
        POS_SALES,
        line("T1", "09-01 10:00"),
        line("T1", "09-01 10:01", line_no=2),
        line("R-1", "09-01 10:59:59"),
    )
    stop_before_writing(
        till_events.HOURLY_COUNTS, till_events.start_till_counts, POS_SALES
    )
    catch_up(till_events.start_till_counts, POS_SALES)

    assert warehouse.table(till_events.TILL_EVENTS).read().count() == 5
    assert rows_of(
        warehouse.table(till_events.HOURLY_COUNTS).read().drop("sale_date")
    ) == [
        (None, at("12-01 10:00"), at("12-01 11:00"), 1, 1, 0),
        ("S001", at("09-01 10:00"), at("09-01 11:00"), 3, 2, 1),
    ]


def test_late_event_merges_adjacent_sessions(
    warehouse, deliver, catch_up, stop_before_writing
):
    deliver(
        WEB_EVENTS,
        make_touchpoint("E1", "09-01 23:40"),
        make_touchpoint("E2", "09-02 00:40"),
        make_touchpoint("E3", "09-02 01:10:01"),
        {"v": "[]"},
    )
    catch_up(web_sessions.start_web_sessions, WEB_EVENTS)
    assert warehouse.table(web_sessions.SESSIONS).read().count() == 3

    deliver(
        WEB_EVENTS,
        make_touchpoint("E1", "09-01 23:40"),
        make_touchpoint("E4", "09-02 00:10"),
    )
    stop_before_writing(
        web_sessions.SESSIONS, web_sessions.start_web_sessions, WEB_EVENTS
    )
    catch_up(web_sessions.start_web_sessions, WEB_EVENTS)
    assert rows_of(
        warehouse.table(web_sessions.SESSIONS).read(),
        "session_start",
        "session_end",
        "events",
    ) == [
        (at("09-01 23:40"), at("09-02 00:40"), 3),
        (at("09-02 01:10:01"), at("09-02 01:10:01"), 1),
    ]


def test_change_feed_delivers_changes_exactly_once_per_consumer(spark, warehouse):
    log, early_consumer, late_consumer = map(
        warehouse.table, (change_feed.CHANGE_LOG, "early", "late")
    )
    counts = [count("09-01", 5), count("09-01", 7, sku="B")]
    change_feed.log_new_versions(log, raw_rows(spark, ERP_INVENTORY.table, counts))
    change_feed.consume_changes(log, early_consumer)
    change_feed.consume_changes(log, late_consumer, include_existing=False)

    for _ in range(2):
        change_feed.log_new_versions(
            log, raw_rows(spark, ERP_INVENTORY.table, [*counts, count("09-04", 4)])
        )
    with pytest.raises(ZeroDivisionError):
        change_feed.consume_changes(log, early_consumer, lambda changes: 1 / 0)
    for consumer in (early_consumer, early_consumer, late_consumer):
        change_feed.consume_changes(log, consumer)

    assert early_consumer.read().count() == 5
    assert rows_of(late_consumer.read(), "sku", "action", "is_update", "qty") == [
        ("A", "DELETE", True, 5),
        ("A", "INSERT", True, 4),
        ("B", "DELETE", False, 7),
    ]


@pytest.mark.parametrize("later", [[], [count("09-02", 7, _loaded_at="09-03")]])
def test_change_feed_propagates_recount_between_runs(spark, warehouse, later):
    log, consumer = map(warehouse.table, (change_feed.CHANGE_LOG, "consumer"))
    initial_counts = [count("09-01", 10)]
    for counts in (
        initial_counts,
        [*initial_counts, count("09-01", 7, _loaded_at="09-03"), *later],
    ):
        change_feed.log_new_versions(log, raw_rows(spark, ERP_INVENTORY.table, counts))
        change_feed.consume_changes(log, consumer)
    assert rows_of(change_feed.replay_changes(consumer.read())) == [("S001", "A", 7)]


def test_micro_batches_respect_byte_limit_and_exclude_overwritten_rows(
    spark, warehouse
):
    table = warehouse.table(POS_SALES.table)
    batches = []
    for write, transaction_id in [
        (table.append, "replaced"),
        (table.overwrite, "T1"),
        (table.append, "T2"),
    ]:
        write(raw_rows(spark, POS_SALES.table, [line(transaction_id)]).coalesce(1))

    def record_batch(batch: runner.MicroBatch) -> None:
        batches.append([row.transaction_id for row in batch.rows.collect()])

    runner.start(
        "probe",
        make_source(warehouse, POS_SALES, batch_bytes=1),
        warehouse,
        record_batch,
        None,
    ).awaitTermination()
    assert sorted(batches) == [[], ["T1"], ["T2"]]


def test_stream_neither_processes_nor_skips_uncommitted_write(
    spark, warehouse, deliver, catch_up
):
    deliver(POS_SALES, line("T1"))
    uncommitted_df = raw_rows(spark, POS_SALES.table, [line("T9")])
    with pytest.raises(ZeroDivisionError):
        warehouse.table(POS_SALES.table).overwrite(
            uncommitted_df, audit=lambda _: 1 / 0
        )
    zero_timeout_source = make_source(warehouse, POS_SALES, patience=timedelta(0))
    with pytest.raises(StreamingQueryException, match="has not finished"):
        clean_sales.start_sales_merge(
            zero_timeout_source, warehouse, None
        ).awaitTermination()
    deliver(POS_SALES, line("T2"))
    catch_up(clean_sales.start_sales_merge, POS_SALES)
    assert rows_of(
        warehouse.table(clean_sales.CLEAN_SALES).read(), "transaction_id"
    ) == [("T1",), ("T2",)]


def test_source_erasures_and_rollbacks_propagate_after_restart(
    spark, warehouse, deliver, catch_up
):
    deliver(POS_SALES, line("T1", loyalty_id="L1"), line("T2", qty=999))
    catch_up(clean_sales.start_sales_merge, POS_SALES)
    stale_source = make_source(warehouse, POS_SALES)
    warehouse.table(POS_SALES.table).overwrite(
        raw_rows(spark, POS_SALES.table, [line("T1")])
    )
    with pytest.raises(StreamingQueryException, match="has been rewritten"):
        clean_sales.start_sales_merge(stale_source, warehouse, None).awaitTermination()
    catch_up(clean_sales.start_sales_merge, POS_SALES)
    assert rows_of(
        warehouse.table(clean_sales.CLEAN_SALES).read(), "transaction_id", "loyalty_id"
    ) == [("T1", None)]

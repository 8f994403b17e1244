"""Streaming tests for out-of-order data and crashes. The general query tests cover ordered data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows, read_parquet_rows
from tests.shops import generate_edge_case_shop, write_rows
from tillwise import cli, plain_sql
from tillwise.cleaning.shop import CleanedShop
from tillwise.sources import files
from tillwise.streaming.jobs import STREAMS
from tillwise.streaming.products import low_stock_job
from tillwise.streaming.runtime import StreamJob, read_inbox


def delete_checkpoint_commits(job: StreamJob) -> None:
    """Simulate each query crashing after writing its first batch but before committing it."""
    for commit in Path(job.folder).glob("checkpoint/*/commits/*"):
        commit.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_data_and_crash_do_not_affect_results(
    spark, awkward_dir, tmp_path, name
):
    stream_spec = STREAMS[name]
    tables = generate_edge_case_shop()
    inbox = tmp_path / "inbox"
    for table in stream_spec.streamed:
        random.Random(1).shuffle(tables[table])

    def prepare_batch(batch_id: int) -> StreamJob:
        for table in stream_spec.streamed:
            write_rows(
                inbox / table / f"{batch_id}.parquet", table, tables[table][batch_id::2]
            )
        return stream_spec.attach(
            CleanedShop(spark, awkward_dir), str(inbox), str(tmp_path / "job")
        )

    job = prepare_batch(0)
    job.catch_up(state_partitions=2)
    delete_checkpoint_commits(job)
    job = prepare_batch(1)
    job.catch_up()
    assert_rows(job.read(), read_parquet_rows(tmp_path / "job" / "table"))
    # Which duplicate of an order line is retained depends on arrival order.
    columns = "COLUMNS(lambda name: name <> 'order_item_id')"
    statement = f"SELECT {columns} FROM ({plain_sql.statement(f'stream_{name}')})"
    assert_matches_sql(job.read().drop("order_item_id"), awkward_dir, statement)


def order(order_id: int) -> tuple:
    return (
        order_id,
        order_id % 50,
        datetime(2020, 1, 1) + timedelta(minutes=order_id),
        None,
        None,
    )


def line(order_id: int, product_id: int = 1) -> tuple:
    return 10 * order_id + product_id, order_id, product_id, 1, Decimal(10), Decimal(0)


def visit(order_id: int, minutes_before: int = 1) -> tuple:
    _, customer_id, order_time, *_ = order(order_id)
    start = order_time - timedelta(minutes=minutes_before)
    return 10 * order_id + minutes_before, customer_id, start, "mobile", None, None


@pytest.mark.parametrize("name", ["daily_revenue", "rfm_features"])
def test_running_stream_picks_up_appends_to_static_table(spark, tmp_path, name):
    batches = [
        ("shop_orders", [order(50)]),
        ("order_items", [line(50)]),
        ("shop_orders", [order(100)]),
        ("order_items", [line(100), line(150)]),
        ("shop_orders", [order(150), order(50)]),
        ("order_items", [line(50, product_id=2), line(150), line(200)]),
    ]
    expected = {
        "daily_revenue": (date(2020, 1, 1), 4, 0, 40.0, 40.0),
        "rfm_features": (0, order(150)[2], 3, 40.0),
    }

    def write_batch(batch_id: int) -> None:
        table, rows = batches[batch_id]
        folder = (
            f"inbox/{table}" if table in STREAMS[name].streamed else f"{table}.parquet"
        )
        write_rows(tmp_path / folder / "_landing", table, rows)
        (tmp_path / folder / "_landing").rename(
            tmp_path / folder / f"{batch_id}.parquet"
        )

    write_batch(0)
    write_batch(1)
    job = STREAMS[name].attach(
        CleanedShop(spark, tmp_path), f"{tmp_path}/inbox", f"{tmp_path}/job"
    )
    job.catch_up(state_partitions=2)
    active_queries = job.start(processingTime="100 milliseconds")
    try:
        for batch_id in range(2, len(batches)):
            write_batch(batch_id)
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert_rows(job.read(), [expected[name]])


def test_partial_batch_write_does_not_create_duplicates(spark, tmp_path, monkeypatch):
    def move_one_file_and_fail(_, staging_dir: str, table_dir: str) -> None:
        first_part, _ = Path(staging_dir).glob("part-*")
        Path(table_dir).mkdir()
        first_part.rename(Path(table_dir, first_part.name))
        raise RuntimeError("cluster lost")

    write_rows(
        tmp_path / "order_items" / "0.parquet", "order_items", [*map(line, range(50))]
    )
    job = STREAMS["clean_order_items"].attach(
        CleanedShop(spark, ""), tmp_path, f"{tmp_path}/job"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(files, "hand_over_parts", move_one_file_and_fail)
        job.catch_up(state_partitions=2)
    job.catch_up()
    assert_rows(
        read_parquet_rows(tmp_path / "job" / "table"),
        [(*line(n), False, 10) for n in range(50)],
    )


@pytest.mark.parametrize(
    "name", ["daily_revenue", "rfm_features", "session_conversion"]
)
def test_small_late_batch_reads_and_rewrites_only_affected_data(spark, tmp_path, name):
    def prepare_batch(batch_id: int, order_ids) -> StreamJob:
        tables = {
            "shop_orders": [order(n) for n in order_ids],
            "order_items": [line(n, batch_id) for n in order_ids],
            "web_sessions": [visit(n, batch_id) for n in order_ids],
        }
        for table, rows in tables.items():
            folder = (
                f"inbox/{table}"
                if table in STREAMS[name].streamed
                else f"{table}.parquet"
            )
            write_rows(tmp_path / folder / f"{batch_id}.parquet", table, rows)
        shop = CleanedShop(spark, tmp_path)
        return STREAMS[name].attach(shop, f"{tmp_path}/inbox", f"{tmp_path}/job")

    prepare_batch(1, range(0, 150_000, 7)).catch_up(state_partitions=2)
    initial_files = set(tmp_path.glob("job/**/*.parquet"))
    queries = prepare_batch(2, [7]).catch_up()
    assert all(0 < query.lastProgress.numInputRows < 100 for query in queries)
    (rewritten,) = {file.parent for file in initial_files if not file.exists()}
    assert (
        rewritten.parent.name == "table"
        and len([*rewritten.parent.glob("block=*")]) > 3
    )


def run_incremental_load(
    spark, base_dir: Path, name: str, batch_id: int, tables: dict
) -> tuple:
    """Run a job on a new batch and return its output table and state operator metrics."""
    for table, rows in tables.items():
        folder = (
            f"inbox/{table}" if table in STREAMS[name].streamed else f"{table}.parquet"
        )
        write_rows(base_dir / folder / f"{batch_id}.parquet", table, rows)
    job = STREAMS[name].attach(
        CleanedShop(spark, base_dir), f"{base_dir}/inbox", f"{base_dir}/job"
    )
    queries = job.catch_up(state_partitions=2)
    return job.read(), [
        op for query in queries for op in query.lastProgress.stateOperators
    ]


def generate_high_volume_day() -> dict:
    row_factories = {"shop_orders": order, "order_items": line, "web_sessions": visit}
    return {
        table: [*map(factory, range(1, 501))]
        for table, factory in row_factories.items()
    }


def test_session_conversion_keeps_only_aggregates_in_rocksdb_state(spark, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    try:
        result, state_ops = run_incremental_load(
            spark, tmp_path, "session_conversion", 0, generate_high_volume_day()
        )
        assert spark.conf.get(conf_key, None) is None
    finally:
        spark.conf.set(conf_key, original_provider)
    assert_rows(result, [(date(2020, 1, 1), "mobile", 500, 500, 1.0)])
    assert [op.numRowsTotal for op in state_ops] == [1]
    assert "rocksdbPutCount" in state_ops[0].customMetrics


def test_session_converts_once_when_orders_span_midnight(spark, tmp_path):
    batches = [
        {"web_sessions": [visit(1400), visit(1401)], "shop_orders": [order(1450)]},
        {"shop_orders": [order(1400)]},
        {"shop_orders": [order(1451)]},
    ]
    for batch_id, (tables, converted) in enumerate(zip(batches, [1, 1, 2])):
        result, _ = run_incremental_load(
            spark, tmp_path, "session_conversion", batch_id, tables
        )
        assert_rows(result, [(date(2020, 1, 1), "mobile", 2, converted, converted / 2)])


def test_rfm_features_keeps_one_state_row_per_customer(spark, tmp_path):
    result, state_ops = run_incremental_load(
        spark, tmp_path, "rfm_features", 0, generate_high_volume_day()
    )
    assert_rows(
        result.drop("last_sale"),
        [(customer_id, 10, 100.0) for customer_id in range(50)],
    )
    assert [op.numRowsTotal for op in state_ops] == [50]


def test_daily_revenue_keeps_one_state_row_per_day(spark, tmp_path):
    result, state_ops = run_incremental_load(
        spark, tmp_path, "daily_revenue", 0, generate_high_volume_day()
    )
    assert_rows(result, [(date(2020, 1, 1), 500, 0, 5000.0, 5000.0)])
    assert [op.numRowsTotal for op in state_ops] == [1]


@pytest.mark.parametrize(
    ("name", "rows", "held"),
    [("clean_order_items", 500, []), ("weekly_active_customers", 1, [1])],
)
def test_deduplication_does_not_use_state_store(spark, tmp_path, name, rows, held):
    result, state_ops = run_incremental_load(
        spark, tmp_path, name, 0, generate_high_volume_day()
    )
    assert result.count() == rows
    assert [op.numRowsTotal for op in state_ops] == held


def test_low_stock_job_picks_up_updated_reorder_points(spark, frame, tmp_path):
    def read_points():
        return spark.read.parquet(f"{tmp_path}/points")

    (tmp_path / "catalog_drops").mkdir()
    job = low_stock_job(
        read_inbox(spark, tmp_path, "catalog_drops"), read_points, f"{tmp_path}/job"
    )
    steps = [
        ([(1, 10), (2, 3)], ["1,,,,,4", "2,,,,,5"], (1, 6)),
        ([(2, 7)], ["3,,,,,0"], (2, 2)),
    ]
    for month, (reorder_points, lines, shortfall) in enumerate(steps, start=1):
        points_df = frame(
            "product_id bigint, recommended_reorder_point bigint", reorder_points
        )
        points_df.write.parquet(f"{tmp_path}/points", "overwrite")
        rows = [
            (n, "a.csv", date(2024, month, 1), n + 2, text)
            for n, text in enumerate(lines)
        ]
        write_rows(
            tmp_path / "catalog_drops" / f"{month}.parquet", "catalog_drops", rows
        )
        job.catch_up()
        assert_rows(job.read().select("product_id", "shortfall"), [shortfall])


def test_low_stock_job_reflects_latest_stock_after_each_file(spark, frame, tmp_path):
    points_df = frame(
        "product_id bigint, recommended_reorder_point bigint", [(1, 10), (2, 10)]
    )
    deliveries = [
        (2, ["1,,,,,4", "2,,,,,10", "broken"], [(1, 6)]),
        (3, ["1,,,,,10", "2,,,,,9", "2,,,,,n/a"], [(2, 1)]),
        (1, ["1,,,,,0", "2,,,,,99"], [(2, 1)]),
    ]
    for month, lines, shortfalls in deliveries:
        rows = [
            (n, "a.csv", date(2024, month, 1), n + 2, text)
            for n, text in enumerate(lines)
        ]
        write_rows(
            tmp_path / "catalog_drops" / f"{month}.parquet", "catalog_drops", rows
        )
        catalog_stream = read_inbox(spark, tmp_path, "catalog_drops")
        job = low_stock_job(catalog_stream, lambda: points_df, f"{tmp_path}/job")
        job.catch_up()
        assert_rows(job.read().select("product_id", "shortfall"), shortfalls)


def test_stream_command_quarantines_invalid_reviews(spark, empty_dir, tmp_path):
    reviews = [(1, 7, 5), (2, 7, 6), (3, None, None)]
    rows = [
        (review, product, None, rating, None, None)
        for review, product, rating in reviews
    ]
    write_rows(tmp_path / "reviews" / "today.parquet", "reviews", rows)
    path_args = [
        "--source",
        empty_dir,
        "--inbox",
        str(tmp_path),
        "--out",
        f"{tmp_path}/out",
    ]
    assert cli.main(["stream", "product_ratings", *path_args]) == 0
    assert_rows(
        read_parquet_rows(f"{tmp_path}/out/product_ratings/quarantine"), rows[1:]
    )

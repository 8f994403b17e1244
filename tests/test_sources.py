from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, read_parquet_rows
from tillwise.sources import files, partitions
from tillwise.sources.csv_files import scan_csv
from tillwise.sources.schemas import SchemaError
from tillwise.sources.scratch import (
    materialize,
    drop_materialized,
    scratch_scope,
    shared_folder,
)
from tillwise.sources.shop import Shop, scan_tables
from tillwise.sources.store import (
    MissingTableError,
    OutputFolder,
    SplitOutput,
    read_table,
    write_table,
)


class TestShop:
    @pytest.mark.parametrize("fmt", ["orc", "csv", "json"])
    def test_table_round_trips_in_each_file_format(
        self, spark, tiny_dir, tmp_path, fmt
    ):
        sessions = Shop(spark, tiny_dir).sessions
        write_table(sessions, f"{tmp_path}/web_sessions.{fmt}", fmt)
        actual = Shop(spark, tmp_path).sessions
        assert actual.dtypes == sessions.dtypes
        assert_rows(actual, sessions.collect())

    def test_reads_json_with_all_null_column(self, spark, tiny_dir, tmp_path):
        customers = Shop(spark, tiny_dir).customers.withColumn(
            "age", F.lit(None).cast("int")
        )
        write_table(customers, f"{tmp_path}/customers.json", "json")
        assert_rows(Shop(spark, tmp_path).customers, customers.collect())

    @pytest.mark.parametrize(("multiline", "is_split"), [(None, True), (True, False)])
    def test_large_csv_is_split_across_partitions_unless_multiline(
        self, spark, configured, tiny_dir, tmp_path, multiline, is_split
    ):
        items = Shop(spark, tiny_dir).items
        write_table(items.coalesce(1), f"{tmp_path}/order_items.csv", "csv")
        with configured({"spark.sql.files.maxPartitionBytes": "20k"}):
            actual = Shop(spark, tmp_path, multiline=multiline).items
            assert (
                actual.select(F.spark_partition_id()).distinct().count() > 1
            ) == is_split
            assert_rows(actual, items.collect())

    @pytest.mark.parametrize("fmt", ["orc", "csv", "json"])
    def test_reads_table_as_stream(self, spark, tiny_dir, tmp_path, fmt):
        orders, actual = Shop(spark, tiny_dir).orders, []
        write_table(orders, f"{tmp_path}/shop_orders.{fmt}", fmt)
        writer = (
            Shop(spark, tmp_path)
            .stream("shop_orders")
            .writeStream.trigger(availableNow=True)
        )
        writer.foreachBatch(
            lambda df, _: actual.extend(df.collect())
        ).start().awaitTermination()
        assert_rows(actual, orders.collect())

    def test_reads_tables_from_catalog(self, spark, tiny_dir):
        products = Shop(spark, tiny_dir).products
        products.createOrReplaceGlobalTempView("products")
        assert_rows(Shop(spark, "global_temp", "table").products, products.collect())

    def test_casts_types_keeps_extra_columns_and_reports_missing_ones(
        self, spark, frame, tmp_path
    ):
        raw_df = frame(
            "note string, ORDER_ID int, customer_id int, order_date string, payment_method string",
            [("gift", 1, 2, "2024-03-10 02:30:00", "card")],
        )
        write_table(raw_df, f"{tmp_path}/shop_orders.parquet")
        with pytest.raises(SchemaError, match="shop_orders.*recorded_at"):
            Shop(spark, tmp_path).table("shop_orders")
        write_table(
            raw_df.withColumn("recorded_at", F.col("order_date")),
            f"{tmp_path}/shop_orders.parquet",
        )
        order_date = datetime(2024, 3, 10, 2, 30)
        assert_rows(
            Shop(spark, tmp_path).orders,
            [(1, 2, order_date, "card", order_date, "gift")],
        )

    def test_missing_table_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="reviews"):
            Shop(spark, tmp_path).table("reviews")

    def test_scan_tables_registers_sql_views(self, spark, tiny_dir):
        tables = scan_tables(spark, tiny_dir)
        (row_count,) = spark.sql("SELECT count(*) FROM shop_orders").first()
        assert row_count == tables["shop_orders"].count()

    def test_supplier_export_row_ids_follow_file_order(self, spark, tmp_path):
        header = " SKU ,item_name,dept,list_price_usd,supplier_cost,in_stock_units\n"
        folder = tmp_path / "supplier_catalog.csv"
        folder.mkdir()
        (folder / "1.csv").write_text(header + "9,Kite,Toys,1.5,1,270.0\n")
        (folder / "2.csv").write_text(
            header + '8,"Pot, 12""",,n/a,1,7.5\n7,n/a,Toys,2,1,\n'
        )
        cost = Decimal(1)
        expected = [
            (1, 9, "Kite", "Toys", 1.5, cost, 270),
            (2, 8, 'Pot, 12"', None, None, cost, None),
            (3, 7, "n/a", "Toys", 2.0, cost, None),
        ]
        assert_rows(Shop(spark, tmp_path).catalog, expected)


class TestCsv:
    def test_null_markers_require_exact_match(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("n , word\r\n1,n/a\r\n2, n/a\r\nNULL,None\r\n")
        actual = scan_csv(spark, tmp_path / "a.csv", {"word": "string", "n": "int"})
        assert_rows(actual, [(None, 1), (" n/a", 2), (None, None)])

    def test_missing_header_column_raises_schema_error(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("n\n1\n")
        with pytest.raises(SchemaError, match="word"):
            scan_csv(spark, tmp_path / "a.csv", {"word": "string"})

    def test_special_character_combinations_round_trip(self, spark, frame, tmp_path):
        chars = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "﻿", " ", "a", ""]
        texts = sorted(
            {a + b + c for a in chars for b in chars for c in chars} - {""}
        ) + ["text"]
        df = frame(
            "text string, id int, again string",
            [(t, n, t) for n, t in enumerate(texts)],
        )
        out = OutputFolder(spark, tmp_path)
        out.save("texts", df.repartition(3), "csv")
        assert_rows(out.save("texts", df.repartition(2), "csv"), df.collect())

    def test_numbers_round_trip_without_scientific_notation(
        self, spark, frame, tmp_path
    ):
        numbers = [
            25025348.97,
            -1e7,
            1.25e-7,
            -5e-324,
            1.7976931348623157e308,
            0.1 + 0.2,
            None,
        ]
        df = frame(
            "x double, tiny decimal(20,12)", [(x, Decimal("1e-9")) for x in numbers]
        )
        actual = OutputFolder(spark, tmp_path).save("t", df.coalesce(1), "csv")
        assert actual.collect() == df.collect()
        text = next(tmp_path.glob("t/*.csv")).read_text()
        assert text.startswith("x,tiny\n25025348.97,0.000000001") and "E" not in text

    def test_null_and_empty_string_are_written_as_empty_fields(self, frame, tmp_path):
        write_table(
            frame("a int, b string", [(1, None), (2, "")]).coalesce(1),
            f"{tmp_path}/t",
            "csv",
        )
        assert next(tmp_path.glob("t/*.csv")).read_text() == "a,b\n1,\n2,\n"


def test_read_table_requires_success_marker(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/t")
    (tmp_path / "t" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        read_table(spark, f"{tmp_path}/t")


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


class TestScratch:
    @staticmethod
    def cluster(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_uses_configured_checkpoint_dir(self):
        session = self.cluster({"spark.checkpoint.dir": "hdfs:///work/"})
        assert shared_folder(session) == "hdfs:///work"

    def test_cluster_does_not_fall_back_to_local_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(self.cluster({}))

    def test_materialized_result_reads_from_shared_storage(self, spark):
        df = materialize(spark.range(5), "numbers")
        assert df.count() == 5
        assert all(Path(shared_folder(spark)).name in path for path in df.inputFiles())

    def test_only_materialized_results_can_be_dropped(self, spark, tiny_dir):
        df = materialize(spark.range(5), "numbers")
        file_path, *_ = df.inputFiles()
        drop_materialized(df)
        assert not files.exists(spark, file_path)
        with pytest.raises(KeyError):
            drop_materialized(Shop(spark, tiny_dir).orders)

    def test_scope_cleans_up_only_its_own_unretained_results(self, spark):
        dfs = [materialize(spark.range(5), "earlier")]
        with pytest.raises(OSError), scratch_scope() as retain:
            dfs += [
                materialize(spark.range(5), name) for name in ("kept", "freed", "left")
            ]
            file_paths = [df.inputFiles()[0] for df in dfs]
            retain(dfs[1])
            drop_materialized(dfs[2])
            raise OSError
        assert [files.exists(spark, path) for path in file_paths] == [
            True,
            True,
            False,
            False,
        ]

    def test_outer_scope_cleans_up_results_retained_by_inner_scope(self, spark):
        with scratch_scope():
            with scratch_scope() as retain:
                retain(df := materialize(spark.range(5), "kept"))
            assert files.exists(spark, file_path := df.inputFiles()[0])
        assert not files.exists(spark, file_path)


class TestPartitions:
    @pytest.fixture
    def path(self, tmp_path) -> str:
        return f"{tmp_path}/table"

    @pytest.fixture
    def upsert(self, frame, path):
        schema = "key string, n bigint, block int"
        return lambda *rows: partitions.upsert(frame(schema, rows), path, ["key"])

    def test_upsert_rewrites_only_affected_partitions(self, spark, path, upsert):
        upsert(("a", 1, 1), ("b", 1, 2), (None, 1, 1))
        unaffected_files = set(Path(path, "block=2").iterdir())
        for _ in range(2):
            upsert((None, 2, 1), ("c", None, 3))
        assert_rows(
            read_parquet_rows(path), [("a", 1), ("b", 1), (None, 2), ("c", None)]
        )
        assert_rows(
            partitions.read_partitioned_table(spark, path), read_parquet_rows(path)
        )
        assert set(Path(path, "block=2").iterdir()) == unaffected_files

    def test_empty_table_preserves_schema(self, spark, path, upsert):
        upsert()
        assert partitions.read_partitioned_table(spark, path).columns == [
            "key",
            "n",
        ] and not read_parquet_rows(path)
        upsert(("a", 1, 0))
        assert read_parquet_rows(path) == [("a", 1)]

    def test_failed_upsert_leaves_table_unchanged(self, spark, path, upsert):
        upsert(("a", 1, 1))
        failing_df = spark.range(9).selectExpr(
            "'a' AS key", "if(id = 8, raise_error('lost'), id) AS n", "1 AS block"
        )
        with pytest.raises(Exception, match="lost"):
            partitions.upsert(failing_df, path, ["key"])
        assert read_parquet_rows(path) == [("a", 1)]
        upsert(("a", 2, 1))
        assert read_parquet_rows(path) == [("a", 2)]

    def test_interrupted_partition_overwrite_loses_no_rows(
        self, path, upsert, monkeypatch
    ):
        def truncate_partition_and_fail(df, table_path):
            write_table(df.drop("block").limit(0), f"{table_path}/block=1")
            raise RuntimeError("cluster lost")

        upsert(("a", 1, 1), ("b", 1, 1))
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="cluster lost"
        ):
            patch.setattr(partitions, "overwrite_blocks", truncate_partition_and_fail)
            upsert(("a", 2, 1))
        upsert(("c", 3, 2))
        assert_rows(read_parquet_rows(path), [("a", 2), ("b", 1), ("c", 3)])


def test_split_output_overwrites_both_tables_even_if_one_is_empty(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    for threshold, low_ids, high_ids in [(2, [0, 1], [2]), (9, [0, 1, 2], [])]:
        out.save(
            "low",
            SplitOutput(
                spark.range(3).withColumn("up", F.col("id") >= threshold), "up", "high"
            ),
        )
        for name, ids in {"low": low_ids, "high": high_ids}.items():
            assert_rows(OutputFolder(spark, tmp_path).read(name), [(id,) for id in ids])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["high", "low"]

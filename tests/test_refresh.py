"""Tests for pipeline stages, resumed runs, incremental loads and the CLI."""

import csv
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows, run_sql, read_parquet_rows
from tests.shops import generate_edge_case_shop, write_shop
from tillwise import cli, plain_sql
from tillwise.cleaning.legacy import clean_legacy_customers
from tillwise.plans import export, loads, modeling, queries, update
from tillwise.plans.cleaning import CLEANING
from tillwise.plans.findings import format_findings
from tillwise.plans.refresh import STAGES, run_pipeline
from tillwise.plans.release import CHECKS_TABLE, ReconciliationError, ReleaseManager
from tillwise.revenue.series import unpivot_by_month
from tillwise.sources import files
from tillwise.sources.partitions import read_partitioned_table
from tillwise.sources.schemas import SchemaError
from tillwise.sources.shop import Shop
from tillwise.sources.store import MissingTableError, OutputFolder, read_table


def get_stage_actions(manifest) -> dict[str, str]:
    return {row.stage: row.action for row in manifest.collect()}


def get_file_mtimes(folder: Path, tables) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for name in tables
        for path in (folder / name).iterdir()
    }


def read_text_lines(folder: Path, pattern: str) -> list[str]:
    return [
        line
        for path in sorted(folder.glob(pattern))
        for line in path.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def finished_run(spark, tiny_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("refresh")
    return run_dir, queries.full_refresh(spark, tiny_dir, run_dir).collect()


@pytest.fixture
def out(finished_run, tmp_path) -> Path:
    """Return a copy of a completed run's output that a test can safely modify."""
    return shutil.copytree(finished_run[0], tmp_path / "out")


def test_run_writes_cleaning_log_and_eight_findings(spark, out):
    assert "[load] customers: 300" in read_text_lines(out, "cleaning_log/part-*")
    log = "\n".join(read_text_lines(out, "cleaning_log/part-*"))
    percentage_metrics = re.findall(r"(\w+): \d+ \(\d+\.\d\d?% of \d+\)", log)
    assert percentage_metrics == [
        "duplicates_removed",
        "returns",
        "missing_text",
        "outliers",
    ]
    assert not (out / export.EXPORT_FOLDER).exists()
    findings = read_text_lines(out, "findings.txt")
    risks = sorted(OutputFolder(spark, out).read("top_stockout_risks").collect())
    assert [finding[0] for finding in findings] == list("12345678")
    assert (
        ",".join(f"{r.product_id}:{r.recommended_reorder_point}" for r in risks)
        in findings[6]
    )


def test_findings_use_placeholders_for_missing_metrics(frame):
    rows = [
        (1, "Loyal", "revenue", 1234.5678, None),
        (1, "Loyal", "mean_age", None, None),
    ]
    schema = "insight int, subject string, metric string, value double, detail string"
    assert format_findings(frame(schema, rows))[:2] == [
        "1. Most valuable segment: Loyal, with $1,235 and a mean age of n/a.",
        "2. Strongest calendar month: not enough data.",
    ]


def test_resuming_completed_run_skips_all_stages(spark, out):
    assert set(
        get_stage_actions(run_pipeline(spark, None, out, resume=True)).values()
    ) == {"kept"}


def test_resume_after_failed_rerun_rebuilds_stale_tables(
    spark, out, finished_run, monkeypatch
):
    def raise_error(_):
        raise RuntimeError("cluster lost")

    cleaning_mtimes = get_file_mtimes(out, CLEANING.outputs)
    findings = OutputFolder(spark, out).read("findings").collect()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(modeling, "recommend_from_counts", raise_error)
        run_pipeline(spark, None, out, ["modeling", "insights"])
    manifest = run_pipeline(spark, None, out, resume=True)
    assert get_stage_actions(manifest) == {
        "cleaning": "kept",
        "modeling": "ran",
        "insights": "ran",
    }
    assert_rows(manifest.drop("action"), finished_run[1])
    assert_rows(OutputFolder(spark, out).read("findings"), findings)
    assert get_file_mtimes(out, CLEANING.outputs) == cleaning_mtimes


def test_resume_reruns_stage_with_missing_success_marker(spark, out):
    (out / "gross_vs_net" / "_SUCCESS").unlink()
    manifest = run_pipeline(spark, None, out, resume=True)
    assert get_stage_actions(manifest) == {
        "cleaning": "kept",
        "modeling": "kept",
        "insights": "ran",
    }


def test_stage_error_names_missing_input_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="clean_customers"):
        run_pipeline(spark, None, tmp_path, ["modeling"])


def test_missing_column_fails_run_before_any_write(spark, tmp_path):
    source_dir = Path(write_shop(tmp_path / "raw", {}))
    shutil.copy(source_dir / "reviews.parquet", source_dir / "supplier_catalog.parquet")
    with pytest.raises(SchemaError, match="supplier_catalog.*sku"):
        run_pipeline(spark, source_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_csv_export_is_idempotent_and_round_trips(spark, out):
    for _ in range(2):
        assert cli.main(["refresh", "--out", str(out), "--resume", "--export-csv"]) == 0
    for name in export.EXPORTS:
        saved_df = OutputFolder(spark, out).read(name)
        csv_df = read_table(
            spark, f"{out}/{export.EXPORT_FOLDER}/{name}", saved_df.schema, "csv"
        )
        assert Counter(csv_df.collect()) == Counter(
            saved_df.replace("", None).collect()
        )


def test_refresh_supports_rescue_dates_flag(spark, awkward_dir, tmp_path):
    options = ["--rescue-dates", "--stop-after", "clean_legacy_customers"]
    assert (
        cli.main(["refresh", "--source", awkward_dir, "--out", str(tmp_path), *options])
        == 0
    )
    customers = OutputFolder(spark, tmp_path).read("clean_legacy_customers")
    assert customers.filter("date_rescued").count() > 0


def test_only_reconciled_runs_are_published(spark, tiny_dir, finished_run, tmp_path):
    releases = ReleaseManager(spark, tmp_path)
    shop = Shop(spark, tiny_dir)
    valid = releases.new_run()
    corrupt = releases.new_run()
    for run in (valid, corrupt):
        shutil.copytree(finished_run[0], run.root)
    with pytest.raises(MissingTableError, match="Nothing has been released"):
        releases.current()
    releases.publish(shop, valid)
    corrupt.save("rfm_segments", valid.read("rfm_segments").limit(299))
    corrupt.save(
        "gross_vs_net",
        valid.read("gross_vs_net").withColumn("net", F.col("net") + 0.02),
    )
    with pytest.raises(ReconciliationError, match="failed: customers, net_revenue$"):
        releases.publish(shop, corrupt)
    with pytest.raises(MissingTableError, match="unfinished"):
        releases.publish(shop, releases.new_run())
    assert corrupt.read(CHECKS_TABLE).filter("passed").count() == 4
    assert releases.current().root == valid.root


def slice_incremental_tables(
    start: float, stop: float, reversed_table: str = ""
) -> dict[str, list[tuple]]:
    """Slice each incremental table by fraction of its sorted IDs, descending for `reversed_table`.

    Rows with the same ID stay in the same slice.
    """
    slices = {}
    for name, rows in generate_edge_case_shop().items():
        ids = sorted({row[0] for row in rows}, reverse=name == reversed_table)
        selected_ids = set(ids[int(start * len(ids)) : int(stop * len(ids))])
        slices[name] = [row for row in rows if row[0] in selected_ids]
    return {name: slices[name] for name in update.INCREMENTAL_SOURCE_TABLES}


def assert_same_tables(spark, actual_dir, expected_dir) -> None:
    for name in (name for stage in STAGES for name in stage.outputs):
        actual, expected = (
            OutputFolder(spark, run).read(name) for run in (actual_dir, expected_dir)
        )
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected.collect())


def test_interrupted_and_replayed_updates_match_full_refresh(
    spark, frame, awkward_run, tmp_path, monkeypatch
):
    run_dir = str(tmp_path / "run")
    original_commit = files.hand_over_parts

    def fail_on_reviews_commit(session, staging_path: str, table_path: str) -> None:
        if table_path.endswith("clean_reviews"):
            raise RuntimeError("cluster lost")
        original_commit(session, staging_path, table_path)

    source_dir = write_shop(
        tmp_path / "raw", generate_edge_case_shop() | slice_incremental_tables(0, 0.5)
    )
    run_pipeline(spark, source_dir, run_dir, ["cleaning"])
    write_shop(tmp_path / "raw", slice_incremental_tables(0.8, 1))
    initial_mtimes = get_file_mtimes(
        Path(run_dir), ["clean_orders", "clean_order_items", "clean_reviews"]
    )
    middle_batch = {
        name: frame(name, rows)
        for name, rows in slice_incremental_tables(0.5, 0.8).items()
    }
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(files, "hand_over_parts", fail_on_reviews_commit)
        update.update_run(spark, run_dir, middle_batch)
    assert (
        cli.main(["update", "--source", str(tmp_path / "raw"), "--out", run_dir]) == 0
    )
    update.update_run(spark, run_dir, middle_batch)

    assert_same_tables(spark, run_dir, awkward_run)
    assert (
        initial_mtimes.items()
        <= get_file_mtimes(Path(run_dir), CLEANING.outputs).items()
    )


def test_overlapping_updates_with_late_arriving_orders_do_not_double_count(
    spark, frame, awkward_run, tmp_path
):
    source_dir = write_shop(
        tmp_path / "raw",
        generate_edge_case_shop() | slice_incremental_tables(0, 0.4, "shop_orders"),
    )
    run_pipeline(spark, source_dir, tmp_path / "run", ["cleaning"])
    for start, stop in [(0.4, 0.7), (0.2, 1)]:
        batch = slice_incremental_tables(start, stop, "shop_orders")
        update.update_run(
            spark, tmp_path / "run", {n: frame(n, batch[n]) for n in batch}
        )
    assert_same_tables(spark, tmp_path / "run", awkward_run)


def test_update_without_broadcast_joins_aggregates_visits_and_ratings_incrementally(
    spark, configured, frame, awkward_run, tmp_path, monkeypatch
):
    run_dir = tmp_path / "run"
    original_save = OutputFolder.save
    input_tables = {}

    def record_inputs_and_save(out: OutputFolder, name: str, df, fmt: str = "parquet"):
        if name in ("session_conversion", "rating_repeat_correlation"):
            input_tables[name] = {Path(file).parent.name for file in df.inputFiles()}
        return original_save(out, name, df, fmt)

    source_dir = write_shop(
        tmp_path / "raw", generate_edge_case_shop() | slice_incremental_tables(0, 0.7)
    )
    monkeypatch.setattr(OutputFolder, "save", record_inputs_and_save)
    monkeypatch.setattr("tillwise.operators.skew._PROBED_SHARE", 0.5)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_pipeline(spark, source_dir, run_dir, ["cleaning"])
        update.update_run(
            spark,
            run_dir,
            {n: frame(n, rows) for n, rows in slice_incremental_tables(0.7, 1).items()},
        )
    assert input_tables == {
        "session_conversion": {"sums_of_visits", "sums_by_customer", "clean_customers"},
        "rating_repeat_correlation": {"sums_of_ratings", "sums_by_customer"},
    }
    assert_same_tables(spark, run_dir, awkward_run)


class TestLoads:
    @pytest.fixture
    def path(self, tmp_path) -> str:
        return f"{tmp_path}/table"

    @pytest.fixture
    def assert_holds(self, spark, path):
        def assert_table_matches_sql(data_dir: str, name: str) -> None:
            assert_matches_sql(
                read_partitioned_table(spark, path), data_dir, plain_sql.statement(name)
            )
            assert_rows(read_partitioned_table(spark, path), read_parquet_rows(path))

        return assert_table_matches_sql

    def test_delivery_merge_is_order_independent_and_idempotent(
        self, spark, awkward_dir, path, assert_holds
    ):
        shop = Shop(spark, awkward_dir)
        for pattern in ["4", "[12]", "3|a4"]:
            loads.init_catalog_table(shop.catalog, path)
            loads.merge_deliveries(
                shop.drops.filter(F.col("file_name").rlike(pattern)), path
            )
        assert_holds(awkward_dir, "catalog_upsert")

    def test_legacy_customer_merge_is_idempotent(
        self, spark, awkward_dir, path, assert_holds
    ):
        shop = Shop(spark, awkward_dir)
        loads.init_customer_table(shop.customers, path)
        for _ in range(2):
            loads.merge_legacy_customers(clean_legacy_customers(shop.legacy), path)
        assert_holds(awkward_dir, "legacy_customer_merge")

    def test_late_order_merge_is_idempotent_and_rewrites_only_affected_partition(
        self, spark, tiny_dir, path, assert_holds
    ):
        shop, listings = Shop(spark, tiny_dir), []
        is_late = F.expr(
            "date(order_date) BETWEEN DATE '2023-05-01' AND DATE '2023-05-15'"
        )
        for load_name, predicate in [
            ("first", ~is_late),
            ("late", is_late),
            ("late", is_late),
        ]:
            loads.merge_orders(
                shop.orders.filter(predicate),
                shop.items,
                shop.products,
                path,
                load_name,
            )
            listings.append(set(Path(path).glob("*/*.parquet")))
        assert {file.parent.name for file in listings[0] ^ listings[-1]} == {
            "block=202305"
        }
        assert_holds(tiny_dir, "incremental_category_revenue")

    def test_rejects_path_traversal_in_load_name(self, spark, tiny_dir, path):
        shop = Shop(spark, tiny_dir)
        with pytest.raises(ValueError, match="load name"):
            loads.merge_orders(shop.orders, shop.items, shop.products, path, "../other")


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_list_prints_query_descriptions(self, capsys):
        assert cli.main(["list"]) == 0
        assert "The twenty biggest spenders" in capsys.readouterr().out

    def test_refresh_prints_findings(self, out, capsys):
        assert cli.main(["refresh", "--out", str(out), "--resume"]) == 0
        assert "1. Most valuable segment" in capsys.readouterr().out

    def test_missing_source_prints_error(self, tmp_path, capsys):
        assert cli.main(["refresh", "--out", str(tmp_path)]) == 1
        assert "raw tables" in capsys.readouterr().err

    def test_csv_reports_preserve_row_order(self, tiny_dir, tmp_path):
        assert cli.main(["reports", "--source", tiny_dir, "--out", str(tmp_path)]) == 0
        reader = csv.DictReader(
            read_text_lines(tmp_path, "reports/top_customers/*.csv")
        )
        expected = run_sql(
            tiny_dir, "-- uses: top_customers\nSELECT * FROM top_customers"
        )
        assert [int(row["customer_id"]) for row in reader] == [
            row[0] for row in expected
        ]

    def test_query_result_is_saved_under_query_name(self, spark, tiny_dir, tmp_path):
        path_args = ["--source", tiny_dir, "--out", str(tmp_path)]
        assert cli.main(["query", "clean_customers", *path_args]) == 0
        assert OutputFolder(spark, tmp_path).read("clean_customers").count() == 300

    def test_sql_can_query_operational_tables(self, tiny_dir, capsys):
        assert (
            cli.main(["sql", "SELECT count(*) FROM customers", "--source", tiny_dir])
            == 0
        )
        assert "300" in capsys.readouterr().out

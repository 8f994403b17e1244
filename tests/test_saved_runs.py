"""Tests for comparing saved runs and erasing personal data from a run."""

import math
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, run_sql
from tillwise import cli, plain_sql
from tillwise.plans import comparison, erasure, queries
from tillwise.plans.comparison import KEYS, compare_saved_runs, diff_rows
from tillwise.plans.export import export_tables
from tillwise.plans.refresh import STAGES
from tillwise.plans.update import update_run
from tillwise.sources import store
from tillwise.sources.store import MissingTableError, OutputFolder


@pytest.fixture(scope="module")
def compared(spark, tiny_dir, tmp_path_factory):
    runs_dir = tmp_path_factory.mktemp("runs")
    return runs_dir, queries.compare_runs(spark, tiny_dir, runs_dir).collect()


def read_rows_by_key(run_dir: Path, table_name: str) -> dict[tuple, dict]:
    rows = pq.read_table(run_dir / table_name).to_pylist()
    return {tuple(row[key] for key in KEYS[table_name]): row for row in rows}


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


class TestComparison:
    def test_summary_and_saved_diffs_match_reference_implementation(
        self, spark, compared
    ):
        def matches(old, new) -> bool:
            if isinstance(old, float) and isinstance(new, float):
                return abs(old - new) <= 1e-6 + 1e-9 * max(abs(old), abs(new))
            return old == new

        def classify_change(old: dict | None, new: dict | None) -> str:
            if old is None or new is None:
                return "added" if old is None else "removed"
            columns = (old | new).keys() - {"p_stockout"}
            return (
                "same"
                if all(matches(old.get(c), new.get(c)) for c in columns)
                else "changed"
            )

        (runs_dir, summary), expected = compared, []
        assert KEYS.keys() == {name for stage in STAGES for name in stage.outputs}
        for name in KEYS:
            old, new = (
                read_rows_by_key(runs_dir / run, name) for run in ("earlier", "later")
            )
            changes = {
                key: classify_change(old.get(key), new.get(key)) for key in old | new
            }
            diffs = read_rows_by_key(
                runs_dir / "comparison" / comparison.DIFFERENCES, name
            )
            assert {key: row["change"] for key, row in diffs.items()} == {
                key: change_type
                for key, change_type in changes.items()
                if change_type != "same"
            }
            assert all(
                (r["old"], r["new"]) == (old.get(k), new.get(k))
                for k, r in diffs.items()
            )
            counts = Counter(changes.values())
            expected.append(
                (name, *(counts[k] for k in ("added", "removed", "changed", "same")))
            )
        estimate_tables = ("top_stockout_risks", "findings")
        assert_rows(summary, [row for row in expected if row[0] not in estimate_tables])
        unmatched = OutputFolder(spark, runs_dir / "comparison").read(
            comparison.UNMATCHED_COLUMNS
        )
        assert_rows(unmatched, [("category_month_pivot", "2024-12", "later")])

    def test_diff_handles_nulls_float_tolerance_duplicates_and_missing_columns(
        self, frame
    ):
        old = [
            (None, 1.0),
            (1, 1e9),
            (2, None),
            (3, math.nan),
            (4, math.inf),
            (5, 0.0),
            (6, 0.0),
        ]
        new = [
            (None, 1.0000005),
            (1, 1e9 + 2),
            (2, 0.0),
            (3, math.nan),
            (4, 1.0),
            (7, None),
        ]
        old_df = frame("id int, x double", old * 2)
        new_df = frame(
            "id int, x double, `a.b` string", [*((*r, None) for r in new), (5, 0.0, "")]
        )
        actual = diff_rows(old_df, new_df, ["id"]).select(
            "id", "change", "changed_columns"
        )
        changed = [
            *((id, "changed", ["x"]) for id in (1, 2, 4)),
            (5, "changed", ["a.b"]),
        ]
        assert_rows(actual, [*changed, (6, "removed", None), (7, "added", None)])

    def test_self_comparison_overwrites_previous_output_with_empty_diff(
        self, spark, compared, tmp_path
    ):
        out = shutil.copytree(compared[0] / "comparison", tmp_path / "comparison")
        files_before = list_parquet_files(run_dir := compared[0] / "later")
        assert cli.main(["compare", str(run_dir), str(run_dir), "--out", str(out)]) == 0
        assert not any(
            read_rows_by_key(out / comparison.DIFFERENCES, name) for name in KEYS
        )
        assert list_parquet_files(run_dir) == files_before

    def test_rejects_incomplete_run(self, spark, compared, tmp_path):
        run = OutputFolder(spark, compared[0] / "later")
        empty_run = OutputFolder(spark, tmp_path)
        with pytest.raises(
            MissingTableError, match=f"{tmp_path} has unfinished stages"
        ):
            compare_saved_runs(run, empty_run, empty_run)


class TestErasure:
    @pytest.fixture
    def run(self, compared, tmp_path) -> Path:
        return shutil.copytree(compared[0] / "later", tmp_path / "run")

    def assert_erased(
        self, run_dir: Path, original_dir: Path, log: list[tuple]
    ) -> None:
        """Assert that exactly the logged rows are redacted or deleted and no PII copies remain."""
        redactions = {
            "name": None,
            "email": None,
            "review_text": None,
            "has_text": False,
        }
        expected = {name: read_rows_by_key(original_dir, name) for name in KEYS}
        for name, key, action in log:
            row = expected[name].pop((key,))
            if action == "blanked":
                expected[name][key,] = {
                    col: redactions.get(col, row[col]) for col in row
                }
        assert {name: read_rows_by_key(run_dir, name) for name in KEYS} == expected
        for file in list_parquet_files(run_dir):
            table = pq.read_table(file, partitioning=None)
            may_contain_pii = len(table) and redactions.keys() & table.schema.names
            assert file.parent.parent == run_dir or not may_contain_pii

    def test_erasure_affects_only_dormant_customers_and_is_idempotent(
        self, spark, tiny_dir, compared, run
    ):
        export_tables(OutputFolder(spark, run), ["clean_customers"])
        files_before = list_parquet_files(run)
        log = erasure.erase_dormant(
            OutputFolder(spark, run), queries.DORMANT_SINCE
        ).collect()
        assert_rows(
            log, run_sql(tiny_dir, plain_sql.statement("erase_dormant_customers"))
        )
        self.assert_erased(run, compared[0] / "later", log)
        assert {
            file.parent.name for file in files_before - list_parquet_files(run)
        } == {r.output for r in log}
        csv_df = spark.read.csv(
            f"{run}/processed/clean_customers", header=True, escape='"'
        )
        erased_ids = [row.row_key for row in log if row.output == "clean_customers"]
        assert {
            r.email for r in csv_df.collect() if int(r.customer_id) in erased_ids
        } == {None}

        files_before = list_parquet_files(run)
        assert (
            cli.main(["erase", "--out", str(run), "--inactive-since", "2023-01-01"])
            == 0
        )
        assert files_before <= list_parquet_files(run)
        assert_rows(
            spark.read.parquet(f"{run}/{erasure.ERASURE_LOG}"),
            [(*row, 0) for row in log],
        )

    def test_erasure_recovers_from_interrupted_overwrite_without_data_loss(
        self, spark, compared, run, tmp_path, monkeypatch
    ):
        original_write = store.write_table
        cutoff = date(2024, 12, 20)

        def fail_on_customers_write(df, path: str, fmt: str) -> None:
            should_fail = path == str(run / "clean_customers")
            original_write(
                df.filter("raise_error('lost') IS NULL") if should_fail else df,
                path,
                fmt,
            )

        baseline_run = OutputFolder(spark, shutil.copytree(run, tmp_path / "unbroken"))
        expected = erasure.erase_dormant(baseline_run, cutoff).collect()
        with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
            patch.setattr(store, "write_table", fail_on_customers_write)
            erasure.erase_dormant(OutputFolder(spark, run), cutoff)
        assert not list_parquet_files(run / "clean_customers")
        with pytest.raises(ValueError, match="erasure"):
            update_run(spark, run, {})
        log = erasure.erase_dormant(OutputFolder(spark, run), cutoff).collect()
        assert_rows(log, expected)
        assert len({row.output for row in log}) == 4
        self.assert_erased(run, compared[0] / "later", log)

"""Command-line interface. See `python -m tillwise --help`."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise import registry
from tillwise.cleaning.shop import CleanedShop
from tillwise.plans.comparison import UNMATCHED_COLUMNS, compare_saved_runs
from tillwise.plans.erasure import erase_dormant
from tillwise.plans.insights import FINDINGS_TEXT, INSIGHTS
from tillwise.plans.refresh import STAGE_NAMES, is_finished, run_pipeline
from tillwise.plans.release import ReleaseManager
from tillwise.plans.report_pack import save_report_pack
from tillwise.plans.update import INCREMENTAL_SOURCE_TABLES, update_run
from tillwise.session import build_session
from tillwise.sources.shop import FILE_FORMATS, FORMATS, scan_tables
from tillwise.sources.store import OutputFolder
from tillwise.streaming.jobs import STREAMS

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in registry.QUERIES:
            print(f"{name:32}{registry.get_query_summary(name)}")
        return 0
    try:
        args.run(build_session(master=args.master, settings=dict(args.conf)), args)
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"tillwise: {exc}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw tables, build the models and answer the business questions."""
    options = _get_run_options(args, "resume", "stop_after")
    outputs = run_pipeline(
        spark, args.source, args.out, args.stages, args.format, **options
    )
    _show(outputs.orderBy("stage", "output"))
    out = OutputFolder(spark, args.out)
    if is_finished(out, INSIGHTS):
        print(out.read_text(FINDINGS_TEXT), end="")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new orders, order lines, reviews and sessions into a saved run."""
    shop = _load_shop(spark, args)
    new_data = shop.tables(filter(shop.has, INCREMENTAL_SOURCE_TABLES))
    if not new_data:
        raise FileNotFoundError(
            f"None of {', '.join(INCREMENTAL_SOURCE_TABLES)} is in {args.source}"
        )
    _show(update_run(spark, args.out, new_data).orderBy("stage", "output"))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the pipeline in staging and publish the run only if its reconciliation checks pass."""
    release_manager = ReleaseManager(spark, args.out)
    run = release_manager.new_run()
    run_pipeline(
        spark, args.source, run.root, fmt=args.format, **_get_run_options(args)
    )
    _show(release_manager.publish(_load_shop(spark, args), run))
    print(f"Released {run.root}")


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the rows that were added, removed or changed between two saved runs."""
    *runs, out = (
        OutputFolder(spark, path) for path in (args.earlier, args.later, args.out)
    )
    _show(compare_saved_runs(*runs, out).orderBy("output"))
    _show(out.read(UNMATCHED_COLUMNS))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the names, emails and review texts of long-inactive customers from a saved run."""
    log = erase_dormant(OutputFolder(spark, args.out), args.inactive_since)
    _show(log.groupBy("output", "action").count().orderBy("output"))


def _load_shop(spark: SparkSession, args: argparse.Namespace) -> CleanedShop:
    return CleanedShop(spark, args.source, args.format, args.multiline)


def _get_run_options(args: argparse.Namespace, *extra: str) -> dict:
    return {
        name: vars(args)[name]
        for name in ("rescue_dates", "export_csv", "multiline", *extra)
    }


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the ten standard reports as CSV."""
    _show(save_report_pack(_load_shop(spark, args), OutputFolder(spark, args.out)))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    _output_result(registry.QUERIES[args.name](spark, args.source), args.name, args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ad hoc Spark SQL on the six operational tables."""
    scan_tables(spark, args.source, args.format, args.multiline)
    _output_result(spark.sql(args.statement), "result", args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a stored table by streaming new files from the inbox directory."""
    job = STREAMS[args.name].attach(
        _load_shop(spark, args), args.inbox, f"{args.out}/{args.name}"
    )
    if args.every:
        job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
        _show(job.read())


def _output_result(result: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.out:
        result = OutputFolder(result.sparkSession, args.out).save(
            name, result, args.out_format
        )
    _show(result)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, requires_out: bool
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if handler not in (_compare, _erase):
            sub.add_argument(
                "--source", required=handler is not _refresh, help="the raw tables"
            )
        if handler not in (_compare, _erase, _query):
            sub.add_argument(
                "--format", choices=FORMATS, help="their format; found if not given"
            )
            sub.add_argument(
                "--multiline",
                action=argparse.BooleanOptionalAction,
                help="whether CSV cells may hold line breaks; by default only free text may",
            )
        if handler in (_refresh, _publish):
            sub.add_argument(
                "--rescue-dates", action="store_true", help="read odd legacy dates"
            )
            sub.add_argument(
                "--export-csv", action="store_true", help="also save CSV copies"
            )
        sub.add_argument(
            "--out", required=requires_out, help="folder to save the results under"
        )
        if not requires_out:
            sub.add_argument("--out-format", choices=FILE_FORMATS, default="parquet")
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        return sub

    refresh = add_command("refresh", _refresh, requires_out=True)
    refresh.add_argument(
        "--stages", nargs="+", choices=STAGE_NAMES, default=STAGE_NAMES
    )
    refresh.add_argument(
        "--resume", action="store_true", help="keep the stages that had finished"
    )
    refresh.add_argument(
        "--stop-after", metavar="TABLE", help="end once this table is saved"
    )
    add_command("update", _update, requires_out=True)
    add_command("publish", _publish, requires_out=True)
    compare = add_command("compare", _compare, requires_out=True)
    compare.add_argument("earlier", help="folder of a finished run")
    compare.add_argument("later", help="folder of the run to hold against it")
    erase = add_command("erase", _erase, requires_out=True)
    erase.add_argument(
        "--inactive-since", required=True, type=date.fromisoformat, metavar="DAY"
    )
    add_command("reports", _reports, requires_out=True)
    query = add_command("query", _query, requires_out=False)
    query.add_argument(
        "name", choices=registry.QUERIES, metavar="NAME", help="see `tillwise list`"
    )
    add_command("sql", _sql, requires_out=False).add_argument("statement")
    stream = add_command("stream", _stream, requires_out=True)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="has a folder of Parquet files per table"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )
    return parser

"""The end-to-end pipeline: raw tables to cleaned tables, model tables and findings.

Stages exchange data only through saved tables, and each writes a status marker to the output
folder. Any stage can therefore be rerun on its own, and an interrupted run can be resumed from
its existing output.
"""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.cleaning import CLEANING
from tillwise.plans.export import export_tables
from tillwise.plans.insights import INSIGHTS
from tillwise.plans.manifest import count_saved_rows
from tillwise.plans.modeling import MODELING
from tillwise.plans.stage import RunContext, Stage
from tillwise.sources.shop import Shop
from tillwise.sources.store import MissingTableError, OutputFolder

STAGES = (CLEANING, MODELING, INSIGHTS)
STAGE_NAMES = tuple(stage.name for stage in STAGES)

_FINISHED = "finished\n"
_UNFINISHED = "unfinished\n"


def run_pipeline(
    spark: SparkSession,
    source: str | None,
    out: str | None,
    stages: Collection[str] = STAGE_NAMES,
    fmt: str | None = None,
    resume: bool = False,
    stop_after: str | None = None,
    rescue_dates: bool = False,
    export_csv: bool = False,
    multiline: bool | None = None,
) -> DataFrame:
    """Run `stages` in pipeline order, reading raw tables from `source` and writing to `out`.

    `resume` skips stages that have already finished. `stop_after` ends the run once that table is
    saved. `rescue_dates` enables lenient fallback parsing of legacy signup dates, and `export_csv`
    also exports the main tables to CSV. `fmt` and `multiline` are passed to `Shop`.
    Returns the `stage`, `action`, `output` and `row_count` of each table, counted from its files.
    """
    _validate_choices("stage", stages, STAGE_NAMES)
    selected_stages = [stage for stage in STAGES if stage.name in stages]
    if stop_after:
        _validate_choices(
            "table",
            [stop_after],
            [name for stage in selected_stages for name in stage.outputs],
        )
    shop = Shop(spark, source, fmt, multiline) if source else None
    run = RunContext(OutputFolder(spark, out), shop, rescue_dates)
    completed_tables = {}
    for stage in selected_stages:
        tables, action = stage.outputs, "ran"
        if resume and is_finished(run.out, stage):
            action = "kept"
            run.fresh.update(filter(run.out.has, stage.recipes))
        elif stop_after in tables[:-1]:
            tables = _stages_up_to(stop_after, tables)
            run_stage(run, stage, only=_stages_up_to(stop_after, list(stage.recipes)))
        else:
            run_stage(run, stage)
        completed_tables |= dict.fromkeys(tables, [stage.name, action])
        if stop_after in tables:
            break
    if export_csv:
        export_tables(run.out, completed_tables)
    labels = F.from_json(
        F.lit(json.dumps(completed_tables)), "map<string, array<string>>"
    )[F.col("output")]
    return count_saved_rows(run.out, completed_tables).select(
        labels[0].alias("stage"), labels[1].alias("action"), "output", "row_count"
    )


def run_stage(
    run: RunContext, stage: Stage, only: Collection[str] | None = None
) -> None:
    """Validate the stage's inputs, save its tables and mark it finished unless `only` is given."""
    stage.check_inputs(run)
    mark_unfinished(run.out, stage)
    stage.save(run, only)
    if only is None:
        run.out.save_text(_marker_path(stage), _FINISHED)


def save_missing_inputs(run: RunContext, stage: Stage) -> None:
    """Build and save only the upstream inputs of `stage` that are missing from the output folder."""
    for upstream in STAGES[: STAGES.index(stage)]:
        missing = [
            n
            for n in stage.saved_inputs
            if n in upstream.outputs and not run.out.has(n)
        ]
        if missing:
            mark_unfinished(run.out, upstream)
            upstream.save(run, only=missing)


def is_finished(out: OutputFolder, stage: Stage) -> bool:
    return out.read_text(_marker_path(stage)) == _FINISHED and all(
        map(out.has, stage.outputs)
    )


def mark_unfinished(out: OutputFolder, stage: Stage) -> None:
    # Invalidate downstream stages first: anything built from this stage's old tables is now stale.
    for stale_stage in reversed(STAGES[STAGE_NAMES.index(stage.name) :]):
        out.save_text(_marker_path(stale_stage), _UNFINISHED)


def check_all_stages_finished(out: OutputFolder) -> None:
    if unfinished := [stage.name for stage in STAGES if not is_finished(out, stage)]:
        stages = ", ".join(unfinished)
        raise MissingTableError(
            f"The run in {out.root} has unfinished stages: {stages}"
        )


def _stages_up_to(last: str, names: list[str]) -> list[str]:
    return names[: names.index(last) + 1]


def _marker_path(stage: Stage) -> str:
    return f"_stages/{stage.name}"


def _validate_choices(
    kind: str, selected: Collection[str], allowed: Sequence[str]
) -> None:
    if not selected or not set(selected) <= set(allowed):
        raise ValueError(
            f"Choose a {kind} from {', '.join(allowed)}; got {list(selected)}"
        )

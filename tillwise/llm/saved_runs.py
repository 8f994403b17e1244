"""Durable stage checkpoints that let an interrupted run resume in a new Spark application."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.scratch import scratch_scope

_INPUTS_FILE = "inputs.txt"


class CheckpointedRun:
    """A run over fixed `inputs` that checkpoints each stage to `<out_dir>/<stage>/attempt-<n>`.

    Output is never overwritten or deleted, and incomplete attempts are skipped. A directory created
    for different inputs, or for an earlier version of them, is rejected.
    """

    def __init__(self, spark: SparkSession, out_dir: str, inputs: Sequence[str]):
        self._spark = spark
        self._root = str(out_dir).rstrip("/")
        for path in inputs:
            if not files.exists(spark, path):
                raise FileNotFoundError(f"There is no table at {path}")
        manifest = "".join(
            f"{path} {files.get_file_version(spark, path)}\n" for path in inputs
        )
        saved_manifest = files.read_text(spark, f"{self._root}/{_INPUTS_FILE}")
        if saved_manifest is None:
            files.write_text(spark, f"{self._root}/{_INPUTS_FILE}", manifest)
        elif saved_manifest != manifest:
            raise FileExistsError(
                f"{self._root} holds a run on other inputs; choose a new folder"
            )

    def path(self, stage: str) -> str | None:
        """Return the path of the stage's completed checkpoint, or None if there is none."""
        completed = files.list_complete_children(self._spark, f"{self._root}/{stage}")
        return f"{self._root}/{stage}/{completed[0]}" if completed else None

    def result(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's checkpoint, building and writing it first if it is missing."""
        if self.path(stage) is None:
            attempts = (f"{self._root}/{stage}/attempt-{number}" for number in count(1))
            output_path = next(
                path for path in attempts if not files.exists(self._spark, path)
            )
            with scratch_scope():
                build().write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                    output_path, compression="zstd"
                )
        return self._spark.read.parquet(self.path(stage))

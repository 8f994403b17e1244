import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.shops import generate_edge_case_shop, write_shop
from tillwise.plans.refresh import run_pipeline
from tillwise.session import build_session
from tillwise.sources.schemas import SCHEMAS, to_ddl


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillwise-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), generate_edge_case_shop())


@pytest.fixture(scope="session")
def awkward_run(spark, awkward_dir, tmp_path_factory) -> Path:
    """Return the pipeline output directory for the edge-case dataset. Copy it before modifying."""
    out_dir = tmp_path_factory.mktemp("awkward-run")
    run_pipeline(spark, awkward_dir, out_dir)
    return out_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that takes a DDL schema or raw table name, and rows or scalars."""

    def create_df(schema: str, rows) -> DataFrame:
        struct = StructType.fromDDL(
            to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
        )
        tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
        records = [dict(zip(struct.names, row, strict=True)) for row in tuples]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def stages_of(spark):
    """Return a function that runs an action and collects Spark's metrics for each of its stages."""

    def collect_stage_metrics(action: Callable[[], object]) -> list:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = filter(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        return [store.lastStageAttempt(stage) for stage in stage_ids]

    return collect_stage_metrics


@pytest.fixture(scope="session")
def shuffled_rows(stages_of):
    """Return a function that runs an action and counts its shuffle write records."""
    return lambda action: sum(
        stage.shuffleWriteRecords() for stage in stages_of(action)
    )

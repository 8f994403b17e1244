"""Helpers for marker files and directory listings using Spark's Hadoop FileSystem API."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

SUCCESS_FILE = "_SUCCESS"

# Write option that forces a success marker even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int = 64 * 1024**3
) -> DataStreamReader:
    """Create a stream reader that processes every file once, including late-arriving files."""
    # By default, Spark ignores files that are over a week older than the newest file.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_batch
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the modification time and size of `path`, or None if the store reports neither."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    version = (status.getModificationTime(), status.getLen())
    return version if any(version) else None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a success marker, meaning its write was committed."""
    return exists(spark, f"{path}/{SUCCESS_FILE}")


def list_children(spark: SparkSession, folder: str, like: str = "*") -> list[str]:
    """Return the sorted names in `folder` that match the glob `like`, or [] if it is missing."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{like}")
    return sorted(child.getPath().getName() for child in fs.globStatus(pattern) or [])


def list_complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders of `folder` that have a success marker."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{SUCCESS_FILE}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def contains_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is or contains anything other than Spark part files and markers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    spark_files = fs.globStatus(hadoop_path.suffix("/{part-,_,.}*")) or []
    return len(fs.listStatus(hadoop_path)) > len(spark_files)


def hand_over_parts(spark: SparkSession, staged: str, table: str) -> None:
    """Move part files from `staged` into `table`. A retry moves any remaining files."""
    make_folder(spark, table)
    fs, pattern = _get_fs_and_path(spark, f"{staged}/part-*")
    for part_file in fs.globStatus(pattern) or []:
        _, target_path = _get_fs_and_path(
            spark, f"{table}/{part_file.getPath().getName()}"
        )
        if not fs.rename(part_file.getPath(), target_path):
            raise OSError(f"Could not add {part_file.getPath()} to {table}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by `make_temp_folder`. Other paths are ignored."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)

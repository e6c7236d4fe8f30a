"""Small-file I/O and directory listings, using the same Hadoop connectors as Spark."""

import uuid

from pyspark.sql import SparkSession

# Glob that excludes the hidden and metadata files that Spark ignores.
VISIBLE = "[^_.]*"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = VISIBLE) -> list[str]:
    """Return sorted glob matches relative to ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def list_paths(spark: SparkSession, folder: str, pattern: str = VISIBLE) -> list[str]:
    """Return the results of :func:`list_names` as full paths."""
    return [f"{folder}/{name}" for name in list_names(spark, folder, pattern)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match by name, if any. The full listing stays in the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination exists."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(
            f"Cannot create {new_path}; another job may have got there first."
        )


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file with :func:`create_file`."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file, failing if ``path`` exists."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the Spark application exits."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Callers must only pass ones they created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)

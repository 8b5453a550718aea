"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching a glob pattern, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_relative_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``directory``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    paths = (match.getPath().toString() for match in fs.globStatus(hadoop_path) or [])
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str, draft_path: str) -> None:
    """Atomically create a small file, staged at ``draft_path``. Never overwrite an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(spark, draft_path)
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)

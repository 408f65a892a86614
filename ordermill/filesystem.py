"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def is_non_empty_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    status = fs.getFileStatus(jvm_path)
    return status.isFile() and status.getLen() > 0


def touch(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return ""
    with closing(fs.open(jvm_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path)) as file:
        file.write(text.encode())


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    fs, jvm_path = hadoop_path(spark, f"{folder}/{pattern}")
    return _statuses_to_paths(spark, fs.globStatus(jvm_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of all entries in a folder. Unlike ``glob``, this handles special characters in names."""
    fs, jvm_path = hadoop_path(spark, folder)
    return _statuses_to_paths(spark, fs.listStatus(jvm_path))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file. Bypass local checksum files, since Hadoop can't build their paths for names containing a colon."""
    (source_fs, source_path), destination = hadoop_path(spark, source), hadoop_path(
        spark, target
    )
    if source_fs.getScheme() == "file":
        source_fs = source_fs.getRawFileSystem()
    _file_util(spark).copy(
        source_fs, source_path, *destination, False, spark._jsc.hadoopConfiguration()
    )


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Extract path strings, joining them in the JVM since a Py4J call per path is far slower than the listing."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        _file_util(spark).stat2Paths(statuses)
    )
    return paths.mkString("\0").split("\0")


def _file_util(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")

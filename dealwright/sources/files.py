"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in `folder`, or nothing if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any Spark data file in `folder`, or None if there are none."""
    return next(
        (
            f"{folder}/{name}"
            for name in list_folder(spark, folder)
            if not name.startswith(("_", "."))
        ),
        None,
    )


def hash_file_listing(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of every file at or below `paths`."""

    def iter_file_metadata(fs: JavaObject, hadoop_path: JavaObject) -> Iterator[str]:
        for status in fs.listStatus(hadoop_path):
            if status.isDirectory():
                yield from iter_file_metadata(fs, status.getPath())
            else:
                yield f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    lines = [
        line
        for path in paths
        if exists(spark, path)
        for line in iter_file_metadata(*_get_fs_and_path(spark, path))
    ]
    return sha256("\n".join(sorted(lines)).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temporary file and rename, so readers see the old content until the write completes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent`. Only that directory is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named directory in `parent` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)

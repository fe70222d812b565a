"""File and folder operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_MAX_FILES_TO_MEASURE = 256
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1
# File systems that rename a folder without copying its contents.
_NATIVE_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of a path or, for a glob, the nearest ancestor of all possible matches."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    folder = fs.makeQualified(hadoop_path).getParent()
    while GLOB_CHARACTER.search(folder.toUri().getPath()) and not fs.exists(folder):
        folder = folder.getParent()
    return folder.toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that a path matches only itself. Spark's readers treat every path as a glob."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def resolve_input(spark: SparkSession, path: str) -> tuple[str, str, list[str]]:
    """Resolve an input path to its base folder, a glob pattern, and the matches relative to that folder.

    An existing path is treated literally. Raises FileNotFoundError if the path neither exists nor matches as a glob.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = qualify_path(spark, path)
    if fs.isDirectory(hadoop_path):
        return qualified_path, escape_glob(qualified_path), [""]
    folder = parent(spark, path)
    prefix = f"{folder.rstrip('/')}/"
    if fs.exists(hadoop_path):
        return (
            folder,
            escape_glob(qualified_path),
            [qualified_path.removeprefix(prefix)],
        )
    pattern = escape_glob(prefix) + qualified_path.removeprefix(prefix)
    matches = fs.globStatus(_get_fs_and_path(spark, pattern)[1])
    if not matches:
        raise FileNotFoundError(f"there is no input at {path}")
    return (
        folder,
        pattern,
        sorted({match.getPath().toString().removeprefix(prefix) for match in matches}),
    )


def entries(
    spark: SparkSession, folder: str, name: str
) -> list[tuple[str, int | None]]:
    """List the subfolder or file ``name`` as (path relative to ``folder``, size) pairs. Folders have size None."""
    prefix = f"{folder.rstrip('/')}/"
    fs, hadoop_path = _get_fs_and_path(spark, prefix + name)
    return [
        (
            status.getPath().toString().removeprefix(prefix),
            None if status.isDirectory() else status.getLen(),
        )
        for status in fs.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def input_bytes(df: DataFrame) -> int | None:
    """Return the total size of a DataFrame's input files, or None if there are none or too many to stat."""
    # The public inputFiles() would copy every name to Python, one call at a time, before they could be counted.
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= _MAX_FILES_TO_MEASURE:
        return None
    files = (_get_fs_and_path(df.sparkSession, unquote(uri)) for uri in uris)
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in files)


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate a DataFrame's input size from plan statistics, for any number of files. Return None if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return size if size < _UNKNOWN_BYTES else None


def visible_bytes(spark: SparkSession, folder: str) -> int:
    """Return a folder's size excluding hidden entries such as markers and checksums, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    hidden_paths = (
        _get_fs_and_path(spark, path)[1] for path in find(spark, folder, "[._]*")
    )
    total_size, *hidden_sizes = (
        fs.getContentSummary(path).getLength() for path in (hadoop_path, *hidden_paths)
    )
    return total_size - sum(hidden_sizes)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def rename_if_cheap(spark: SparkSession, owned_folder: str, new_path: str) -> str:
    """Rename a folder that the caller wrote, unless that would require a copy. Return its resulting path."""
    fs, hadoop_path = _get_fs_and_path(spark, owned_folder)
    if fs.getUri().getScheme() not in _NATIVE_RENAME_SCHEMES:
        return owned_folder
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {owned_folder} to {new_path}")
    return new_path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, which must not already exist. It is empty, so it appears atomically on object stores too."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


@contextmanager
def tentative_folder(
    spark: SparkSession, parent_folder: str, prefix: str
) -> Iterator[str]:
    """Create and yield a uniquely named folder, deleting it if the block raises."""
    folder = f"{parent_folder}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    except BaseException:
        delete_owned_folder(spark, folder)
        raise


def delete_owned_folder(spark: SparkSession, owned_folder: str) -> None:
    """Recursively delete a uniquely named folder the caller created in this run. Never pass a user-supplied path."""
    fs, hadoop_path = _get_fs_and_path(spark, owned_folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

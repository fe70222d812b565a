"""Direct file system access from Python tasks, for cases that Spark's built-in data sources do not cover."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Matches temporary files that are still being written or were left behind by a failed task.
UNFINISHED_FILE_PATTERN = "." + "[0-9a-f]" * 32 + ".unfinished"


class TaskFolder:
    """A folder on shared storage that Arrow can access: a mounted file system, HDFS, S3, GCS or Azure.

    Paths are relative to the folder and may include subfolders.
    """

    def __init__(self, qualified_path: str):
        uri = quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
        self._file_system, self._path = FileSystem.from_uri(uri)
        self._made_folders: set[str] = set()

    @classmethod
    def is_reachable(cls, qualified_path: str) -> bool:
        """Return whether the folder exists, is on a file system that Arrow supports, and is accessible."""
        try:
            folder = cls(qualified_path)
            return (
                folder._file_system.get_file_info(folder._path).type
                == FileType.Directory
            )
        except (OSError, pa.ArrowException):
            return False

    def entries(self, relative_path: str) -> list[tuple[str, int | None]]:
        """List the relative path and size of each entry in a folder, or of a single file. Size is None for folders."""
        file_infos = [self._file_system.get_file_info(self._place(relative_path))]
        if not file_infos[0].is_file:
            file_infos = self._file_system.get_file_info(
                FileSelector(self._place(relative_path))
            )
        return [
            (entry.path.removeprefix(self._place("")), entry.size)
            for entry in file_infos
        ]

    def modified(self, relative_path: str) -> int | None:
        """Return a file's modification time in Unix seconds, or None if it does not exist.

        The time is truncated to whole seconds, the precision that all storage systems support.
        """
        mtime_ns = self._file_system.get_file_info(self._place(relative_path)).mtime_ns
        return None if mtime_ns is None else mtime_ns // 10**9

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._file_system.open_input_file(self._place(relative_path))

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial data."""
        folder = self._place(relative_path).rpartition("/")[0]
        if folder not in self._made_folders:
            self._file_system.create_dir(folder)
            self._made_folders.add(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        with self._file_system.open_output_stream(temp_path) as stream:
            yield stream
        self._file_system.move(temp_path, self._place(relative_path))

    def _place(self, relative_path: str) -> str:
        return f"{self._path.rstrip('/')}/{relative_path}"

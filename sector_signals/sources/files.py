"""I/O for small control files on any file system that Spark supports. Not used for table data."""

import os
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class HadoopFiles:
    """Hadoop FileSystem wrapper that lists directories, and reads and atomically writes small UTF-8 files."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = getattr(sc._jvm, "org.apache.hadoop.fs")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def walk(self, location: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
        """Recursively list the files under a path or glob pattern, skipping hidden directories.

        Yields each file's root directory, relative path components and version (size and modification time).
        """
        fs, pattern = self._locate(location)
        for match in fs.globStatus(pattern) or ():
            root = (
                match.getPath() if match.isDirectory() else match.getPath().getParent()
            ).toString()
            stack = [((), fs.listStatus(match.getPath()))]
            while stack:
                parent_parts, statuses = stack.pop()
                for status in statuses:
                    parts = (*parent_parts, status.getPath().getName())
                    if not status.isDirectory():
                        yield root, parts, f"{status.getLen()}:{status.getModificationTime()}"
                    elif not is_hidden(parts[-1]):
                        stack.append((parts, fs.listStatus(status.getPath())))

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a location."""
        return self._locate(location)[1].toString()

    def exists(self, location: str) -> bool:
        """Return whether any file or directory matches a path or glob pattern."""
        fs, pattern = self._locate(location)
        return bool(fs.globStatus(pattern))

    def is_file(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def make_temporary(self, folder: str) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        fs, path = self._locate(folder)
        if fs.exists(path):
            raise FileExistsError(folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def discard(self, folder: str) -> None:
        """Delete a directory created by ``make_temporary`` before exit. No-op for any other directory."""
        fs, path = self._locate(folder)
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def rename(self, location: str, new_name: str) -> None:
        """Rename a file within its directory."""
        path = self._hadoop.Path(location)
        fs = path.getFileSystem(self._conf)
        target = self._hadoop.Path(path.getParent(), new_name)
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Could not rename {location} to {new_name}.")

    def read(self, location: str) -> str:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, location: str, text: str) -> bool:
        """Atomically create a file. If it already exists, leave it unchanged and return ``False``."""
        fs, target = self._locate(location)
        temp_path = self._draft(fs, target, text)
        try:
            if fs.getUri().getScheme() != "file":
                return not fs.exists(target) and fs.rename(temp_path, target)
            # A POSIX rename silently overwrites an existing target, whereas a hard link fails.
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(temp_path, False)

    def replace(self, location: str, text: str) -> None:
        """Atomically create or overwrite a file, so that readers never see a partial write."""
        fs, target = self._locate(location)
        temp_path = self._draft(fs, target, text)
        if fs.getUri().getScheme() == "file":
            os.replace(temp_path.toUri().getPath(), target.toUri().getPath())
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(
            temp_path, target, options
        )

    def _draft(self, fs: JavaObject, target: JavaObject, text: str) -> JavaObject:
        temp_path = self._hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return temp_path

    def _locate(self, location: str) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop.Path(location)
        fs = path.getFileSystem(self._conf)
        if fs.getUri().getScheme() == "file":
            # Bypass the checksum wrapper: its sidecar file cannot be replaced atomically with the main file.
            fs = fs.getRawFileSystem()
        return fs, fs.makeQualified(path)

"""Basic file operations for any file system accessible to Spark."""

from collections.abc import Iterable, Iterator
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores that implement rename as a copy but support conditional create (put-if-absent).
OBJECT_STORES = ("s3a", "gs")


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a location, such as HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))
        return path

    def folders(self, parent: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``parent``."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries(parent)
            if entry.isDirectory()
        )

    def files(self, directory: str) -> Iterator[tuple[str, int]]:
        """Recursively yield each non-hidden file's relative path and byte size. A missing directory yields nothing."""
        for entry in self._entries(directory):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from (
                    (f"{name}/{path}", size)
                    for path, size in self.files(f"{directory}/{name}")
                )
            else:
                yield name, entry.getLen()

    def measure(self, directory: str) -> list[int]:
        """Return the number of files under a directory and their total size in bytes."""
        summary = self._hadoop.getContentSummary(self._path(directory))
        return [summary.getFileCount(), summary.getLength()]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. With concurrent writers, all but one get ``FileExistsError``.

        The atomic operation itself fails if the path exists: a hard link on a local disk (where a rename
        would overwrite), a conditional create on an object store, and a rename elsewhere.
        """
        final_path = self._path(path)
        scheme = self._hadoop.getUri().getScheme()
        temp_path = self._path(final_path.getParent(), f"_{uuid4().hex}")
        try:
            self._create(final_path if scheme in OBJECT_STORES else temp_path, text)
            if scheme == "file":
                link, target = (
                    self._hadoop.pathToFile(file_path).toPath()
                    for file_path in (final_path, temp_path)
                )
                self._jvm.java.nio.file.Files.createLink(link, target)
            elif scheme not in OBJECT_STORES and not self._hadoop.rename(
                temp_path, final_path
            ):
                raise FileExistsError(path)
        except Py4JJavaError as exc:
            if self._hadoop.exists(final_path):
                raise FileExistsError(path) from exc
            raise
        finally:
            self._hadoop.delete(temp_path, False)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created."""
        self._hadoop.cancelDeleteOnExit(self._path(path))
        self._hadoop.delete(self._path(path), True)

    def _create(self, path: object, text: str) -> None:
        builder = self._hadoop.createFile(path).overwrite(False).recursive()
        stream = builder.opt("fs.option.create.conditional.overwrite", "true").build()
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _entries(self, directory: str) -> Iterable:
        return (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )

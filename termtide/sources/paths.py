"""Basic file operations using the same Hadoop file system that Spark resolves for a path."""

from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified path on storage accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def sub_folders(self) -> list[str]:
        return [
            entry.getPath().toString()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename_to(self, target: "SharedPath") -> None:
        """Move this path with a single rename. Fail if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fail if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

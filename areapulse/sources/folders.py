"""Minimal file operations for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that start with ``_`` or ``.``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others from the JVM."""
        entries = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return entries[-1].getPath().getName() if entries else None

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._path.suffix(f"/_draft-{uuid4().hex}")
        target_path = self._path.suffix(f"/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


class OwnedFolder(Folder):
    """A directory with a unique random name. Only these are ever moved or deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self.name = spark, uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def move_to(self, path: str, entry: str = "") -> None:
        """Rename the directory, or one ``entry`` in it, to a path that must not already exist."""
        target = Folder(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(
            self._path.suffix(f"/{entry}"), target._path
        ):
            raise FileExistsError(target.uri)

    def remove(self) -> None:
        self._files.delete(self._path, True)

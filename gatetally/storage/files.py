"""Small-file I/O and directory listing on any file system that Spark is configured for."""

import os

from pyspark.sql import SparkSession

from gatetally.session import generate_unique_name


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[str] = []

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as it appears in Spark's file paths."""
        return self._files.makeQualified(self._locate()).toString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries in this directory or a subdirectory."""
        if not self.has(subdir):
            return []
        entries = self._files.listStatus(self._locate(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> str:
        return self.create(name, content.encode())

    def create(self, name: str, content: bytes) -> str:
        """Create a file atomically and return its path. Never overwrites an existing file."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{generate_unique_name()}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.full_path.startswith("file:"):
            # Use a hard link because a local rename would overwrite a concurrent writer's file.
            try:
                os.link(
                    *(
                        self._files.makeQualified(p).toUri().getPath()
                        for p in (temp_path, target_path)
                    )
                )
            finally:
                self._files.delete(temp_path, False)
        elif self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def new_folder(self, prefix: str) -> str:
        """Generate and track a unique name for a directory that the caller is about to write."""
        self._made.append(name := prefix + generate_unique_name())
        return name

    def remove_if_made_here(self, name: str) -> None:
        """Delete a path only if it is, or is inside, a directory named by `new_folder`."""
        if ".." not in name and any(
            f"{name}/".startswith(f"{owned_dir}/") for owned_dir in self._made
        ):
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str = "."):
        return self._hadoop_path(f"{self.path}/{name}")

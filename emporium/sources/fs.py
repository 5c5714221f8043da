"""File-system operations through Hadoop's FileSystem API.

Going through the JVM's Hadoop client means the same code works on local
disk, HDFS and any object store the cluster has a connector for. Only
metadata passes through here (listings, renames, small marker files);
table data is always read and written by Spark's executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified: int


class HadoopFS:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(p.getFileSystem(self._conf).makeQualified(p).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def size(self, path: str) -> int:
        """Bytes of a file."""
        return int(self._fs(path).getFileStatus(self._path(path)).getLen())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_dir(self, path: str) -> list[tuple[str, bool]]:
        """(name, is_directory) of the entries directly in ``path``;
        empty when it does not exist."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        return [(str(s.getPath().getName()), bool(s.isDirectory())) for s in fs.listStatus(p)]

    def list_files(self, path: str, recursive: bool = True) -> list[FileInfo]:
        fs = self._fs(path)
        it = fs.listFiles(self._path(path), recursive)
        out = []
        while it.hasNext():
            status = it.next()
            out.append(
                FileInfo(str(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime()))
            )
        return out

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target`` (a directory rename is atomic on
        HDFS and local disks). Fails if ``target`` exists."""
        fs = self._fs(source)
        dst = self._path(target)
        if fs.exists(dst):
            raise FileExistsError(target)
        parent = dst.getParent()
        if parent is not None:
            fs.mkdirs(parent)
        if not fs.rename(self._path(source), dst):
            raise OSError(f"could not rename {source} to {target}")

    def delete(self, path: str, recursive: bool = True) -> None:
        """Delete ``path``. Callers only delete what they created themselves
        in the same run."""
        self._fs(path).delete(self._path(path), recursive)

    def write_text(self, path: str, text: str) -> None:
        fs = self._fs(path)
        stream = fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def set_modified(self, path: str, millis: int) -> None:
        """Set a file's modification time (file-stream sources take new
        files in modification-time order)."""
        self._fs(path).setTimes(self._path(path), int(millis), -1)

    def read_first_line(self, path: str) -> str | None:
        """The first line of a text file (UTF-8), without its line break;
        None for an empty file."""
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return None if line is None else str(line)
        finally:
            stream.close()

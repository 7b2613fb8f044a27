"""File-system steps of the report sinks, through Hadoop's ``FileSystem``.

Reports are written to a hidden staging folder and renamed into place once
complete, so a reader never sees a partial report under a report's name.
Only staging folders made by the same run are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STAGING = "_staging"
ROWS_MARKER = "_ROWS"


class Files:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def staging_folder(self, folder: str, name: str) -> str:
        return f"{folder.rstrip('/')}/{STAGING}/{name}-{uuid.uuid4().hex[:12]}"

    def quarantine(self, path: str, folder: str) -> str:
        """Move an incomplete report aside into the hidden staging area (it is not deleted)."""
        name = path.rstrip("/").rsplit("/", 1)[-1]
        target = self.staging_folder(folder, f"incomplete-{name}")
        self.mkdirs(target.rsplit("/", 1)[0])
        self.rename(path, target)
        return target

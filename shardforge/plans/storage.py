"""Small file-system operations through Hadoop's ``FileSystem``.

Snapshots live on any Hadoop-compatible file system (local, HDFS, object
stores). Data is written by Spark's writers; only manifests and existence
checks go through these helpers, on the driver.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES, READ_SHARE = "spark.sql.maxConcurrentOutputFileWriters", "spark.sql.files.maxPartitionBytes"
# A task holds up to this much of a file in memory, for so many files at once; it sorts rows only if it has more folders.
ROW_GROUP_BYTES, FILES_AT_ONCE = 8 << 20, 20
# Stored documents grow many times when read, and indexing them takes long. Small shares of the input fit in a task's memory
# and keep all cores busy to the end.
READ_BYTES = 16 << 20
TASK_SETTINGS = {OPEN_FILES: str(FILES_AT_ONCE), READ_SHARE: str(READ_BYTES)}
_writing: Counter = Counter()
_settings: dict[SparkSession, dict[str, str]] = {}
_lock = Lock()


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_dir(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        jvm = _jvm(spark)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary name beside ``path`` and rename it into place.

    Fails when ``path`` already exists; the rename is the commit point.
    """
    fs = _fs(spark, path)
    target = _path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    tmp = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(f"could not commit {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    return sorted(st.getPath().getName() for st in _fs(spark, path).listStatus(_path(spark, path)))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share.

    Clusters name it in ``spark.checkpoint.dir``. A local session without one
    (as in tests) gets a new temporary folder; a cluster without one is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="shardforge-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so it survives lost executors."""
    shared_folder(df.sparkSession)
    with several_open_files(df.sparkSession):
        return df.checkpoint()


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Let tasks read small shares of the input and write to several folders side by side.

    The session's own settings return after its last such job.
    """
    with _lock:
        if not _writing[spark]:
            _settings[spark] = {name: spark.conf.get(name) for name in TASK_SETTINGS}
            for name, value in TASK_SETTINGS.items():
                spark.conf.set(name, value)
        _writing[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writing[spark] -= 1
            if not _writing[spark]:
                for name, value in _settings.pop(spark).items():
                    spark.conf.set(name, value)
                del _writing[spark]


def write_folders(table: DataFrame, path: str, columns: list[str], **options: str) -> None:
    """Write ``table`` as Parquet with a folder per value of ``columns``, without sorting its rows by them first."""
    with several_open_files(table.sparkSession):
        table.write.options(**{"parquet.block.size": str(ROW_GROUP_BYTES)}, **options).partitionBy(*columns).parquet(path)

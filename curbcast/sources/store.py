"""Where jobs keep what they write, and how they write it.

Stored tables live under one root folder that every executor can reach.
The root comes from the session: ``curbcast.store.dir`` when set, else the
cluster's checkpoint folder.  Only in a local session without either does the
job choose one itself, under ``spark.sql.warehouse.dir``.  Tables of different
input datasets, and of different library versions, go to separate
sub-folders, so a stream never resumes from state an older version wrote.

Writes are reruns-safe: a table is replaced whole (or a partition at a
time), so running a job twice, or again after a stop, leaves the same rows.
The model store keeps each published run as its own version and names the
current one in a small numbered commit file written only after the version is
complete, so readers never see a half-written store, and of two publishers
that started from the same version only one can commit.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast import __version__

STORE_CONF = "curbcast.store.dir"

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate results, read from the session.

    ``spark.checkpoint.dir``, or the context's checkpoint folder.  Only when none is
    set, a folder under ``spark.sql.warehouse.dir``, and that only where driver and
    executors are one process: elsewhere it could be a disk of the driver's own.
    Nothing is changed in the session.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", _conf(spark, "spark.master") or ""):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return configured.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The folder for stored tables: ``curbcast.store.dir``, else as for intermediate results."""
    return (_conf(spark, STORE_CONF) or checkpoint_root(spark)).rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A folder name for one input dataset: its base name and a path digest."""
    norm = data_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm)) or "data"
    return f"{base}-{digest}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a stored table derived from the dataset in ``data_dir``."""
    return f"{store_root(spark)}/curbcast-{__version__}/{dataset_key(data_dir)}/{name}"


def checkpointer(spark: SparkSession):
    """A callable that materialises a DataFrame to reliable storage.

    Used to cut long lineages (iterative jobs).  Each call writes the rows as
    Parquet to a new folder under the session's checkpoint folder and reads
    them back: like ``checkpoint()`` it survives the loss of executors (a
    local checkpoint would not), but it writes columnar files that are read
    back vectorised instead of serialised row objects.
    """
    root = checkpoint_root(spark) + "/curbcast-materialized-" + uuid.uuid4().hex[:12]
    counter = [0]
    if (folders := _temporary.get()) is not None:
        folders.append(root)

    def materialise(df: DataFrame) -> DataFrame:
        counter[0] += 1
        path = f"{root}/{counter[0]:04d}"
        df.write.mode("error").parquet(path)
        return df.sparkSession.read.parquet(path)

    return materialise


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what every :func:`checkpointer` made inside the block has written.

    For jobs that have stored their result by then, with a checkpointer made outside.
    Nothing that reads the removed rows can run afterwards.
    """
    folders: list[str] = []
    token = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Replace a stored Parquet table, or with ``dynamic`` only its partitions.

    A rerun writes the same rows again rather than adding to them.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def new_version() -> str:
    """A name for a stored version; later ones sort after earlier ones."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class StaleVersionError(RuntimeError):
    """Another version was committed after the one that an update was built on."""


def _claim(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole, unless there is one of this name.

    A rename that refuses to replace a file is atomic on HDFS.  On object stores
    without such a rename, let one publisher work at a time.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    files = target.getFileSystem(settings)
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), settings)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        context.rename(draft, target, options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def latest_commit(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and version of a store's last commit; 0 and None for an empty store."""
    try:
        row = spark.read.text(f"{store}/commits").agg(F.max(F.struct(F.split("value", " ")[0].cast("long"), F.split("value", " ")[1]))).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return (row[0], row[1]) if row else (0, None)


def publish_version(spark: SparkSession, store: str, df: DataFrame, after: int | None = None) -> str:
    """Write ``df`` as a new version of a store, then commit it.

    The data goes to ``<store>/versions/version=<v>``; only after that write
    succeeds does a commit name ``v``.  Readers follow the latest commit, so the
    switch from one version to the next is atomic.  ``after`` is the number of the
    commit that ``df`` was built on, by default the latest one now.  If another
    commit has followed it, this one is refused with :class:`StaleVersionError`.
    """
    if after is None:
        after = latest_commit(spark, store)[0]
    version = new_version()
    df.write.mode("error").parquet(f"{store}/versions/version={version}")
    if not _claim(spark, f"{store}/commits/{after + 1:012d}", f"{after + 1} {version}\n"):
        raise StaleVersionError(f"{store} has changed since commit {after}")
    return version


def publish_update(spark: SparkSession, store: str, update: Callable[[DataFrame | None], DataFrame], attempts: int = 20) -> DataFrame:
    """Publish what ``update`` makes of the latest version (None in an empty store), and return it.

    If another publisher commits in the meantime, the update is made again on
    top of that version, so neither loses anything.
    """
    for attempt in range(attempts):
        number, version = latest_commit(spark, store)
        current = None if version is None else read_version(spark, store, version)
        try:
            return read_version(spark, store, publish_version(spark, store, update(current), number))
        except StaleVersionError:
            if attempt == attempts - 1:
                raise


def read_version(spark: SparkSession, store: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{store}/versions/version={version}")

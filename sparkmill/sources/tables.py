"""Parquet tables of a data folder, and versioned keyed tables.

A *versioned table* is a folder of immutable snapshots ``v=<n>-<id>/``,
each a complete Parquet copy of the table.  A snapshot counts once its
writer has published the claim file ``_claim-<n>``, which names the folder
and can be created only once; readers take the highest claimed version.
Writers never delete or overwrite: an update writes the next version, so a
failed write leaves at most an unclaimed folder that readers ignore, and of
two writers of one version the second learns that it lost.  This is how
upserts and exactly-once streaming sinks are made idempotent without a
table format library.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.session import table_path

_VERSION_DIR = re.compile(r"^v=(\d{8})-[0-9a-f]+$")
_CLAIM_FILE = re.compile(r"^_claim-(\d{8})$")


class VersionTaken(Exception):
    """Another writer has already published this version of the table."""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_run_dir`` named for this run, once its last reader is done."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Committed snapshot folders of the versioned table at ``path``.

    One listing finds them; a claim is read only where several writers left
    a folder for the same version.
    """
    base, folders, claimed = path.rstrip("/"), {}, []
    for name in list_names(spark, path):
        if m := _VERSION_DIR.match(name):
            folders.setdefault(int(m.group(1)), []).append(name)
        elif m := _CLAIM_FILE.match(name):
            claimed.append(int(m.group(1)))
    return {
        v: f"{base}/{folders[v][0] if len(folders[v]) == 1 else read_small_json(spark, f'{base}/_claim-{v:08d}')}"
        for v in claimed
    }


def _claim(spark: SparkSession, path: str, version: int, folder: str) -> bool:
    """Publish ``folder`` as ``version``; false if another writer was first.

    The claim is written under a hidden name and then moved to its own, which
    fails if that exists.  Local file systems get a hard link instead, because
    Hadoop's rename there only checks before it moves.
    """
    base = path.rstrip("/")
    draft, claim = f"{base}/.claim-{folder}", f"{base}/_claim-{version:08d}"
    write_small_json(spark, draft, folder)
    fs, source, jvm = _fs(spark, draft)
    target = jvm.org.apache.hadoop.fs.Path(claim)
    gateway = spark.sparkContext._gateway
    try:
        if fs.getUri().getScheme() == "file":
            local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, source)]
            jvm.java.nio.file.Files.createLink(*local)
            fs.delete(source, False)
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
            no_overwrite = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            context.rename(fs.makeQualified(source), fs.makeQualified(target), no_overwrite)
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        return False
    return True


def latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    top = max(versions)
    return top, versions[top]


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed snapshot, or ``None`` for an empty table."""
    latest = latest_version(spark, path)
    if latest is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest[1])


def commit_version(
    df: DataFrame,
    path: str,
    version: int,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    exclusive: bool = False,
) -> str:
    """Write ``df`` as snapshot ``version`` of the table at ``path``.

    Returns the snapshot folder.  If ``version`` is already committed the
    write is skipped, which makes replays of the same step harmless; with
    ``exclusive``, for writers whose rows differ, it raises ``VersionTaken``.
    ``fmt='text'`` writes a single string column as text lines.
    """
    spark = df.sparkSession
    existing = committed_versions(spark, path).get(version)
    if existing is not None:
        if exclusive:
            raise VersionTaken(f"{path} version {version}")
        return existing
    folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
    target = f"{path.rstrip('/')}/{folder}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    if _claim(spark, path, version, folder):
        return target
    if exclusive:
        raise VersionTaken(f"{path} version {version}")
    return committed_versions(spark, path)[version]


def next_version(spark: SparkSession, path: str) -> int:
    """The number the next snapshot of the table at ``path`` gets."""
    latest = latest_version(spark, path)
    return 1 if latest is None else latest[0] + 1


class ChangeLog:
    """A keyed table kept as an append-only log of changes.

    ``<path>/changes`` holds one part per batch: the rows of the keys that
    batch changed, tagged with ``batch_id``.  The table is the latest logged
    row of every key.  ``<path>/compacted`` holds snapshots of that view,
    taken every ``compact_every`` batches, so a read starts from the newest
    snapshot instead of from the first change.  Writing a batch costs the
    size of its changes, not of the table; a batch committed twice (a
    replay) is logged once.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, compact_every: int = 10):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    @property
    def _changes(self) -> str:
        return self.path + "/changes"

    @property
    def _compacted(self) -> str:
        return self.path + "/compacted"

    def _logged_schema(self) -> str:
        return self.schema + ", batch_id bigint"

    def append(self, batch: DataFrame, batch_id: int, exclusive: bool = False) -> None:
        """Log the changed rows of micro-batch ``batch_id`` (once).

        With ``exclusive``, raise ``VersionTaken`` if that batch is logged already.
        """
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        commit_version(tagged, self._changes, batch_id + 1, exclusive=exclusive)
        if (batch_id + 1) % self.compact_every == 0:
            commit_version(self.view(as_of=batch_id + 1, tagged=True), self._compacted, batch_id + 1)

    def view(self, as_of: int | None = None, tagged: bool = False) -> DataFrame:
        """The latest logged row of every key (up to part ``as_of``)."""
        spark = self.spark
        snapshots = [v for v in committed_versions(spark, self._compacted) if as_of is None or v <= as_of]
        base_version = max(snapshots) if snapshots else 0
        if snapshots:
            base = spark.read.schema(self._logged_schema()).parquet(committed_versions(spark, self._compacted)[base_version])
        else:
            base = spark.createDataFrame([], self._logged_schema())
        newer = [
            folder
            for v, folder in committed_versions(spark, self._changes).items()
            if v > base_version and (as_of is None or v <= as_of)
        ]
        rows = base
        if newer:
            rows = base.unionByName(spark.read.schema(self._logged_schema()).parquet(*newer))
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v")
        )
        out = latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch_id"]])
        return out if tagged else out.drop("batch_id")


    def last_batch(self) -> int | None:
        """The id of the newest logged batch, or ``None`` for an empty log."""
        parts = committed_versions(self.spark, self._changes)
        return max(parts) - 1 if parts else None


def write_small_json(spark: SparkSession, path: str, payload) -> None:
    """Write a small JSON document (driver-side state such as k centroids)
    to ``path`` on the shared file system.

    The text goes to a hidden temporary name first and is renamed into
    place, so a reader never sees half a file.
    """
    import json

    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), "." + target.getName() + "." + uuid.uuid4().hex[:8])
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_small_json(spark: SparkSession, path: str):
    """Read a document written by ``write_small_json``."""
    import json

    fs, target, jvm = _fs(spark, path)
    stream = fs.open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "\n".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return json.loads(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of the folder ``path`` (empty if it is missing)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_as_of(spark: SparkSession, path: str, version: int, schema: str) -> DataFrame:
    """The newest committed snapshot with number ``<= version`` (an empty
    frame of ``schema`` if there is none).

    A replayed step reads the same input it read the first time, even if
    it had already committed its own output before a failure.
    """
    versions = [v for v in committed_versions(spark, path) if v <= version]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed_versions(spark, path)[max(versions)])

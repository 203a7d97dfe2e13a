"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

import functools
import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import sparkmill
from sparkmill.session import new_run_dir, table_path

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, once per application; Spark ships and keeps the file."""
    application = spark.sparkContext.applicationId
    if application not in _sent_to:
        package = os.path.dirname(os.path.abspath(sparkmill.__file__))
        folder = tempfile.mkdtemp(prefix="sparkmill-package-")
        archive = shutil.make_archive(os.path.join(folder, "sparkmill"), "zip", os.path.dirname(package), os.path.basename(package))
        spark.sparkContext.addPyFile(archive)
        _sent_to.add(application)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, with the executors ready for this package's functions."""
    send_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


#: Step tables of the operators that are running and their folders, innermost last.
_steps: list[list[tuple[DataFrame, str]]] = []


def _write(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it again.

    This cuts the lineage: a lost executor costs the rerun of single tasks,
    and all readers see one fixed version of the rows, even where a second
    evaluation could order or partition them differently.
    """
    table, path = _write(df, job)
    if _steps:
        _steps[-1].append((table, path))
    return table


def _delete(df: DataFrame, paths: list[str]) -> None:
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)


def discard(table: DataFrame) -> None:
    """Delete a step table of the running operator that no later step reads."""
    for step in _steps[-1]:
        if step[0] is table:
            _steps[-1].remove(step)
            _delete(table, [step[1]])
            return
    raise ValueError("not a step table of the running operator")


def finished(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write an operator's result, then delete the step tables that it wrote on the way."""

    @functools.wraps(operator)
    def run(*args, **options) -> DataFrame:
        _steps.append([])
        try:
            result, path = _write(operator(*args, **options), operator.__name__)
        finally:
            steps = _steps.pop()
        _delete(result, [folder for _, folder in steps])
        if _steps:
            _steps[-1].append((result, path))
        return result

    return run


def split_by_keys(rows: DataFrame, keys: DataFrame, *names: str) -> tuple[DataFrame, DataFrame]:
    """The rows that may equal a row of ``keys`` in the columns ``names``, and those that surely do not.

    Rows that carry long texts need no shuffle where they match nothing.  Every
    key sets one of eight bits that there are for it, so about one row in nine
    passes by chance.  The bits go to all executors, in one number for 64 of
    them: a few bytes for each key.  ``keys`` is read twice.
    """
    slots = max(8 * keys.count(), 1 << 12)

    def place(table: DataFrame) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(*[table[name] for name in names]), F.lit(slots))
        return F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")

    word, bit = place(keys)
    bits = keys.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    word, bit = place(rows)
    met = rows.join(F.broadcast(bits), word == bits["word"], "left")
    hit = F.coalesce(F.getbit(bits["bits"], bit) == 1, F.lit(False))
    columns = [rows[name] for name in rows.columns]
    return met.filter(hit).select(columns), met.filter(~hit).select(columns)


def without_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose value in the column ``name`` is not among ``keys``, most of them without a shuffle."""
    likely, others = split_by_keys(rows, keys, name)
    return others.unionByName(likely.join(keys, name, "left_anti").select(rows.columns))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; a text without other characters takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def set_aside(docs: DataFrame, names: set[str]) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns of the given names renamed, and the old names by the new ones."""
    taken, moved = {c.lower() for c in docs.columns} | names, {}
    for column in docs.columns:
        if column.lower() in names:
            free = column + "_"
            while free.lower() in taken:
                free += "_"
            taken.add(free.lower())
            moved[column] = free
    return docs.withColumnsRenamed(moved), {new: old for old, new in moved.items()}


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their key.

    Labels that are null or belong to no document are left out; of repeated
    labels of one document, the smallest counts.
    """
    wanted = labels.filter(labels[key].isNotNull() & labels[label].isin(0, 1)).groupBy(key).agg(F.min(label).alias("label"))
    # The limit bounds this side, so it is safe to broadcast.
    wanted = wanted.orderBy(F.xxhash64(key), key).limit(rows)
    return docs.select(docs[key], docs[text].alias("text")).join(F.broadcast(wanted), key).select("text", F.col("label").cast("int").alias("label"))

"""CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV at ``path``; column types come from ``schema`` or are
    inferred from the values (one extra pass over the data).

    LF and CR LF line ends are both accepted.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV without quoting, one file per task.

    Values are written as they are; the caller guarantees they contain no
    separator.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("lineSep", line_sep)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .csv(path)
    )

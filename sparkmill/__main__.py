"""Run one job from the command line.

    python -m sparkmill <job> <data_dir> [--out PATH] [--rows N]

``<job>`` is ``<module>.<function>`` of ``sparkmill.plans`` (for example
``words.top_words``) or just the function name when it is unique.  The
result is shown, or written as Parquet to ``--out`` (which must not exist).
Settings such as ``spark.checkpoint.dir`` come from ``spark-submit`` or
``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sparkmill.plans import connections, movies, numbers, points, ratings, words

MODULES = {"words": words, "numbers": numbers, "points": points, "ratings": ratings, "movies": movies, "connections": connections}


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` job, by ``module.name``."""
    found = {}
    for mod_name, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{mod_name}.{name}"] = fn
    return found


def resolve(job: str):
    table = jobs()
    if job in table:
        return table[job]
    matches = [key for key in table if key.split(".", 1)[1] == job]
    if len(matches) == 1:
        return table[matches[0]]
    raise SystemExit(f"unknown or ambiguous job {job!r}; choose one of: {', '.join(sorted(table))}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkmill", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    session = spark or SparkSession.builder.appName(f"sparkmill {args.job}").getOrCreate()
    result = fn(session, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

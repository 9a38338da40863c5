"""Run a job from the command line, for example under spark-submit.

    spark-submit --py-files perrong.zip perrong/__main__.py board_summary \
        --root hdfs:///data/transit --param stop_id=740098000 --out hdfs:///reports/summary

Jobs are the functions of the ``perrong.plans`` modules that take
``(spark, root, ...)``; ``--param name=value`` passes keyword parameters
(values are read as JSON when possible, else as text).  The result is
written as Parquet to ``--out``, or its first rows are printed with
``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import perrong.plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the ``perrong.plans`` modules, by function name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for info in pkgutil.iter_modules(perrong.plans.__path__):
        module = importlib.import_module(f"perrong.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="perrong", description="Run a perrong job.")
    parser.add_argument("job", help="job name, for example current_board")
    parser.add_argument("--root", required=True, help="folder holding the tables")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(table))}")
    params = dict(p.split("=", 1) for p in args.param)
    session = spark or SparkSession.builder.appName(f"perrong-{args.job}").getOrCreate()
    result = table[args.job](session, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return result

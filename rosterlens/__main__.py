"""Run one job by name: ``python -m rosterlens <job> <table folder> [key=value ...]``.

The result is written as Parquet to ``--out`` when given, otherwise its
first rows are shown.  Parameters are passed as ``key=value``; a value with
commas becomes a list.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rosterlens import jobs


def _value(text: str):
    if "," in text:
        return [v.strip() for v in text.split(",") if v.strip()]
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="rosterlens", description=__doc__)
    parser.add_argument("job", choices=names)
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("params", nargs="*", help="key=value parameters of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"rosterlens-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()

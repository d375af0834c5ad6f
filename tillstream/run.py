"""Run one named job over a folder of tables and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=<shared folder> -m tillstream.run \\
        sales_per_category s3a://shop/tables s3a://shop/reports/sales_per_category

or, locally, ``python -m tillstream.run JOB DATA_FOLDER OUTPUT_FOLDER [--master local[8]]``.
Jobs are the functions of :mod:`tillstream.plans` that take (session, data folder).
"""

from __future__ import annotations

import argparse
import inspect

from tillstream.plans import delivery, insights, ledger, streams, tables, topic

_MODULES = (ledger, insights, topic, tables, delivery, streams)


def jobs() -> dict:
    """Every job of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    from tillstream.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    jobs()[args.job](spark, args.data_folder).write.mode("errorifexists").parquet(args.output_folder)


if __name__ == "__main__":
    main()

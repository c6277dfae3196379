"""Command line: run the report, or one analysis, on a folder of raw tables.

    python -m regimeflow report --data-dir DIR --out-dir OUT
    python -m regimeflow run NAME --data-dir DIR [--out PATH] [--show N]
    python -m regimeflow list
"""

from __future__ import annotations

import argparse
import inspect

from regimeflow import jobs
from regimeflow.plans import report
from regimeflow.session import build_session
from regimeflow.sources import tables


def _analyses() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="regimeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write the result tables and findings")
    rep.add_argument("--data-dir", required=True)
    rep.add_argument("--out-dir", required=True)
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_analyses()):
            print(name)
        return
    spark = build_session()
    if args.command == "report":
        counts = report.full_report_run(
            spark,
            tables.read_fear_greed(spark, args.data_dir),
            tables.read_trade_fills(spark, args.data_dir),
            args.out_dir,
        )
        counts.show(truncate=False)
        return
    df = _analyses()[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run the medallion refresh or one report.

    python -m stridelake refresh --landing DIR --countries CSV --warehouse DIR
    python -m stridelake report NAME --tables DIR [--out DIR] [--show N]
    python -m stridelake reports

``refresh`` loads new landed files and rebuilds the gold layer, printing the
table sizes.  ``report`` runs one report over a folder of landed-data tables
and writes it as Parquet to ``--out`` (replacing it) or prints ``--show`` rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stridelake.plans import medallion, reports
from stridelake.session import build_session


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ == reports.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stridelake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="load new landed files and rebuild the gold layer")
    run.add_argument("--landing", required=True)
    run.add_argument("--countries", required=True)
    run.add_argument("--warehouse", required=True)
    rep = sub.add_parser("report", help="run one report over a folder of landed-data tables")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    sub.add_parser("reports", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(report_names()))
        return 0
    spark = build_session()
    if args.command == "refresh":
        sizes = medallion.refresh(spark, args.landing, args.countries, medallion.Warehouse(args.warehouse))
        sizes.show(len(medallion.TABLES), truncate=False)
    else:
        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

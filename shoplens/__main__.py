"""Command line: load the warehouse, run reports, chart tables or the nightly batch.

    python -m shoplens report tier_spend_rank --data /warehouse --show 20
    spark-submit --py-files shoplens.zip shoplens/__main__.py \
        report monthly_sales_trend --data /warehouse --out /out/trend
    python -m shoplens nightly --data /warehouse --exports /exports --reports /reports \
        --out /out/nightly
    python -m shoplens load --exports /exports --location /warehouse/gold
    python -m shoplens report monthly_sales_trend --data gold --location /warehouse/gold --show 20
    python -m shoplens store-reports --location /warehouse/gold
    python -m shoplens charts --reports /reports --data /warehouse --out /out/charts

``--data`` is a folder, or the name of a database that ``load`` filled; its
``--location`` is needed where the catalog does not outlive a session. ``--exports`` is a folder with one CSV export folder per star table
(``dim_customers``, ``dim_products``, ``fact_sales``).
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import jobs
from shoplens.plans.charts import build_charts
from shoplens.plans.refresh import nightly_refresh
from shoplens.plans.stored_reports import warehouse_reports
from shoplens.session import build_session
from shoplens.sources.sinks import save
from shoplens.sources.tables import read_table
from shoplens.sources.warehouse import STAR_SCHEMA, open_warehouse, warehouse_build


def report_names() -> list[str]:
    """Every job of :mod:`shoplens.plans.jobs` that takes (spark, data_dir)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation in ("DataFrame", jobs.DataFrame)
        if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--data", required=True, help="folder with one Parquet dataset per table, or a database")
    rep.add_argument("--location", help="folder of that database")
    rep.add_argument("--out", help="write the result here (Parquet folder or table name)")
    rep.add_argument("--show", type=int, default=0, help="print this many rows")
    night = sub.add_parser("nightly", help="load, clean and write every report")
    night.add_argument("--data", required=True)
    night.add_argument("--exports", required=True)
    night.add_argument("--reports", required=True)
    night.add_argument("--out", required=True)
    night.add_argument("--db", default="gold")
    night.add_argument("--parallel", type=int, default=4)
    load = sub.add_parser("load", help="load the warehouse from CSV exports")
    load.add_argument("--exports", required=True)
    stored = sub.add_parser("store-reports", help="store the sales reports in the warehouse")
    for command in (load, stored):
        command.add_argument("--db", default="gold")
        command.add_argument("--location", help="folder of the database")
    charts = sub.add_parser("charts", help="turn report files into chart tables")
    charts.add_argument("--reports", required=True, help="folder of exported report files")
    charts.add_argument("--data", required=True, help="folder that holds the palette")
    charts.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        if args.location:
            open_warehouse(spark, args.data, args.location)
        result = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            result = save(result, args.out)
        if args.show:
            result.show(args.show, truncate=False)
    elif args.command == "store-reports":
        warehouse_reports(spark, args.db, args.location).show(truncate=False)
    elif args.command == "charts":
        build_charts(spark, args.reports, read_table(spark, args.data, "palette"), args.out)
    else:
        exports = {name: f"{args.exports.rstrip('/')}/{name}" for name in STAR_SCHEMA}
        if args.command == "load":
            warehouse_build(spark, exports, args.db, args.location).show(truncate=False)
            return
        nightly_refresh(spark, args.data, exports, args.reports, args.out, args.db,
                        parallel=args.parallel).show(truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run the warehouse from a delivery.

    python -m sluice refresh --lines /data/delivery --warehouse /shared/warehouse
    python -m sluice load-files --files /data/delivery --warehouse /shared/warehouse
    python -m sluice checks --tables /data/raw

``--lines`` and ``--tables`` name a folder of Parquet tables
(``extract_lines.parquet``, ``crm_cust_info.parquet`` ...); ``--files`` names
a folder holding ``source_crm/*.csv`` and ``source_erp/*.csv``.  Reports
are printed as tables.  Run under ``spark-submit`` on a cluster; locally a
session with all cores is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("sluice")
    try:
        from pyspark import SparkContext

        if SparkContext._active_spark_context is None:
            builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    except ImportError:
        pass
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument(
        "--checkpoint-dir",
        help="shared folder for checkpoints, used only when the session names none "
        "(default: <warehouse>/_checkpoints)",
    )
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw, cleansed and star layers from extract lines")
    refresh.add_argument("--lines", required=True)
    refresh.add_argument("--warehouse", required=True)
    files = sub.add_parser("load-files", help="raw layer from extract CSV files")
    files.add_argument("--files", required=True)
    files.add_argument("--warehouse", required=True)
    suite = sub.add_parser("checks", help="data-quality check suite over raw tables")
    suite.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if not spark.sparkContext.getCheckpointDir():
        folder = args.checkpoint_dir or (
            f"{args.warehouse.rstrip('/')}/_checkpoints" if getattr(args, "warehouse", None) else None
        )
        if folder is None:
            parser.error("the session names no checkpoint folder; pass --checkpoint-dir")
        spark.sparkContext.setCheckpointDir(folder)
    from sluice.plans import checks, loads
    from sluice.sources.tables import read_lines
    from sluice.sources.warehouse import Warehouse

    if args.command == "refresh":
        loads.refresh(Warehouse(spark, args.warehouse), read_lines(spark, args.lines)).show(truncate=False)
    elif args.command == "load-files":
        results = loads.load_bronze_files(Warehouse(spark, args.warehouse), args.files)
        loads.files_report(spark, results).show(truncate=False)
    else:
        checks.quality_check_suite(spark, args.tables).orderBy("check_name").show(50, truncate=False)


if __name__ == "__main__":
    main()

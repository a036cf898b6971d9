"""Run the file and table jobs from the command line (or through ``spark-submit``).

    python -m batchlens traffic-report LOG_DIR REPORT_PATH REJECTS_PATH
    python -m batchlens index INPUT_DIR OUTPUT_PATH [--style braces|tuple|spaced|map]
    python -m batchlens copy SRC DST [-m TASKS] [-i] [--outcomes PATH] [--report PATH]
    python -m batchlens compact TABLE [--files N] [--partition COL=VALUE]

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); ``spark.checkpoint.dir`` should name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchlens", description="Batch analytics and dataset upkeep jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    report = jobs.add_parser("traffic-report", help="total a folder of traffic logs per phone into one report file")
    report.add_argument("input_dir")
    report.add_argument("output_path")
    report.add_argument("rejects_path")

    index = jobs.add_parser("index", help="build an inverted index of a folder of text files")
    index.add_argument("input_dir")
    index.add_argument("output_path")
    index.add_argument("--style", choices=["braces", "tuple", "spaced", "map"], default="braces")

    copy = jobs.add_parser("copy", help="copy a file tree in parallel tasks")
    copy.add_argument("src")
    copy.add_argument("dst")
    copy.add_argument("-m", "--max-concurrency", type=int, default=None)
    copy.add_argument("-i", "--ignore-failures", action="store_true")
    copy.add_argument("--outcomes", default=None, help="where to store the outcome table")
    copy.add_argument("--report", default=None, help="where to write one report line per file, as text")

    compact = jobs.add_parser("compact", help="rewrite a table made of many small files")
    compact.add_argument("table")
    compact.add_argument("--files", type=int, default=None, help="file count; from the size at 128 MiB per file when absent")
    compact.add_argument("--partition", default=None, help="compact only this partition, as COL=VALUE")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"batchlens-{args.job}").getOrCreate()
    if args.job == "traffic-report":
        from batchlens.plans.traffic import traffic_report_job

        rows = traffic_report_job(spark, args.input_dir, args.output_path, args.rejects_path).count()
        print(f"{rows} phones written to {args.output_path}")
    elif args.job == "index":
        from batchlens.plans.text_index import index_job

        index_job(spark, args.input_dir, args.style, args.output_path)
        print(f"index written to {args.output_path}")
    elif args.job == "copy":
        from batchlens.plans.transfer import copy_report_lines, copy_tree
        from batchlens.sources import write_text

        outcomes = copy_tree(spark, args.src, args.dst, args.max_concurrency, args.ignore_failures, args.outcomes)
        lines, copied = copy_report_lines(outcomes, args.src, args.dst)
        if args.report:
            write_text(lines.orderBy("rel_path").select("line"), args.report)
        print(f"{copied} files copied")
    elif args.job == "compact":
        from batchlens.operators import layout as L

        if args.partition:
            col, value = args.partition.split("=", 1)
            typed = spark.table(args.table).schema[col].dataType.simpleString()
            literal = spark.range(1).selectExpr(f"CAST('{value}' AS {typed}) AS v").first().v
            L.compact_partition(spark, args.table, {col: literal}, args.files or 1)
            print(f"compacted {args.table} partition {args.partition}")
        else:
            files = args.files or L.auto_file_count(L.data_bytes(spark.table(args.table)))
            before, after = L.compact_table(spark, args.table, files)
            print(f"{args.table}: {before} files before, {after} after")
    return 0


if __name__ == "__main__":
    sys.exit(main())

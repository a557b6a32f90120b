"""Read delivered extract files (comma-separated text) as extract lines.

The text source splits large files across tasks.  Each line's position in
its file is recovered without sorting a file in one task: rows of one
split arrive in file order, so ``monotonically_increasing_id`` counts them
within the split; a small aggregate gives each split's line count, a
running total per file gives each split's first line number, and a join
with that one-row-per-split table numbers every line.

Only a line feed ends a line.  A carriage return before it stays in the text,
where parsing drops it, and so does one inside a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def lines_from_files(spark: SparkSession, source_dir: str, pattern: str = "*/*.csv") -> DataFrame:
    """Extract lines ``(line_id, source_file, line_no, line)`` of the files under ``source_dir``.

    ``source_file`` is the path relative to ``source_dir``, such as
    ``source_crm/cust_info.csv``.  ``line_no`` starts at 1 in each file.
    """
    root = source_dir.rstrip("/")
    text = spark.read.text(f"{root}/{pattern}", lineSep="\n")
    rows = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path", "_block", "_first_mid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = rows.join(starts, ["_path", "_block"])
    # The pattern matches two path levels, so the last two components are
    # the path relative to source_dir.
    relative = F.regexp_extract(F.col("_path"), r"([^/]+/[^/]+)$", 1)
    return numbered.select(
        F.col("_mid").alias("line_id"),
        relative.alias("source_file"),
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + 1).cast("int").alias("line_no"),
        "line",
    )


def count_files(spark: SparkSession, pattern: str) -> int:
    """Files that match a path pattern, empty ones included."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return len(found or [])

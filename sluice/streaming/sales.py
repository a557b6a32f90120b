"""Structured Streaming over delivered extract lines.

The streams read the same line source:

* :func:`start_bronze_sales` parses sales lines into the raw sales table
  and quarantines rejected lines.  Each output is a Parquet file sink,
  whose commit log gives exactly-once output across restarts.
* :func:`start_daily_sales` keeps cleansed sales totals per order date.
  No watermark: a late line for an old date updates that date's totals.
  State holds one row per order date, bounded by the calendar.
* :func:`start_load_counts` keeps read, accepted and rejected line counts
  per delivered file (one state row per file).
* :func:`start_sales_with_customer` stores sales lines and customer records as
  they arrive.  A line is completed by the newest record of its customer,
  whichever of the two came first.

The aggregating streams run in complete mode and publish each micro-batch
through a staged table replace, so a replayed batch rewrites the same
result.  Progress lives in a checkpoint folder under the shared folder;
restarting a stream on the same folder resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans import silver as S
from sluice.schemas import CUSTOMERS, EXTRACT_LINES, SALES
from sluice.sources.extracts import (
    MAX_REJECTS_PER_FILE,
    extract_of_file,
    lines_of,
    parse_extract,
    parsed_lines,
    reject_reason_any,
    rejected_lines,
    with_fields,
)
from sluice.sources.tables import read_raw
from sluice.sources.warehouse import Warehouse, shared_folder


def line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Extract lines arriving as Parquet files, as a stream.

    ``path`` is a folder that files arrive in, one file, or a pattern that
    matches files or folders of part files.
    """
    reader = spark.readStream.schema(EXTRACT_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def delivered_lines(spark: SparkSession, folder: str, name: str = "extract_lines") -> DataFrame:
    """A table of delivered lines in ``folder`` as a stream, whether one file or a folder of parts."""
    return line_stream(spark, f"{folder.rstrip('/')}/{name}*.parquet")


def stream_home(spark: SparkSession, name: str, folder: str) -> str:
    """Sink and checkpoint folder of one stream over one source folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/sluice-streams/{name}-{tag}"


def start_bronze_sales(lines: DataFrame, home: str, available_now: bool = True) -> list[StreamingQuery]:
    """Accepted sales rows to ``home/rows``; rejected lines to ``home/rejects``."""
    rows = parse_extract(lines, SALES)
    rejects = rejected_lines(lines, SALES)
    queries = []
    for name, df in (("rows", rows), ("rejects", rejects)):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{home}/_checkpoints/{name}")
            .queryName(f"bronze_sales_{name}_{home.rsplit('-', 1)[-1]}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start(f"{home}/{name}"))
    return queries


def _publish_each_batch(wh: Warehouse, layer: str, name: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(batch, layer, name)

    return publish


def start_daily_sales(lines: DataFrame, wh: Warehouse, home: str, available_now: bool = True) -> StreamingQuery:
    """Cleansed sales totals per order date, updated as lines arrive."""
    cleansed = S.cleanse_sales(parse_extract(lines, SALES))
    totals = (
        cleansed.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("sls_sales").cast("long")).alias("total_sales"),
            F.sum(F.col("sls_quantity").cast("long")).alias("total_quantity"),
        )
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{home}/_checkpoints/daily")
        .foreachBatch(_publish_each_batch(wh, "streams", "daily_sales"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_load_counts(lines: DataFrame, wh: Warehouse, home: str, available_now: bool = True) -> StreamingQuery:
    """Per delivered file: data lines read, accepted and rejected; a file with only a header has none."""
    data = F.col("line_no") != 1
    known = with_fields(lines).where(extract_of_file().isNotNull())
    flagged = known.select("source_file", data.alias("_data"), (data & reject_reason_any().isNotNull()).alias("_rejected"))
    counts = flagged.groupBy("source_file").agg(
        F.count(F.when(F.col("_data"), 1)).alias("n_lines"),
        F.count(F.when(F.col("_rejected"), 1)).alias("n_rejected"),
    )
    out = counts.select(
        "source_file",
        "n_lines",
        (F.col("n_lines") - F.col("n_rejected")).alias("n_accepted"),
        "n_rejected",
        (F.col("n_rejected") > MAX_REJECTS_PER_FILE).alias("over_limit"),
    )
    writer = (
        out.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{home}/_checkpoints/counts")
        .foreachBatch(_publish_each_batch(wh, "streams", "load_counts"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: The layer that holds streamed lines.
STREAMED = "streamed"

#: What tells a delivered line from all others.
LINE = ["source_file", "line_no", "line"]


def store_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Add the lines of a micro-batch that aren't stored yet, parsed, to the sales and customer lines.

    Both tables change in one switch.  A batch that is run again after a stop,
    or a file delivered twice, finds its lines stored and adds nothing.
    """
    with wh.together():
        for extract in (SALES, CUSTOMERS):
            lines = lines_of(batch, extract).dropDuplicates(LINE)
            new = lines.join(wh.read(STREAMED, extract.table).select(*LINE), LINE, "left_anti")
            wh.add(parsed_lines(new, extract), STREAMED, extract.table)


def start_sales_with_customer(
    lines: DataFrame, wh: Warehouse, home: str, available_now: bool = True
) -> StreamingQuery:
    """Store sales lines and customer records as they arrive, for :func:`sales_with_customer` to match."""
    for extract in (SALES, CUSTOMERS):
        if not wh.exists(STREAMED, extract.table):
            empty = wh.spark.createDataFrame([], EXTRACT_LINES)
            wh.replace(parsed_lines(empty, extract), STREAMED, extract.table)
    writer = lines.writeStream.option("checkpointLocation", f"{home}/_checkpoints/lines").foreachBatch(
        lambda batch, batch_id: store_batch(wh, batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """Streamed sales and customer lines that were rejected, with file, line number and reason."""
    parts = [wh.read(STREAMED, extract.table).select("line_id", *LINE, "reason") for extract in (SALES, CUSTOMERS)]
    return parts[0].unionByName(parts[1]).where(F.col("reason").isNotNull())


def sales_with_customer(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """All streamed sales lines, cleansed, with the number of their customer.

    ``customers`` are the raw records known before the stream.  Of these and
    the streamed ones the newest of each id counts, so a record that comes late
    completes, or corrects, every line of its customer stored so far.
    """
    accepted = lambda extract: wh.read(STREAMED, extract.table).where(F.col("reason").isNull()).select(*extract.names)
    newest = S.cleanse_customers(customers.select(*CUSTOMERS.names).unionByName(accepted(CUSTOMERS)))
    numbers = newest.select("cst_id", F.col("cst_key").alias("customer_number"))
    sales = S.cleanse_sales(accepted(SALES))
    joined = sales.join(numbers, F.col("sls_cust_id") == F.col("cst_id"), "left")
    columns = sales.columns
    return joined.select(*columns[:3], "customer_number", *columns[3:])


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# -- folder-level queries: run to the end of the available lines ---------------


def stream_bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows ingested from the folder's extract lines as a stream."""
    home = stream_home(spark, "bronze-sales", folder)
    _finish(start_bronze_sales(delivered_lines(spark, folder), home))
    return spark.read.schema(SALES.schema).parquet(f"{home}/rows")


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales totals per order date, maintained by a stream over the folder's lines."""
    home = stream_home(spark, "daily-sales", folder)
    wh = Warehouse(spark, home)
    _finish([start_daily_sales(delivered_lines(spark, folder), wh, home)])
    return wh.read("streams", "daily_sales")


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file line counts, maintained by a stream over the folder's lines."""
    home = stream_home(spark, "load-counts", folder)
    wh = Warehouse(spark, home)
    _finish([start_load_counts(delivered_lines(spark, folder), wh, home)])
    return wh.read("streams", "load_counts")


def stream_sales_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines of two deliveries, streamed together, with their customers' numbers."""
    home = stream_home(spark, "sales-with-customer", folder)
    wh = Warehouse(spark, home)
    lines = delivered_lines(spark, folder).unionByName(delivered_lines(spark, folder, "next_extract_lines"))
    _finish([start_sales_with_customer(lines, wh, home)])
    return sales_with_customer(wh, read_raw(spark, folder, CUSTOMERS.table))

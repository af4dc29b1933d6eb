"""Streaming merge of arriving readings into one current row per meter and reading time.

Readings arrive late and more than once. Each micro-batch is reduced to one
partial row per (meter, reading time): the earliest delivered copy, the
copy count and the latest arrival. Partial rows are written per batch id
(overwriting on replay), and the current table combines all of them with
the same associative reduction. Because the reduction does not depend on
how rows were split into batches, a rerun, a replayed batch after a crash,
or a stop and restart mid-stream all give the same table; late rows, however
late, are merged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.expressions import local_ts, nan_to_null
from helioframe.session import run_folder
from helioframe.sources.ingest import RAW_READINGS_SCHEMA
from helioframe.sources.results_log import path_exists
from helioframe.sources.tables import DOUBLE_MEASUREMENTS, table

KEY = ["meter_id", "ts"]
KEPT = ["reading_id", "source_name", "site_id", "ghi", "output_power"]
CURRENT_SCHEMA = ("meter_id long, ts timestamp, reading_id long, source_name string, site_id long, ghi long, "
                  "output_power double, n_copies long, last_ingested_at timestamp")
FIRST_DELIVERED = ["ingested_at", "reading_id"]


def partial_merge(rows: DataFrame) -> DataFrame:
    """One row per key: the first delivered copy, copy count and latest arrival.

    Works on raw rows (with ``ingested_at``) and on earlier partial rows
    alike, so batches and their combination use one reduction.
    """
    if "n_copies" not in rows.columns:
        rows = rows.withColumns({"n_copies": F.lit(1).cast("long"),
                                 "last_ingested_at": F.col("ingested_at")})
    order = F.struct(*[F.col(c) for c in FIRST_DELIVERED])
    kept = F.struct(*[F.col(c) for c in KEPT + ["ingested_at"]])
    merged = rows.groupBy(*KEY).agg(F.min_by(kept, order).alias("_k"),
                                    F.sum("n_copies").alias("n_copies"),
                                    F.max("last_ingested_at").alias("last_ingested_at"))
    return merged.select(*KEY, *[F.col(f"_k.{c}").alias(c) for c in KEPT + ["ingested_at"]],
                         "n_copies", "last_ingested_at")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: all committed batch outputs reduced once more."""
    if not path_exists(spark, f"{target}/batches"):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    merged = partial_merge(spark.read.parquet(f"{target}/batches"))
    return merged.select("meter_id", "ts", "reading_id", "source_name", "site_id", "ghi", "output_power",
                         "n_copies", "last_ingested_at")


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial_merge(batch).write.mode("overwrite").parquet(f"{target}/batches/batch_id={batch_id}")
    return write


def readings_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Readings of a file, or of all files of a folder, as a stream, typed and keyed by reading time."""
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(path)
    return rows.withColumns({c: nan_to_null(c) for c in DOUBLE_MEASUREMENTS}).withColumn("ts", local_ts())


def run_upsert(spark: SparkSession, stream: DataFrame, target: str) -> DataFrame:
    """Processes everything available into ``target`` and returns the current table.

    Progress is checkpointed under the target; calling again after a stop
    resumes with the files not yet committed.
    """
    query = (stream.writeStream.foreachBatch(_write_batch(target))
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(spark, target)


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the readings table, read as a stream, into a fresh current table."""
    stream = readings_stream(spark, f"{data_dir}/meter_readings.parquet")
    return run_upsert(spark, stream, run_folder(spark, "readings_current"))


def output_by_region(current: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Total output per region and UTC instant, and the readings whose site is unknown.

    ``current`` has one reading per meter and local time; sites tell how far their clock is ahead
    of UTC. Regions count as they are written; sites without one are 'unassigned'.
    """
    sites = sites.select("site_id", "utc_offset_hours", F.coalesce("region", F.lit("unassigned")).alias("region"), F.lit(True).alias("is_known"))
    rows = current.filter("ts is not null").join(sites, "site_id", "left")
    utc = F.expr("cast(convert_timezone('UTC', current_timezone(), ts - make_interval(0, 0, 0, 0, cast(utc_offset_hours as int))) as timestamp)")
    totals = rows.filter("is_known").groupBy(utc.alias("utc_time"), "region").agg(
        F.count("output_power").alias("reporting"), F.count_if(F.col("output_power").isNull()).alias("silent"), F.sum("output_power").alias("output_kw"))
    return totals, rows.filter("is_known is null").select(current.columns)


def fleet_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total output of the fleet per region at each instant, corrected as late readings arrive.

    Readings are merged as a stream whose progress is kept, so a stopped run goes on where it
    was. Readings of unknown sites are written beside the result.
    """
    target = run_folder(spark, "fleet_output")
    current = run_upsert(spark, readings_stream(spark, f"{data_dir}/meter_readings.parquet"), f"{target}/readings")
    totals, unknown = output_by_region(current, table(spark, data_dir, "solar_sites"))
    unknown.write.parquet(f"{target}/unknown_sites")
    return totals


FLEET_OUTPUT_SQL = """
WITH r AS (SELECT *, make_timestamp(year, month, day, hour, minute, 0) AS ts,
             CASE WHEN isnan(output_power) THEN NULL ELSE output_power END AS kw FROM meter_readings),
k AS (SELECT * FROM r WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY ingested_at, reading_id) = 1)
SELECT (ts - to_hours(utc_offset_hours)) AT TIME ZONE 'UTC' AS utc_time, coalesce(region, 'unassigned') AS region,
  count(kw) AS reporting, count(*) - count(kw) AS silent, sum(kw) AS output_kw
FROM k JOIN solar_sites USING (site_id) GROUP BY ALL
"""

READINGS_UPSERT_SQL = """
WITH r AS (SELECT *, make_timestamp(year, month, day, hour, minute, 0) AS ts,
                  row_number() OVER (PARTITION BY meter_id, make_timestamp(year, month, day, hour, minute, 0)
                                     ORDER BY ingested_at, reading_id) AS k,
                  count(*) OVER (PARTITION BY meter_id, make_timestamp(year, month, day, hour, minute, 0)) AS n_copies,
                  max(ingested_at) OVER (PARTITION BY meter_id, make_timestamp(year, month, day, hour, minute, 0))
                    AS last_ingested_at
           FROM meter_readings)
SELECT meter_id, ts, reading_id, source_name, site_id, ghi,
  CASE WHEN isnan(output_power) THEN NULL ELSE output_power END AS output_power, n_copies, last_ingested_at
FROM r WHERE k = 1
"""

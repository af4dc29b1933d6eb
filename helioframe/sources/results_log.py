"""The append-only experiment results log.

One row per metric of a run, 13 columns. Appends are validated against the
stored schema, rows without a score are refused, and existing rows are
never rewritten. Every append writes a folder of its own, which readers see
only once it has been renamed to its final name. An append that stopped half-way
therefore leaves nothing behind in the log, and one that is repeated under the
same name adds nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioframe.session import shared_dir

LOG_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("problem", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("source_city", T.StringType()),
    T.StructField("target_city", T.StringType()),
    T.StructField("seed", T.LongType()),
    T.StructField("parameters", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("runtime_seconds", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
# The metrics a results log may hold.
LOG_METRICS = ["rmse", "mae", "nrmse", "r2", "accuracy", "balanced_accuracy", "macro_f1",
               "macro_precision", "macro_recall", "explained_variance", "reconstruction_mse"]
# Metrics where a smaller score is better.
LOWER_IS_BETTER = ["rmse", "mae", "nrmse", "reconstruction_mse"]


class ResultsLogError(ValueError):
    """An append that would corrupt the log."""


def experiment_id(problem="problem", dataset="dataset", model="model", seed="seed",
                  logged_at="logged_at"):
    """``problem_dataset_model_seedN_yyyyMMddTHHmmssZ`` from the UTC logged time."""
    return F.concat_ws("_", F.col(problem), F.col(dataset), F.col(model),
                       F.concat(F.lit("seed"), F.col(seed).cast("string")),
                       F.date_format(F.col(logged_at), "yyyyMMdd'T'HHmmss'Z'"))


def conform(rows: DataFrame) -> DataFrame:
    """Projects rows onto the log schema: extra fields dropped, missing ones NULL."""
    cols = []
    for field in LOG_SCHEMA.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    out = rows.select(*cols)
    return out.withColumn("experiment_id", F.coalesce(F.col("experiment_id"), experiment_id()))


def log_path(spark: SparkSession) -> str:
    """Where jobs of this session append results: ``helioframe.results.log`` or the shared folder."""
    return spark.conf.get("helioframe.results.log", None) or f"{shared_dir(spark)}/results_log"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows: those of every finished append, and Parquet files laid in the folder itself."""
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    hpath = _hadoop_path(spark, path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Columns of the stored log; None while it has no data file yet."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_results(spark: SparkSession, rows: DataFrame, path: str, run: str | None = None) -> DataFrame:
    """Validates and appends result rows; returns the rows exactly as stored.

    ``run`` names the append. If the log already holds an append of that name, as
    when a job is repeated after a failure, nothing is written and the rows stored
    then are returned. A folder without data files is a new log. Fails when the
    stored log has other columns than the 13 of the schema, or when any row has a
    NULL or NaN score; the log is then unchanged.
    """
    stored = _stored_schema(spark, path)
    if stored is not None and [f.name for f in stored.fields] != LOG_COLUMNS:
        raise ResultsLogError(f"log at {path} has columns {[f.name for f in stored.fields]}")
    final = f"{path}/runs/{run or uuid.uuid4().hex}"
    if not path_exists(spark, final):
        # Spark passes over folders whose name begins with an underscore.
        pending = f"{path}/runs/_{uuid.uuid4().hex}"
        conform(rows).write.parquet(pending)
        source = _hadoop_path(spark, pending)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        if not spark.read.schema(LOG_SCHEMA).parquet(pending).filter("score is null or isnan(score)").isEmpty():
            source.getFileSystem(conf).delete(source, True)
            raise ResultsLogError("results without a score cannot be logged")
        jvm = spark.sparkContext._jvm
        options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        # Unlike a plain rename, this one fails if another append took the name meanwhile.
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, _hadoop_path(spark, final), options)
    return spark.read.schema(LOG_SCHEMA).parquet(final)


def create_log(spark: SparkSession, path: str) -> str:
    """An empty log with the 13-column schema."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("errorifexists").parquet(path)
    return path


def distinct_rows(log: DataFrame) -> DataFrame:
    """Exact duplicate rows, as left by reruns, reduced to one."""
    return log.dropDuplicates()


def keep_first_result(log: DataFrame, key: Sequence[str] = ("experiment_id", "metric"),
                      order: Sequence[str] = ("logged_at", "score", "parameters")) -> DataFrame:
    """One row per result, the first logged; idempotent."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return log.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def records_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Result dicts as a log-shaped DataFrame."""
    return spark.createDataFrame([tuple(r.get(c) for c in LOG_COLUMNS) for r in records], LOG_SCHEMA)

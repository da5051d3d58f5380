"""Append-only history tables stored as Parquet, partitioned by snapshot_date.

A run's rows land in ``snapshot_date=<d>/run_id=<id>/attempt=<n>`` folders.  Each try of
a run is an attempt of its own, written beside the earlier ones.  Once all its rows are
there, a row per group goes to the table's run log, ``<table>_runs``; only then does the
attempt count, and readers take the newest such attempt of each run.  So a run that stops
half way leaves what it published before as it was, and its retry replaces it at once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerflow.session import stage_table


def stamp(df: DataFrame, run_id: str, ingested_at) -> DataFrame:
    """Add the run columns (run_id, ingested_at truncated to whole seconds)."""
    ts = F.date_trunc("second", F.lit(ingested_at).cast("timestamp"))
    return df.withColumn("run_id", F.lit(run_id)).withColumn("ingested_at", ts)


# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = set('"#%\'*/:=?\\{[]^\x7f') | {chr(c) for c in range(32)}


def empty_partition(spark: SparkSession, path: str, schema: T.StructType, **values) -> None:
    """Replace one partition of a table by one without rows."""
    folder = "/".join(f"{k}={''.join(f'%{ord(c):02X}' if c in ESCAPED else c for c in str(v))}" for k, v in values.items())
    rest = T.StructType([f for f in schema.fields if f.name not in values])
    spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{folder}")


RUN_LOG = "run_id string, attempt bigint, scope string, snapshot_date date, ingested_at timestamp, row_count bigint"
# Partition columns are declared, or a run id such as 007 would be read as a number.
PARTITION_TYPES = {"snapshot_date": T.DateType(), "run_id": T.StringType(), "attempt": T.LongType()}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log of the table at ``path``: the groups of each complete attempt with
    their rows, and one entry without a group that completes it."""
    log = f"{path}_runs"
    return spark.read.schema(RUN_LOG).parquet(log) if table_exists(spark, log) else spark.createDataFrame([], RUN_LOG)


def read_attempts(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows stored at ``path``, unfinished attempts included; None if there are none."""
    if not table_exists(spark, path):
        return None
    fields = spark.read.parquet(path).schema.fields
    declared = T.StructType([T.StructField(f.name, PARTITION_TYPES.get(f.name, f.dataType)) for f in fields])
    return spark.read.schema(declared).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The published rows at ``path``: those of each run's newest complete attempt; None if nothing was ever written."""
    stored = read_attempts(spark, path)
    if stored is None:
        return None
    newest = read_log(spark, path).groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return stored.join(newest, ["run_id", "attempt"], "left_semi").drop("attempt")


def published_groups(spark: SparkSession, path: str) -> DataFrame:
    """The run log's rows of each group that the table at ``path`` shows: those of each run's newest complete attempt."""
    log = read_log(spark, path)
    newest = log.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return log.where("scope IS NOT NULL").join(newest, ["run_id", "attempt"], "left_semi")


def read_newest_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """The published rows of each scope and day's newest load, ties included; None if nothing was ever written.

    The run log tells which runs those are, so the scan reads their partitions alone,
    however long the history is."""
    stored = read_attempts(spark, path)
    if stored is None:
        return None
    by_age = Window.partitionBy("scope", "snapshot_date").orderBy(F.col("ingested_at").desc())
    newest = published_groups(spark, path).withColumn("age", F.rank().over(by_age)).where("age = 1")
    return stored.join(newest, ["scope", "snapshot_date", "run_id", "attempt"], "left_semi").drop("attempt")


def within_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` from the first to the last snapshot_date of ``rows``: two literals, which prune partitions at the scan."""
    first, last = rows.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    return stored.where(F.col("snapshot_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def of_attempt(stored: DataFrame, attempt: int, runs: DataFrame) -> DataFrame:
    """The rows of ``stored`` that belong to one attempt of ``runs``."""
    return stored.where(F.col("attempt") == attempt).join(runs, "run_id", "left_semi")


def count_attempt(stored: DataFrame, attempt: int, runs: DataFrame) -> DataFrame:
    """Rows that one attempt of ``runs`` stored, per run, scope and day.

    They are counted before the runs are matched: a join on run_id would bring all
    rows of a run to one task."""
    counts = stored.groupBy("run_id", "attempt", "scope", "snapshot_date").agg(
        F.max("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("row_count"))
    return of_attempt(counts, attempt, runs)


def append_run(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Publish a stamped run's rows (with a scope) as its newest attempt; returns rows per scope and day."""
    runs = df.sparkSession.createDataFrame([(run_id,)], "run_id string")
    return append_runs(df, path, runs).drop("run_id")


def append_runs(df: DataFrame, path: str, runs: DataFrame) -> DataFrame:
    """Publish the stamped rows of all ``runs(run_id)`` at once, each run's as its newest attempt.

    Returns rows per run, scope and day.  Runs without rows are complete too, and empty.
    Rows are rebalanced by snapshot_date first, so each day is written by few
    tasks (no small-file explosion) while adaptive execution still splits a
    day that holds a large share of the rows across several tasks."""
    spark = df.sparkSession
    last = read_log(spark, path).join(runs, "run_id", "left_semi").agg(F.max("attempt")).first()[0]
    attempt = max(time.time_ns(), (last or 0) + 1)
    rows = df.withColumn("attempt", F.lit(attempt))
    rows.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date", "run_id", "attempt").parquet(path)

    written = count_attempt(spark.read.schema(rows.schema).parquet(path), attempt, runs)
    done = runs.select(
        "run_id", F.lit(attempt).alias("attempt"), F.lit(None).cast("string").alias("scope"),
        F.lit(None).cast("date").alias("snapshot_date"), F.lit(None).cast("timestamp").alias("ingested_at"),
        F.lit(0).cast("bigint").alias("row_count"))
    # One file, so that the attempt is complete with all its groups or not at all.
    written.unionByName(done).coalesce(1).write.mode("append").parquet(f"{path}_runs")
    return of_attempt(read_log(spark, path), attempt, runs).where("scope IS NOT NULL").select("run_id", "scope", "snapshot_date", "row_count")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table; errors other than its absence are raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_history(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(source: DataFrame, target_schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Fit ``source`` to a target schema: columns the target lacks are dropped
    (and reported, sorted), target columns missing from the source are typed
    NULLs, and the result follows the target's column order.  Names compare
    case-insensitively."""
    src = {c.lower(): c for c in source.columns}
    tgt = {f.name.lower() for f in target_schema.fields}
    dropped = sorted(c for c in source.columns if c.lower() not in tgt)
    cols = []
    for f in target_schema.fields:
        if f.name.lower() in src:
            cols.append(F.col(src[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return source.select(*cols), dropped


def history_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> str:
    """The catalog table ``name`` over the Parquet files at ``location``; created with ``schema`` if it is absent."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet LOCATION '{place}'")
    return name


def new_table_name(table: str) -> str:
    """A catalog name that no other job uses."""
    return f"{table}_{uuid.uuid4().hex[:12]}"


def append_conformed(source: DataFrame, table: str, strict: bool = False) -> tuple[list[str], bool, int]:
    """Insert ``source`` into a catalog table, without the columns that the table lacks.

    Strict mode refuses if there are any.  Only the new rows are written.
    Returns (dropped columns, refused, rows inserted)."""
    spark = source.sparkSession
    rows, dropped = conform(source, spark.table(table).schema)
    if strict and dropped:
        return dropped, True, 0
    rows = stage_table(rows, "conformed-rows")
    new = f"new_{uuid.uuid4().hex[:12]}"
    rows.createOrReplaceTempView(new)
    spark.sql(f"INSERT INTO `{table}` BY NAME SELECT * FROM {new}")
    spark.catalog.dropTempView(new)
    return dropped, False, rows.count()


def migrate_schema(spark: SparkSession, table: str, declared: T.StructType) -> DataFrame:
    """Add the declared columns that a catalog table lacks; returns its rows in declared order.

    Only the catalog's schema changes.  No file is written: rows stored earlier have no
    such column and read NULL.  Running it again finds nothing to add."""
    have = {c.lower() for c in spark.table(table).columns}
    missing = [f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields if f.name.lower() not in have]
    if missing:
        spark.sql(f"ALTER TABLE `{table}` ADD COLUMNS ({', '.join(missing)})")
    return conform(spark.table(table), declared)[0]

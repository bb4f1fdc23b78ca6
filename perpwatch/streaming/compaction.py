"""Compaction of the raw tables that continuous ingestion fills with many small files.

Each batch writes its rows under ``dt=/hr=/batch_id=``. A compaction copies all finished batches of an hour into
few files of a new generation, and then records in a manifest, as one new file, up to which batch the generation
holds that hour. Readers take the manifest first: an hour's rows are those of its generation and of later
batches. So a reader sees every row once at any moment, a run that stops midway leaves nothing visible, and a
batch that is written again after it was compacted is not read twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from perpwatch.functions.time import MICROS_PER_HOUR, floor_to
from perpwatch.session import materialize, remove
from perpwatch.sources.sinks import PARTITION_COLUMNS, exists, partitioned_schema

MANIFEST = "name string, dt string, hr int, upto bigint, gen string, made_at bigint"
ROWS_PER_FILE = 1_000_000


def generations(spark: SparkSession, root: str) -> DataFrame:
    """The generation that holds each compacted hour: ``name, dt, hr, upto, gen``.

    Read at once, before any data files are listed. One row per table and hour, so it always fits in memory.
    """
    path = f"{root}/_compacted"
    if not exists(spark, path):
        return spark.createDataFrame([], MANIFEST).drop("made_at")
    newest = spark.read.schema(MANIFEST).parquet(path).groupBy("name", *PARTITION_COLUMNS).agg(
        F.max(F.struct("upto", "made_at", "gen")).alias("g"))
    rows = newest.select("name", *PARTITION_COLUMNS, "g.upto", "g.gen").collect()
    return spark.createDataFrame(rows, "name string, dt string, hr int, upto bigint, gen string")


def read_parts(spark: SparkSession, root: str, name: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """A raw table, each row once, with its partition columns, ``file`` and ``batch_id`` (NULL if compacted).

    ``upto`` leaves out later batches.
    """
    held = generations(spark, root).where(F.col("name") == name).drop("name")
    typed = partitioned_schema(schema)
    columns = [*schema.names, *PARTITION_COLUMNS, "batch_id", "file"]

    def files(path: str, extra: StructField) -> DataFrame:
        whole = StructType([*typed.fields, extra])
        if not exists(spark, path):
            return spark.createDataFrame([], StructType([*whole.fields, StructField("file", StringType())]))
        return spark.read.schema(whole).parquet(path).select("*", F.col("_metadata.file_path").alias("file"))

    batches = files(f"{root}/{name}", StructField("batch_id", LongType()))
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    later = batches.join(F.broadcast(held.drop("gen")), PARTITION_COLUMNS, "left").where(
        F.col("upto").isNull() | (F.col("batch_id") > F.col("upto")))
    compacted = files(f"{root}/{name}_compacted", StructField("gen", StringType())).join(
        F.broadcast(held.drop("upto")), [*PARTITION_COLUMNS, "gen"], "left_semi")
    return later.select(*columns).unionByName(compacted.withColumn("batch_id", F.lit(None).cast("long")).select(*columns))


def compact(spark: SparkSession, root: str, name: str, schema: StructType, finished: int | None,
            rows_per_file: int = ROWS_PER_FILE) -> int:
    """Rewrites the hours that got batches since their last compaction into few files; returns how many hours.

    ``finished`` is the last complete batch: later ones, possibly half written, are left for the next time. Run one
    compaction of a table at a time; readers and the stream may go on.
    """
    if finished is None:
        return 0
    parts = read_parts(spark, root, name, schema, upto=finished)
    hours = materialize(parts.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.max("batch_id").alias("newest")).where(F.col("newest").isNotNull()), "hours")
    count = hours.count()
    if not count:
        return 0
    gen = uuid.uuid4().hex
    file = F.pmod(F.xxhash64("seq"), F.floor(F.col("rows") / rows_per_file) + 1)
    rows = parts.join(F.broadcast(hours), PARTITION_COLUMNS).withColumn("part", file)
    (rows.select(*schema.names, *PARTITION_COLUMNS, "part", F.lit(gen).alias("gen")).repartition(*PARTITION_COLUMNS, "part")
     .sortWithinPartitions(*PARTITION_COLUMNS, "venue", "symbol", "ts").drop("part")
     .write.mode("append").partitionBy("gen", *PARTITION_COLUMNS).parquet(f"{root}/{name}_compacted"))
    entries = hours.select(F.lit(name).alias("name"), *PARTITION_COLUMNS, F.lit(finished).cast("long").alias("upto"),
                           F.lit(gen).alias("gen"), F.lit(time.time_ns() // 1000).alias("made_at"))
    entries.coalesce(1).write.mode("append").parquet(f"{root}/_compacted")
    return count


def replaced_folders(spark: SparkSession, root: str, name: str, older_than_s: float = 3600.0) -> list[str]:
    """Folders whose rows a generation made over ``older_than_s`` seconds ago holds, and the generations it replaced.

    Readers that started before it was made may still use them, so choose an age above the longest query's.
    """
    if not exists(spark, f"{root}/_compacted"):
        return []
    made = spark.read.schema(MANIFEST).parquet(f"{root}/_compacted").where(
        (F.col("name") == name) & (F.col("made_at") <= time.time_ns() // 1000 - int(older_than_s * 1e6)))
    newest = made.groupBy(*PARTITION_COLUMNS).agg(F.max(F.struct("upto", "made_at", "gen")).alias("g"))
    old = made.join(newest, PARTITION_COLUMNS).where("(upto, made_at, gen) < (g.upto, g.made_at, g.gen)").select("gen", *PARTITION_COLUMNS)
    found = [f"{root}/{name}_compacted/gen={r.gen}/dt={r.dt}/hr={r.hr}" for r in old.collect()]
    if exists(spark, f"{root}/{name}"):
        batches = spark.read.schema("dt string, hr int, batch_id long").parquet(f"{root}/{name}").distinct()
        covered = batches.join(newest, PARTITION_COLUMNS).where(F.col("batch_id") <= F.col("g.upto"))
        found += [f"{root}/{name}/dt={r.dt}/hr={r.hr}/batch_id={r.batch_id}" for r in covered.collect()]
    return found


def remove_replaced(spark: SparkSession, root: str, name: str, older_than_s: float = 3600.0) -> list[str]:
    """Removes replaced folders that this process wrote itself; returns those left for their owner to remove."""
    return [path for path in replaced_folders(spark, root, name, older_than_s) if exists(spark, path) and not remove(spark, path)]


def files_per_hour(parts: DataFrame) -> DataFrame:
    """Rows, sequence range and data files of each hour (by ``ts``) of a table read with ``read_parts``."""
    return parts.groupBy(floor_to("ts", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.countDistinct("file").alias("files"))

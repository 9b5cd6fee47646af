"""File-stream readers that keep arrival order."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import ARRIVAL, SOURCE_FILE


def _is_single_file(spark: SparkSession, path: str) -> bool:
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])


def parquet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet table at `path` (a file or a folder of part files).

    Adds ``_file`` and ``_pos`` (row index in the file); together with the
    batch id they give each row's arrival position.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_single_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    df = reader.parquet(path)
    return df.withColumns({
        "_file": F.col("_metadata.file_path"),
        "_pos": F.col("_metadata.row_index"),
    })


def first_arrivals(stream: DataFrame, key: str, cleaned: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """Where the first row of each key stands that no earlier batch had: ``_file``, ``_pos``.

    Spark keeps one place per key in its state store (null is a key), so a batch costs
    what its own rows cost, however many were taken in before.  Write the result in
    update mode and fetch the rows with `rows_at`.
    """
    # The batch's time, which a replayed batch keeps, orders batches.
    rows = stream.select(cleaned(F.col(key)).alias("_key"), F.current_timestamp().alias("at"), "_file", "_pos")
    seen = rows.groupBy("_key").agg(F.min(F.struct("at", "_file", "_pos")).alias("first"), F.max("at").alias("last"))
    return seen.where(F.col("first.at") == F.col("last")).select("first._file", "first._pos")


def rows_at(firsts: DataFrame, batch_id: int) -> DataFrame | None:
    """The rows that `first_arrivals` points to, with their arrival order; None without any.

    Reads the files of this batch only, whose names the driver lists.
    """
    places = firsts.persist()
    files = [unquote(r["_file"]) for r in places.select("_file").distinct().collect()]
    if not files:
        return None
    rows = firsts.sparkSession.read.parquet(*files).withColumns({
        ARRIVAL: F.struct(F.col("_metadata.file_path").alias("file"), F.lit(batch_id).cast("long").alias("block"),
                          F.col("_metadata.row_index").alias("pos")),
        SOURCE_FILE: F.col("_metadata.file_name")})
    here = (F.col(ARRIVAL)["file"] == F.col("_file")) & (F.col(ARRIVAL)["pos"] == F.col("_pos"))
    return rows.join(places, here, "left_semi")

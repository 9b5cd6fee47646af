"""Writers, file checksums and zone manifests."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to this size are hashed by Spark's built-in sha2 on the file
# content; larger ones are streamed through SHA-256 in chunks by a task.
INLINE_HASH_LIMIT = 256 * 1024 * 1024
_CHUNK = 8 * 1024 * 1024


def _columns(partition_by) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by or [])


def write_table(df: DataFrame, path: str, partition_by=None,
                max_records_per_file: int | None = None, mode: str = "overwrite") -> None:
    """Replace the Parquet table at `path` (optionally Hive-partitioned).

    Overwriting makes a rerun or a restart after a failure leave one copy of
    every row; mode "append" adds the rows instead.  Partitioned writes are
    rebalanced on the partition columns, which keeps the file count near data
    size / advisory partition size.

    A folder cannot be named by a blank text, which would come back as null.
    A blank partition value is therefore stored as ``~``, and a value of
    tildes alone gets one more; `read_table` takes it off again.
    """
    cols = _columns(partition_by)
    df = df.withColumns({c: F.regexp_replace(c, "^~*$", "$0~") for c in cols
                         if df.schema[c].dataType.typeName() == "string"})
    if cols:
        # Gather each partition value into few tasks so that every task
        # writes few directories; adaptive execution splits a large value
        # into several advisory-sized tasks instead of one.
        df = df.hint("rebalance", *cols)
    w = df.write.mode(mode)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if cols:
        w = w.partitionBy(*cols)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None, partition_by=None) -> DataFrame:
    """Read a table written by `write_table` with the same `partition_by`.

    A partitioned table written from no rows holds no data files; with its
    `schema` given it reads back as an empty table instead of failing, and
    partition values that look like numbers stay text.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.withColumns({c: F.regexp_replace(c, "^~(~*)$", "$1") for c in _columns(partition_by)
                           if df.schema[c].dataType.typeName() == "string"})


def _stream_sha256(batches):
    import pyarrow.fs as pafs
    for pdf in batches:
        digests = []
        for p in pdf["path"]:
            # Hadoop's names for S3 stores, s3a and s3n, are s3 elsewhere.
            fs, inner = pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", p))
            h = hashlib.sha256()
            with fs.open_input_stream(inner) as f:
                while True:
                    chunk = f.read(_CHUNK)
                    if not chunk:
                        break
                    h.update(chunk)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"path": pdf["path"], "length": pdf["length"],
                            "sha256": digests})


def file_checksums(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """SHA-256 and size of every file under `paths` (files or folders).

    Returns path, uri (the path as `_metadata.file_path` spells it), file_name,
    size_bytes, sha256, modified.  Listing and hashing run on the executors; a
    file that cannot be read fails the job.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(paths)
    meta = listing.select("path", "length", "modificationTime",
                          F.col("_metadata.file_path").alias("uri"))
    small = listing.where(F.col("length") <= INLINE_HASH_LIMIT).select(
        "path", "length", F.sha2(F.col("content"), 256).alias("sha256"))
    big = meta.where(F.col("length") > INLINE_HASH_LIMIT).select("path", "length")
    hashed = small
    if big.limit(1).count():
        large = big.repartition("path").mapInPandas(
            _stream_sha256, "path string, length bigint, sha256 string")
        hashed = small.unionByName(large)
    return hashed.join(meta.select("path", "uri", "modificationTime"), "path").select(
        "path", "uri",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        "sha256",
        F.col("modificationTime").alias("modified"))


def zone_manifest(spark: SparkSession, zone_dir: str, tables) -> DataFrame:
    """One entry per Parquet file of the named tables under `zone_dir`.

    Columns: zone, table, file (path relative to the zone), rows, schema
    (column -> type), size_bytes, sha256, written_at.  Row counts come from a
    grouped count on the file-path metadata column.
    """
    zone_dir = zone_dir.rstrip("/")
    rows = spark.createDataFrame([], "uri string, rows bigint")
    schemas = []
    for name in tables:
        try:
            df = spark.read.parquet(f"{zone_dir}/{name}")
        except Exception as e:  # a table written from no rows has no data files
            if "UNABLE_TO_INFER_SCHEMA" in str(e):
                continue
            raise
        schema = F.create_map(*[x for f in df.schema.fields
                                for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
        schemas.append(F.when(F.col("table") == name, schema))
        rows = rows.unionAll(df.groupBy(F.col("_metadata.file_path").alias("uri"))
                             .agg(F.count(F.lit(1)).alias("rows")))
    sums = file_checksums(spark, [f"{zone_dir}/{t}" for t in tables], glob="*.parquet")
    out = sums.join(rows, "uri", "left")
    zone_name = zone_dir.split("/")[-1]
    rel = F.regexp_extract(F.col("path"), r"/" + zone_name + r"/(.*)$", 1)
    no_schema = F.lit(None).cast("map<string,string>")
    return out.withColumn("table", F.split(rel, "/")[0]).select(
        F.lit(zone_name).alias("zone"),
        "table",
        rel.alias("file"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(no_schema, *schemas).alias("schema"), "size_bytes", "sha256",
        F.col("modified").alias("written_at"),
    ).orderBy("file")


def write_manifest(spark: SparkSession, zone_dir: str, tables) -> DataFrame:
    """Write a zone's manifest and return it as stored.

    ``_manifest`` has a line per file; ``_manifest_header`` one line with zone,
    generated_at and the number of tables, files and rows.
    """
    manifest = zone_manifest(spark, zone_dir, tables)
    write_json_lines(manifest, f"{zone_dir}/_manifest")
    stored = spark.read.schema(manifest.schema).json(f"{zone_dir}/_manifest")
    write_json_lines(stored.agg(
        F.lit(zone_dir.rstrip("/").split("/")[-1]).alias("zone"), F.current_timestamp().alias("generated_at"),
        F.lit(len(tables)).alias("tables"), F.count("*").alias("files"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")),
        f"{zone_dir}/_manifest_header")
    return stored


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace `path` with one JSON object per row."""
    df.write.mode("overwrite").json(path)


def write_json_document(df: DataFrame, path: str, key: str = "records") -> None:
    """Replace `path` with a single JSON document {key: [rows...]}.

    Meant for small summaries (reports, manifests); the rows are gathered
    into one value by a global aggregate.
    """
    doc = df.agg(F.to_json(F.struct(F.collect_list(F.struct(*df.columns)).alias(key)))
                 .alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)

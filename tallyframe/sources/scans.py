"""Scanned files: the upload folder as the entry point of ingestion."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import policy
from tallyframe.session import ship_package
from tallyframe.sources.store import written

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def extension(path: Column) -> Column:
    """Final extension in lower case ('' when the file name has none)."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.when(name.contains("."), F.lower(F.element_at(F.split(name, "\\."), -1))).otherwise(F.lit(""))


def accepted(path: Column) -> Column:
    return extension(path).isin(*policy.ACCEPTED_EXTENSIONS)


def read_scan_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored binary-file listing (path, modificationTime, length, content)."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


LISTING_OUT = "path string, extension string, length long, modified_at timestamp"
#: Files whose contents a task holds at once, and entries of a folder in one block of rows.
FILES_HELD, ENTRIES_HELD = 100, 10_000
FOUND = "path string, length long, modified_at timestamp, is_folder boolean"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    system, root = fs.FileSystem.from_uri(folder if "://" in folder else re.sub("^file:/*", "/", folder))
    return system, root.rstrip("/")


def _in_tasks(rows: DataFrame, work: Callable[[Iterator[str]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What ``work`` makes of the ``path`` of each row, task by task."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return work(path for batch in batches for path in batch["path"])

    return rows.mapInPandas(run, schema)


def _dealt(rows: DataFrame) -> DataFrame:
    """The ``path`` of each row, dealt over all cores."""
    return rows.select("path").repartition(rows.sparkSession.sparkContext.defaultParallelism * 4)


def by_folder(rows: DataFrame) -> DataFrame:
    """``rows`` in the order of their ``path``, dealt over all cores.

    Tasks then work on neighbouring files of few folders, and wait less for one another than with files in random order.
    """
    return rows.repartitionByRange(rows.sparkSession.sparkContext.defaultParallelism * 4, "path").sortWithinPartitions("path")


def files_under(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length, modified_at)`` of every file, with paths relative to ``folder``.

    Each level of subfolders is one Spark job whose tasks list their own folders, so no file name passes
    through the driver.  Empty files are listed too, which Spark's file sources leave out.  Tasks open
    ``folder`` with ``pyarrow.fs``; for ``hdfs://`` they need libhdfs.
    """
    def entries(paths: Iterator[str]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        for path in paths:
            found = system.get_file_info(fs.FileSelector(f"{root}/{path}".rstrip("/"), allow_not_found=True))
            for start in range(0, len(found), ENTRIES_HELD):
                block = found[start:start + ENTRIES_HELD]
                yield pd.DataFrame({
                    "path": [f"{path}/{f.base_name}".lstrip("/") for f in block], "length": pd.array([f.size for f in block], "Int64"),
                    "modified_at": pd.to_datetime([(f.mtime_ns + 500) // 1000 for f in block], unit="us", utc=True),
                    "is_folder": [f.type == fs.FileType.Directory for f in block]})

    level, files = spark.createDataFrame([("",)], "path string"), []
    while True:
        found = written(_in_tasks(_dealt(level), entries, FOUND), "folder-entries")
        files.append(found.filter("NOT is_folder").drop("is_folder"))
        level = found.filter("is_folder")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, files)


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """``(path, modificationTime, content)`` of listed files, as Spark's ``binaryFile`` source names them."""
    def read(paths: Iterator[str]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        while held := list(islice(paths, FILES_HELD)):
            contents = []
            for path in held:
                with system.open_input_stream(f"{root}/{path}") as file:
                    contents.append(file.read())
            yield pd.DataFrame({"path": held, "content": contents})

    content = _in_tasks(_dealt(files), read, "path string, content binary")
    return files.select("path", F.col("modified_at").alias("modificationTime")).join(content, "path")


def move_files(files: DataFrame, folder: str, target: str) -> int:
    """Move listed files from ``folder`` to ``target``, keeping their relative paths; returns how many were moved.

    A task that runs again finds its files moved and goes on.  A file that cannot be moved raises OSError.
    """
    def move(paths: Iterator[str]) -> Iterator[pd.DataFrame]:
        (system, source), (_, goal) = _open(folder), _open(target)
        moved, made = 0, None
        for path in paths:
            old, new = f"{source}/{path}", f"{goal}/{path}"
            if (parent := new.rpartition("/")[0]) != made:
                system.create_dir(parent, recursive=True)
                made = parent
            try:
                system.move(old, new)
            except OSError:
                before, after = system.get_file_info([old, new])
                if before.type != fs.FileType.NotFound or after.type == fs.FileType.NotFound:
                    raise
            moved += 1
        yield pd.DataFrame({"moved": [moved]})

    return _in_tasks(by_folder(files.select("path")), move, "moved long").agg(F.coalesce(F.sum("moved"), F.lit(0))).first()[0]


def document_scan(spark: SparkSession, folder: str, archive_dir: str, output_dir: str) -> DataFrame:
    """List accepted scans under ``folder`` and move each to ``archive_dir``.

    Files whose final extension, in any case, is accepted are recorded and moved to a folder of this run
    under ``archive_dir``, keeping their relative path, so a rerun does not list them again and a path that is
    uploaded again replaces nothing; other files stay in place.  An empty upload is still a scan to account
    for.  The run's listing is added to ``output_dir`` before anything is moved, and returned.
    """
    run = f"run={uuid.uuid4().hex}"
    output = f"{output_dir.rstrip('/')}/{run}"
    found = files_under(spark, folder).filter(accepted(F.col("path")))
    found.select("path", extension(F.col("path")).alias("extension"), "length", "modified_at").write.parquet(output)
    listing = spark.read.schema(LISTING_OUT).parquet(output)
    move_files(listing, folder, f"{archive_dir.rstrip('/')}/{run}")
    return listing


def scan_extraction_gaps(listing: DataFrame, extractions: DataFrame) -> DataFrame:
    """Accepted uploads never extracted, and extracted sources no longer in the upload folder."""
    files = listing.select("path").filter(accepted(F.col("path")))
    responses = extractions.dropDuplicates(["seq"]).groupBy(F.col("source").alias("path")).agg(
        F.count(F.lit(1)).alias("responses"))
    all_paths = listing.select("path")
    not_extracted = files.join(responses, "path", "left_anti").select(
        F.lit("not_extracted").alias("kind"), "path", F.lit(0).cast("bigint").alias("responses"))
    no_file = responses.join(all_paths, "path", "left_anti").select(
        F.lit("no_file").alias("kind"), "path", "responses")
    return not_extracted.unionByName(no_file)


# Reference SQL (DuckDB dialect, over tables registered under their names), used by tests.
SCAN_EXTRACTION_GAPS_SQL = """
WITH responses AS (
  SELECT source AS path, COUNT(*) AS responses
  FROM (SELECT DISTINCT seq, source FROM extractions) GROUP BY source),
files AS (
  SELECT path FROM scan_files
  WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg', 'pdf'))
SELECT 'not_extracted' AS kind, f.path, CAST(0 AS BIGINT) AS responses
FROM files f WHERE NOT EXISTS (SELECT 1 FROM responses r WHERE r.path = f.path)
UNION ALL
SELECT 'no_file' AS kind, r.path, CAST(r.responses AS BIGINT) AS responses
FROM responses r WHERE NOT EXISTS (SELECT 1 FROM scan_files s WHERE s.path = r.path)
"""

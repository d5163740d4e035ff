"""List and read directories of text files, and restore them from archives.

An archive is a table of file contents. Each file is restored as a directory of part files, so that
multiple tasks can process a large file. Its original path is encoded in chunks in the parent
partition directory names, and all readers in this module report the file under that path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.csv_text import is_blank
from smeltery.session import get_shuffle_partitions
from smeltery.sources.scratch import materialize
from smeltery.sources.storage import Storage, literal_path

LINES_PER_PART = 500_000
# A directory tree with CROWDED_LEVEL entries on one level is listed in LISTING_STEPS batches.
CROWDED_LEVEL = 5000
LISTING_STEPS = 50
# A path chunk of this many characters fits the 255-byte directory name limit, even when escaped.
PATH_PIECE_LENGTH = 56


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _path_partition_columns(archive: DataFrame) -> dict[str, Column]:
    """Split ``file_path`` into partition columns. A ``~`` prefix keeps empty chunks non-null."""
    max_length = archive.agg(F.max(F.length("file_path"))).first()[0] or 1
    starts = range(1, max_length + 1, PATH_PIECE_LENGTH)
    chunks = [F.substring("file_path", start, PATH_PIECE_LENGTH) for start in starts]
    return {
        f"path_piece{i}": F.concat(F.lit("~"), chunk) for i, chunk in enumerate(chunks)
    }


def _decode_archived_path(location: Column) -> Column:
    chunks = F.regexp_extract_all(location, F.lit("/path_piece[0-9]+=~([^/]*)"))
    return F.when(
        location.contains("/path_piece0=~"), _percent_decode(F.array_join(chunks, ""))
    )


def _resolve_file_path(location: Column) -> Column:
    return F.coalesce(
        _decode_archived_path(location), F.regexp_replace(location, "^file:/+", "/")
    )


def uri_to_file_path(uri: Column) -> Column:
    """Convert a Spark file URI to a file path, using the original path for restored files."""
    return _resolve_file_path(_percent_decode(uri))


def _scan_files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.load(
        list(map(literal_path, paths)), "binaryFile", recursiveFileLookup=True
    )


def _select_file_metadata(scan: DataFrame) -> DataFrame:
    return scan.select(
        _resolve_file_path(F.col("path")).alias("file_path"),
        F.col("path").alias("location"),
        F.unix_millis("modificationTime").alias("modified_at"),
        F.col("length").alias("bytes"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with their ``file_path``, ``location``, ``modified_at`` and ``bytes``.

    Spark lists subdirectories on the executors but collects the results on the driver, so a large
    tree is listed in batches of subdirectories and each batch is materialized.
    """
    paths = Storage(spark, folder).parts(folder, CROWDED_LEVEL)
    if len(paths) <= 1:
        return _select_file_metadata(_scan_files(spark, folder))
    batches = filter(
        None, (paths[offset::LISTING_STEPS] for offset in range(LISTING_STEPS))
    )
    return reduce(
        DataFrame.union,
        (
            materialize(_select_file_metadata(_scan_files(spark, *batch)))
            for batch in batches
        ),
    )


def watch_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream :func:`list_files` metadata as files arrive, without reading their contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return _select_file_metadata(
        spark.readStream.load(
            literal_path(folder),
            "binaryFile",
            schema,
            recursiveFileLookup=True,
            **options,
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory of small text files into ``file_path`` and ``file_text``."""
    scan = _scan_files(spark, folder)
    location = F.col("path")
    text = F.col("content").cast("string")
    # Strip the trailing line feed that Spark's text writer adds to restored files.
    restored = F.when(
        _decode_archived_path(location).isNotNull(), F.left(text, F.length(text) - 1)
    )
    contents = scan.select(
        _resolve_file_path(location).alias("file_path"), restored.otherwise(text)
    )
    # The scan returns no rows for empty files, but inputFiles() still lists them.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )
    defaults_df = uris.select(uri_to_file_path(F.col("uri")), F.lit(""))
    documents = contents.union(defaults_df).toDF("file_path", "file_text")
    return documents.groupBy("file_path").agg(F.max("file_text").alias("file_text"))


def scan_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read each ``line`` of the files or directories, with its split's ``uri`` and ``start``.

    Only LF and CRLF terminate a line. ``place`` is a unique ID that is consecutive within a split.
    It is stable only after the rows are materialized.
    """
    paths = [literal_path(location) for location in locations]
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS place",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory into rows of ``file_path``, ``line_no`` and ``line_text``.

    Large files are split across tasks. A line's number is its position within its split plus the
    line count of the preceding splits.
    """
    lines = materialize(scan_lines(spark, [folder]))
    splits = lines.groupBy("uri", "start").agg(
        F.expr("count(*) AS n"), F.expr("max(place) AS end")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("uri").orderBy("start"))
    line_offset = (last_line_no - F.col("end")).alias("shift")
    split_offsets = materialize(splits.select("uri", "start", line_offset))
    return lines.join(split_offsets, ["uri", "start"]).select(
        uri_to_file_path(F.col("uri")).alias("file_path"),
        (F.col("place") + F.col("shift")).alias("line_no"),
        F.col("line").alias("line_text"),
    )


def restore_documents(documents: DataFrame, new_folder: str) -> None:
    """Write an archive of ``file_path`` and ``file_text`` back to files."""
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    path_cols = _path_partition_columns(documents)
    df = (
        documents.withColumns(path_cols)
        .select(*path_cols, "file_text")
        .repartition(num_partitions, *path_cols)
    )
    df.write.partitionBy(*path_cols).text(new_folder)


def restore_csv_files(lines: DataFrame, new_folder: str, *subfolders: str) -> None:
    """Write an archive of ``file_path``, ``line_no`` and ``line_text`` back to CSV files.

    The header is repeated in every part of a large file. The output is partitioned by the columns
    named in ``subfolders``.
    """
    path_cols = _path_partition_columns(lines)
    file_keys = [*subfolders, *path_cols]
    part = F.floor(F.col("line_no") / LINES_PER_PART)
    lines = lines.withColumns({**path_cols, "part": part}).drop("file_path")
    non_blank_lines = lines.where(f"NOT {is_blank('line_text')}")
    headers = non_blank_lines.groupBy(*file_keys).agg(
        F.min("line_no").alias("line_no"),
        F.min_by("line_text", "line_no").alias("line_text"),
        F.collect_set("part").alias("part"),
    )
    repeated_headers = headers.withColumn(
        "part", F.explode(F.array_remove("part", part))
    )
    (
        lines.unionByName(repeated_headers)
        .repartition(get_shuffle_partitions(lines.sparkSession), *file_keys, "part")
        .sortWithinPartitions(*file_keys, "part", "line_no")
        .drop("line_no")
        .write.partitionBy(*file_keys, "part")
        .text(new_folder, lineSep="\r\n")
    )

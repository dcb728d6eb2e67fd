"""Raw JSON records read from folders of files, and the mapping file.

Files are found at any depth; their names and number do not matter. A folder
holds either one record on each line, which Spark splits over tasks however
large a file is, or one record in each file, which may then span lines. Each
record keeps the path of its file for the quarantine.

A task that reads a block of a split file cannot know how many lines come before
it. Log lines therefore carry the block and the order they were read in, and only
those that someone has to find again, the faulty ones, get a line number: the
lines of each block are counted, and the counts of earlier blocks added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def json_records(spark: SparkSession, folder: str, whole_files: bool = False) -> DataFrame:
    """The raw records of a folder: file_path, content."""
    reader = spark.read.option("recursiveFileLookup", True)
    text = reader.text(folder, wholetext=True) if whole_files else reader.text(folder, lineSep="\n")
    return text.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log lines of a folder: file_path, line_no (NULL), line, and the place they were read at: block_start, row_at."""
    text = spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
    return text.select(
        F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block_start"), F.monotonically_increasing_id().alias("row_at"),
    )


def with_line_numbers(found: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill in ``line_no``, from 1, of some rows of ``lines``.

    ``lines`` are all lines of their files, blank ones included, with the place
    they were read at. They must be stored, because another read could cut the
    files into other blocks. Only one row per block is moved for the counts.
    """
    blocks = lines.groupBy("file_path", "block_start").agg(F.min("row_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_path", "block_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = found.join(before, ["file_path", "block_start"]).withColumn("line_no", F.col("_before") + F.col("row_at") - F.col("_first") + 1)
    return numbered.select(found.columns)


def mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """The log's field mapping, a JSON object with a list ``jsonpaths``: position (from 1), path."""
    listed = F.from_json("value", "jsonpaths array<string>")["jsonpaths"]
    return spark.read.text(path, wholetext=True).select(F.posexplode(listed).alias("_at", "path")).select(
        (F.col("_at") + 1).alias("position"), "path")

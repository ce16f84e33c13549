"""The landing folder as a stream of whole files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.sources.landing import DETECT, accepted_records, as_text, file_name_of, parse_landed_texts

# Landing paths look like landing/users/<yyyy-MM-dd>/users-<feed>-<shard>.json.
DEFAULT_PATTERN = "landing/users/*/*.json"
DAY_IN_PATH = r"landing/users/([0-9]{4}-[0-9]{2}-[0-9]{2})/"

# Files per micro-batch: bounds a batch after a backlog (the jobs' results do
# not depend on how files are split into batches).
DEFAULT_FILES_PER_TRIGGER = 1000

# The binaryFile source's fixed columns; a stream needs them declared.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def snapshot_day_of(file_name: Column) -> Column:
    """The snapshot day named by a landing path."""
    return F.to_date(F.regexp_extract(file_name, DAY_IN_PATH, 1))


def landing_stream(
    spark: SparkSession,
    landing_root: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """One row per newly landed file: file_name, snapshot_day, landed_at, content.

    The `binaryFile` source gives one row per file; `landed_at` is the
    file's modification time. Zero-byte files are skipped by Spark's file
    scans: they never reach a batch (see `zero_byte_files`). Files are never aged out
    (`maxFileAge` is set far beyond any feed's history), because late files
    must still be seen.
    """
    root = landing_root.rstrip("/")
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark lists each path that the pattern matches in a task of its own: one for each folder, not for each file.
    folders, _, names = pattern.rpartition("/")
    files = reader.option("pathGlobFilter", names).load(f"{root}/{folders}")
    name = file_name_of(F.col("path"), root)
    # A file that lies where a folder is expected is not a landing.
    return files.where(F.size(F.split(name, "/")) == len(pattern.split("/"))).select(
        name.alias("file_name"),
        snapshot_day_of(name).alias("snapshot_day"),
        F.col("modificationTime").alias("landed_at"),
        as_text(F.col("content")).alias("content"),
    )


def zero_byte_files(spark: SparkSession, landing_root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Landed files without any content: file_name, snapshot_day, landed_at.

    Downloads that failed leave such files. The folder is listed as the file stream lists it.
    """
    root = landing_root.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    empty = [(f.getPath().toString(), f.getModificationTime()) for f in listed if f.isFile() and f.getLen() == 0]
    name = file_name_of(F.col("path"), root)
    return spark.createDataFrame(empty, "path string, millis long").select(name.alias("file_name"), snapshot_day_of(name).alias("snapshot_day"), F.timestamp_millis("millis").alias("landed_at"))


def parsed_landings(files: DataFrame) -> DataFrame:
    """Classify each file (accepted, empty, malformed) and parse its records; works on streams too."""
    return parse_landed_texts(files, DETECT)


def landed_records(parsed: DataFrame) -> DataFrame:
    """Records of the accepted files with their file's day, name, arrival and position."""
    return accepted_records(parsed, keep=("snapshot_day", "file_name", "landed_at"))

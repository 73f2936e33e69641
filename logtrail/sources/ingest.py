"""Incremental ingestion of JSON service logs into bronze tables, and of raw lines.

Each service is one Structured Streaming query over a file glob with a
declared schema (no inference), run with ``trigger(availableNow=True)``: a run
takes every file its checkpoint has not seen, by path, and stops. A rerun with
no new files appends nothing; a rewritten file is not read again; late events
are always accepted (ingestion is stateless).

Files are read line by line. A line that is not exactly one JSON object gives an
all-null row, a mistyped field is null on its own, blank lines are skipped, keys are
case-sensitive and a repeated key keeps its last value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logtrail.functions.text import is_blank, iso_timestamp, json_object
from logtrail.session import session_conf, use_utc
from logtrail.sources.logs import BRONZE_SERVICES, escape_pattern, service_glob

# The 23 log fields as services write them, in declaration order; all nullable.
_LOG_FIELDS = [
    ("err", StringType()),
    ("fluentd_size_bytes", LongType()),
    ("kubernetes_container_image", StringType()),
    ("kubernetes_labels_app", StringType()),
    ("kubernetes_labels_chart", StringType()),
    ("kubernetes_labels_component", StringType()),
    ("kubernetes_labels_pod-template-hash", StringType()),
    ("kubernetes_labels_release", StringType()),
    ("kubernetes_labels_system", StringType()),
    ("kubernetes_namespace_name", StringType()),
    ("kubernetes_pod_ip", StringType()),
    ("kubernetes_pod_name", StringType()),
    ("level", LongType()),
    ("logger", StringType()),
    ("msg", StringType()),
    ("responseTime", StringType()),
    ("spid", StringType()),
    ("statusCode", StringType()),
    ("stream", StringType()),
    ("subject", StringType()),
    ("tag", StringType()),
    ("time", TimestampType()),
    ("traceToken", StringType()),
]
LOG_SCHEMA = StructType([StructField(n, t, True) for n, t in _LOG_FIELDS])
# Read schema: ``time`` arrives as text and is converted by ISO-8601 rules, so
# a number or other non-text value gives null rather than an epoch reading.
READ_SCHEMA = StructType(
    [StructField(n, StringType() if n == "time" else t, True) for n, t in _LOG_FIELDS]
)

# Bronze column names for the fields services spell differently.
BRONZE_NAMES = {
    "kubernetes_labels_pod-template-hash": "kubernetes_labels_pod_template_hash",
    "responseTime": "response_time",
    "statusCode": "status_code",
    "traceToken": "trace_token",
}
BRONZE_COLUMNS = [BRONZE_NAMES.get(n, n) for n, _ in _LOG_FIELDS] + ["record_file_path", "processed_date"]

BRONZE_COMMENT = "Bronze table of Kubernetes service logs"

# Settings for log folders made of many small files (one hourly chunk per
# folder): let each listing task take many folders instead of one, leave out on which
# machines each file lies, which is most of what Spark's driver would hold of it, and pack
# more small files into each read task.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": str(64 * 1024),
}
BRONZE_PROPERTIES = {"quality": "bronze"}

_WHOLE_FILE = "path string, modificationTime timestamp, length long, content binary"
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# Files taken in by one committed batch, unless the caller says otherwise. Spark's driver plans a batch file by file.
FILES_PER_BATCH = 50_000


def read_log_files(spark: SparkSession, glob: str, streaming: bool = True,
                   max_files_per_trigger: int | None = None, small_files: bool = False) -> DataFrame:
    """The log lines of files matching ``glob`` with the declared log schema, and file_path (stream or batch)."""
    use_utc(spark)
    if streaming:
        return parse_lines(stream_lines(spark, glob, max_files_per_trigger, small_files))
    lines = spark.read.option("lineSep", "\n").text(glob)
    return parse_lines(lines.select("value", F.col("_metadata.file_path").alias("file_path")))


def stream_lines(spark: SparkSession, glob: str, max_files_per_trigger: int | None = None,
                 small_files: bool = False) -> DataFrame:
    """Every line (``value``) of the files matching ``glob`` as a stream, and file_path.

    Where the glob takes all files of its folders, only the folders are matched and then listed,
    each at once. Matching the files would look at them one by one, and again to list them.
    ``small_files`` reads each file whole, which takes a tenth of the time for files of a few lines.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    folders, _, name = glob.rpartition("/")
    levels = folders.split("/")
    by_folder = name == "*" and levels[-3:] == ["*"] * 3 and not any(c in glob for c in "?[]{}\\")
    found = folders if by_folder else glob
    path = F.col("_metadata.file_path").alias("file_path")
    if small_files:
        files = reader.schema(_WHOLE_FILE).format("binaryFile").load(found).select("content", path)
        lines = files.select(F.explode(_lines_of(F.col("content"), F.col("file_path"))).alias("value"), "file_path")
    else:
        lines = reader.option("lineSep", "\n").text(found).select("value", path)
    if not by_folder:
        return lines
    # The folders' glob also matches files that lie where a folder should. They are a level too high.
    above = "/".join("[^/]*".join(map(escape_pattern, level.split("*"))) for level in levels[-5:-3])
    return lines.filter(F.col("file_path").rlike(f"/{above}(/[^/]+){{4}}$"))


def _lines_of(content: Column, path: Column) -> Column:
    """The lines of a whole file, as the text source gives them: a line break at the end starts no further line."""
    text = content.cast("string")
    text = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    ended = F.when(text.endswith("\n"), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    packed = F.raise_error(F.concat(F.lit("Compressed files can't be read with small_files: "), path)).cast("array<string>")
    none = F.array().cast("array<string>")
    return F.when(path.rlike(_COMPRESSED), packed).when(F.length(text) == 0, none).otherwise(F.split(ended, "\n", -1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """The declared fields of each line (``value``) that isn't blank, and its file_path.

    The line is judged before it is parsed: the parser alone would take the first value of a
    line and ignore the rest, and give one row for each element of an array.
    """
    parsed = F.from_json(json_object(F.col("value")), READ_SCHEMA)
    return lines.filter(~is_blank(F.col("value"))).select(parsed.alias("log"), "file_path").select("log.*", "file_path")


def relative_path(path: Column, root: str | None) -> Column:
    """A file URI relative to ``root`` (the part after it), or the URI as is."""
    if not root:
        return path
    return F.regexp_extract(path, r"\Q" + root.rstrip("/") + r"\E/(.*)$", 1)


def to_bronze(logs: DataFrame, root: str | None = None) -> DataFrame:
    """Rename fields to bronze names, add the source file (file_path, relative to ``root``) and the ingest time."""
    cols = [
        (iso_timestamp(F.col(n)) if n == "time" else F.col(f"`{n}`")).alias(BRONZE_NAMES.get(n, n))
        for n, _ in _LOG_FIELDS
    ]
    return logs.select(
        *cols,
        relative_path(F.col("file_path"), root).alias("record_file_path"),
        F.current_timestamp().alias("processed_date"),
    )


def lines_to_bronze(lines: DataFrame) -> DataFrame:
    """Bronze rows of raw ``lines`` (file_path, value), each of which should hold one JSON object."""
    use_utc(lines.sparkSession)
    return to_bronze(parse_lines(lines))


def _ddl_type(t) -> str:
    return t.simpleString()


def create_bronze_table(spark: SparkSession, table: str, location: str | None = None,
                        extra: dict[str, str] | None = None) -> None:
    """Create the bronze table (if missing) with its comment and ``quality=bronze``."""
    cols = [f"`{BRONZE_NAMES.get(n, n)}` {_ddl_type(t)}" for n, t in _LOG_FIELDS]
    cols += ["record_file_path string", "processed_date timestamp"]
    cols += [f"`{k}` {v}" for k, v in (extra or {}).items()]
    props = ", ".join(f"'{k}' = '{v}'" for k, v in BRONZE_PROPERTIES.items())
    loc = f" LOCATION '{location}'" if location else ""
    comment = BRONZE_COMMENT.replace("'", "")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet{loc} "
        f"COMMENT '{comment}' TBLPROPERTIES ({props})"
    )


def start_bronze_stream(spark: SparkSession, glob: str, table: str, checkpoint: str, root: str | None = None,
                        extra_columns: dict[str, Column] | None = None,
                        max_files_per_trigger: int | None = None, small_files: bool = False) -> StreamingQuery:
    """Start appending the files under ``glob`` to ``table``; returns the running query."""
    df = to_bronze(read_log_files(spark, glob, True, max_files_per_trigger, small_files), root)
    for name, col in (extra_columns or {}).items():
        df = df.withColumn(name, col)
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table)
    )


def ingest_service(spark: SparkSession, glob: str, table: str, checkpoint: str, root: str | None = None,
                   extra_columns: dict[str, Column] | None = None, location: str | None = None,
                   small_files: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Append every unseen file of one service to its bronze table, then stop.

    ``small_files`` reads plain, uncompressed files whole and applies :data:`SMALL_FILE_SETTINGS` while the query runs;
    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    taken in several committed batches.
    """
    extra = {k: _type_name(spark, v) for k, v in (extra_columns or {}).items()}
    create_bronze_table(spark, table, location=location, extra=extra)
    with session_conf(spark, SMALL_FILE_SETTINGS if small_files else {}):
        start_bronze_stream(
            spark, glob, table, checkpoint, root, extra_columns, max_files_per_trigger, small_files
        ).awaitTermination()


def _type_name(spark: SparkSession, col: Column) -> str:
    return spark.range(1).select(col.alias("c")).schema["c"].dataType.simpleString()


def ingest_services(spark: SparkSession, root: str, tables: dict[str, str], checkpoint_dir: str,
                    year: str = "2024", services=BRONZE_SERVICES,
                    locations: dict[str, str] | None = None, small_files: bool = False) -> None:
    """Ingest each service's files below ``root`` into ``tables[service]``, one checkpoint each.

    One service follows the other, so that Spark's driver holds the list of one service's files at a time.
    """
    for service in services:
        ingest_service(
            spark, service_glob(root, service, year), tables[service], f"{checkpoint_dir.rstrip('/')}/{service}",
            root_parent(root), location=(locations or {}).get(service), small_files=small_files,
        )


def root_parent(root: str) -> str:
    """The folder holding the log root: recorded paths start with the root's own name."""
    return re.sub(r"/[^/]+/?$", "", root)


def start_raw_lines_stream(spark: SparkSession, glob: str, table: str, checkpoint: str,
                           root: str | None = None, small_files: bool = False) -> StreamingQuery:
    """Start appending every line of the matching files, unparsed, to ``table``."""
    lines = stream_lines(spark, glob, small_files=small_files)
    df = lines.select("value", relative_path(F.col("file_path"), root).alias("record_file_path"))
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table)
    )


def ingest_raw_lines(spark: SparkSession, root: str, table: str, checkpoint: str, year: str | None = None,
                     location: str | None = None, small_files: bool = False) -> None:
    """Append the integration service's unseen files, line by line, to a raw table."""
    glob = service_glob(root, "integration", year)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (value string, record_file_path string) USING parquet{loc}")
    with session_conf(spark, SMALL_FILE_SETTINGS if small_files else {}):
        start_raw_lines_stream(spark, glob, table, checkpoint, root_parent(root), small_files).awaitTermination()

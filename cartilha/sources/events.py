"""Events in the Bronze landing folder, `bronze/streaming_eventos/ingestion_date=<arrival day>`.

Two layouts can share the folder. The landing stream appends JSON Lines part files, and simple
producers drop one `evento_<id>.json` file per event. The second kind is handled as a table of
files, with the relative path in `caminho` and the text in `conteudo`, so the same code serves a
folder and an archive of one.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from cartilha.operators.joins import get_shuffle_partitions
from cartilha.operators.small import small_table
from cartilha.schema import EVENT_FIELDS, EVENT_SCHEMA, schema_of
from cartilha.sources import storage
from cartilha.sources.lake import BRONZE, INGESTION_DATE, Lake, day_folders, empty_table
from cartilha.sources.upserts import SLACK, KeyedTable

EVENTS = "streaming_eventos"
KEYED_EVENTS = "streaming_eventos_por_id"
LANDED_SCHEMA = schema_of(*EVENT_FIELDS, INGESTION_DATE)

# File size and modification time, used for change detection between runs.
FILE_VERSION = "file_version"

OK = "ok"
UNREADABLE = "unreadable"
IGNORED = "ignored"

_PART_FILES = "part-*.json"
_EVENT_FILE_NAME = r"evento_[^/]*\.json\z"
_EVENT_FILE_PATH = rf"\A{INGESTION_DATE}=([^/]*)/{_EVENT_FILE_NAME}"

# JSON value types accepted for each column type, as reported by `schema_of_variant`.
_ACCEPTED_VARIANT_TYPES = {
    StringType(): ["VOID", "STRING"],
    LongType(): ["VOID", "BIGINT"],
    DoubleType(): ["VOID", "BIGINT", "DECIMAL", "DOUBLE"],
}


def landing_folder(lake: Lake) -> str:
    """Return the path of the event landing directory."""
    return lake.path(BRONZE, EVENTS)


def read_landed_events(lake: Lake) -> DataFrame:
    """Read the records committed by the ingestion stream, with their ingestion date."""
    landing_dir = landing_folder(lake)
    # Spark reads streaming output through the file sink's metadata log and ignores unlisted files.
    if not storage.exists(lake.spark, f"{landing_dir}/_spark_metadata"):
        return empty_table(lake.spark, LANDED_SCHEMA)
    return lake.spark.read.schema(LANDED_SCHEMA).json(landing_dir)


def stream_landed_events(lake: Lake) -> DataFrame:
    """Read the output of the ingestion stream as a streaming DataFrame."""
    reader = lake.spark.readStream.schema(LANDED_SCHEMA)
    return reader.json(landing_folder(lake), pathGlobFilter=_PART_FILES)


def keyed_events(lake: Lake) -> KeyedTable:
    """Return the upsert table that keeps the latest delivery per event ID and ingestion date."""
    schema = schema_of(INGESTION_DATE, *EVENT_FIELDS, "entrega_id").add(
        "arrival_micros", "long"
    )
    path = lake.path(BRONZE, KEYED_EVENTS)
    keys = [INGESTION_DATE, "event_id"]
    latest_first = [F.desc("arrival_micros"), F.desc("entrega_id")]
    return KeyedTable(
        lake.spark, path, schema, keys, INGESTION_DATE, "json", latest_first, SLACK
    )


def has_landed(lake: Lake, include_event_files: bool) -> bool:
    """Return whether the landing directory has any part files or, optionally, event files."""
    file_glob = (
        f"{{{_PART_FILES},evento_*.json}}" if include_event_files else _PART_FILES
    )
    partition_dirs = day_folders(lake.spark, landing_folder(lake)).values()
    return any(
        storage.has_match(lake.spark, f"{path}/{file_glob}")
        for path in reversed(partition_dirs)
    )


def read_event_files(
    spark: SparkSession, landing_dir: str, processed_files: DataFrame | None = None
) -> DataFrame:
    """Return one row per file across all date partitions, or no rows if `landing_dir` is missing.

    Executors list and read the files, so the driver only handles partition names. Each row has a
    `file_version`, and files in `processed_files` with the same version are skipped. Only event
    files are opened; all other files get empty content.
    """
    root_uri = storage.qualified_uri(spark, landing_dir)
    partition_names = storage.matching_names(spark, f"{landing_dir}/{INGESTION_DATE}=*")
    if not partition_names:
        return empty_table(spark, schema_of("caminho", FILE_VERSION, "conteudo"))

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = storage.task_file_system(root_uri)
        for partition in (
            name for batch in batches for name in batch["day"].to_pylist()
        ):
            files = [
                {
                    "caminho": f"{partition}/{file.base_name}",
                    FILE_VERSION: f"{file.size}:{file.mtime_ns}",
                }
                for file in filesystem.get_file_info(
                    fs.FileSelector(f"{root_path}/{partition}")
                )
                if file.is_file and not file.base_name.startswith((".", "_"))
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    def read_file_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = storage.task_file_system(root_uri)

        def read_text(relative_path: str) -> str:
            with filesystem.open_input_file(f"{root_path}/{relative_path}") as file:
                return file.read().decode(errors="replace")

        for batch in batches:
            entries = zip(batch["caminho"].to_pylist(), batch["is_event"].to_pylist())
            contents = pa.array(
                [read_text(path) if is_event else "" for path, is_event in entries]
            )
            yield batch.drop_columns("is_event").append_column("conteudo", contents)

    partitions = small_table(spark, [(name,) for name in partition_names], "day string")
    file_listing = partitions.mapInArrow(
        list_partition_files, schema_of("caminho", FILE_VERSION)
    )
    if processed_files is not None:
        file_listing = file_listing.join(
            processed_files, file_listing.columns, "left_anti"
        )
    # Opening files is slow, so repartition across all tasks even when the listing is small.
    repartitioned = file_listing.repartition(get_shuffle_partitions(spark), "caminho")
    return repartitioned.withColumn("is_event", is_event_file()).mapInArrow(
        read_file_contents, schema_of("caminho", FILE_VERSION, "conteudo")
    )


def stream_event_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the event files in `landing_dir` as a streaming DataFrame."""
    file_stream = spark.readStream.text(
        f"{landing_dir}/{INGESTION_DATE}=*", wholetext=True
    )
    encoded_path = F.replace(
        F.substring_index("_metadata.file_path", "/", -2), F.lit("+"), F.lit("%2B")
    )
    return file_stream.filter(
        F.col("_metadata.file_name").rlike(rf"\A{_EVENT_FILE_NAME}")
    ).select(
        F.url_decode(encoded_path).alias("caminho"), F.col("value").alias("conteudo")
    )


def is_event_file() -> Column:
    """Whether `caminho` has the form `ingestion_date=*/evento_*.json`."""
    return F.col("caminho").rlike(_EVENT_FILE_PATH)


def arrival_day() -> Column:
    """Extract the ingestion date from an event file's path; null for any other file."""
    return F.when(is_event_file(), F.regexp_extract("caminho", _EVENT_FILE_PATH, 1))


def parse_event_files(files: DataFrame) -> DataFrame:
    """Add `status`, `ingestion_date` and, for readable files, the parsed event fields.

    A file is readable if it contains exactly one JSON object whose event fields match the schema
    or are null or absent. Unknown fields are dropped, and duplicate fields keep their last
    value.
    """
    # Wrapping the parse in a generator stops downstream filters from parsing the JSON again.
    parsed = files.select(
        "*",
        F.explode_outer(
            F.when(is_event_file(), _parse_single_json_object("conteudo"))
        ).alias("record"),
    )
    record = F.col("record")
    type_checks = [
        record[field.name].isNull()
        | F.substring_index(F.schema_of_variant(record[field.name]), "(", 1).isin(
            _ACCEPTED_VARIANT_TYPES[field.dataType]
        )
        for field in EVENT_SCHEMA
    ]
    status = (
        F.when(~is_event_file(), IGNORED)
        .when(reduce(and_, type_checks, record.isNotNull()), OK)
        .otherwise(UNREADABLE)
    )
    event_columns = [
        F.when(
            F.col("status") == OK, record[field.name].try_cast(field.dataType)
        ).alias(field.name)
        for field in EVENT_SCHEMA
    ]
    return parsed.withColumn("status", status).select(
        *files.columns, "status", arrival_day().alias(INGESTION_DATE), *event_columns
    )


def readable_events(parsed_files: DataFrame) -> DataFrame:
    """Select the successfully parsed events from the output of `parse_event_files`."""
    return parsed_files.filter(F.col("status") == OK).select(*EVENT_FIELDS)


def _parse_single_json_object(json_column: str) -> Column:
    """Parse exactly one JSON object into a single-element array; null if the input is malformed.

    Fields are read as variants because `from_json` would coerce numbers in string fields. It also
    ignores trailing content after the first value, so the input is wrapped in an array between
    two sentinels containing its checksum. Input that closes that array or opens another cannot
    keep both sentinels in position, and is rejected.
    """
    checksum = F.xxhash64(json_column)
    envelope = F.format_string(
        '{"values":[{"ano":%1$d},%2$s,{"ano":%1$d}]}', checksum, json_column
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in EVENT_FIELDS)
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }

    def is_valid_envelope(parsed: Column) -> Column:
        first_checksum, last_checksum = (
            F.get(parsed["values"], i)["ano"].try_cast("long") for i in (0, 2)
        )
        is_well_formed = parsed["broken"].isNull() & (F.size(parsed["values"]) == 3)
        return (
            is_well_formed & (first_checksum == checksum) & (last_checksum == checksum)
        )

    parsed = F.from_json(
        envelope, f"values array<struct<{fields_ddl}>>, broken string", strict_options
    )
    return F.slice(
        F.get(F.filter(F.array(parsed), is_valid_envelope), 0)["values"], 2, 1
    )

"""Read and parse landed snapshot files: JSON documents with a header and a list of raw video records.

Each file is represented as a row of `file_name`, `modified_at` and `body`, so that a malformed file can be identified
and quarantined as a whole. The source is either a directory of individual JSON files or bundles: Parquet files that
hold many file bodies to avoid the small files problem.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.errors import MalformedFileError
from reelhouse.functions.text import null_to_empty_array
from reelhouse.schemas import RAW_VIDEO_TYPE, TABLE_SCHEMAS
from reelhouse.sources.files import Folder

LOOSE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LOOSE_FILE_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}

_CORRUPT_RECORD_COLUMN = "_unparsed"
# Spark's JSON reader accepts non-standard JSON by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Fields declared as string accept any JSON value and return it as text.
_DOCUMENT_SCHEMA = f"channel_handle string, extraction_date string, total_videos bigint, videos array<{RAW_VIDEO_TYPE}>"

# Randomly generated per process so that it cannot collide with a field name in the input.
_WRAPPER_KEY = f"_{uuid.uuid4().hex}"
# Prepended to every JSON string to distinguish strings from other types when all values are read as text.
STRING_PREFIX = "$"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no snapshot files at {path}")
    return str(path)


def land_bundles(files: DataFrame, landing_dir: str) -> None:
    """Append files to a landing directory as Parquet bundles."""
    files.select("file_name", "modified_at", "body").write.mode("append").parquet(
        str(landing_dir)
    )


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read file rows from a bundle or a directory of bundles. Raise FileNotFoundError if the path is missing."""
    return spark.read.schema(TABLE_SCHEMAS["snapshot_files"]).parquet(
        _require_existing_path(spark, path)
    )


def read_loose_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the JSON files at a path. Raise FileNotFoundError if the path is missing."""
    return as_file_rows(
        spark.read.load(
            _require_existing_path(spark, path), "binaryFile", **LOOSE_FILE_OPTIONS
        )
    )


def as_file_rows(binary_files: DataFrame) -> DataFrame:
    """Convert rows from Spark's `binaryFile` source to `file_name`, `modified_at` (UTC) and `body`."""
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "TIMESTAMP_NTZ'1970-01-01' + unix_micros(modificationTime) * INTERVAL '0.000001' SECOND AS modified_at",
        "try_validate_utf8(CAST(content AS string)) AS body",
    )


def _framed(fields_ddl: str) -> Column:
    """Wrap `body` in a JSON array with a trailing sentinel element and parse it.

    `from_json` ignores content after the first value. The sentinel is only found after exactly one complete value.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['), "body", F.lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    schema = f"{_WRAPPER_KEY} array<struct<{fields_ddl}, {_WRAPPER_KEY} boolean>>, {_CORRUPT_RECORD_COLUMN} string"
    return F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _is_fully_parsed(framed: Column) -> Column:
    """Check that a wrapped body parsed as a single object with no type mismatches and no null videos."""
    entries = framed[_WRAPPER_KEY]
    document = F.get(entries, 0)
    is_single_object = (
        (F.array_size(entries) == 2)
        & document.isNotNull()
        & F.get(entries, 1)[_WRAPPER_KEY]
    )
    no_null_videos = F.forall(null_to_empty_array(document["videos"]), F.isnotnull)
    return F.equal_null(
        framed[_CORRUPT_RECORD_COLUMN].isNull() & is_single_object & no_null_videos,
        F.lit(True),
    )


def _is_well_formed() -> Column:
    """Check that `body` is one JSON object with `videos` missing, null or an array of objects. Used by all readers."""
    return F.exists(
        F.array(_framed(f"videos array<struct<{_WRAPPER_KEY} boolean>>")),
        _is_fully_parsed,
    )


def _parse_prefixed_field(field: str, data_type: str) -> Column:
    """Parse a top-level field of a well-formed body, prepending `STRING_PREFIX` to every key and string value."""
    body = F.regexp_replace("body", _JSON_STRING_PATTERN, f'"\\{STRING_PREFIX}$1"')
    return F.from_json(
        body, f"`{STRING_PREFIX}{field}` {data_type}", _STRICT_JSON_OPTIONS
    )[STRING_PREFIX + field]


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file into a `well_formed` flag, header fields and `videos`. Parsed fields are null if malformed.

    Most bodies are parsed once. A separate structural check only runs after a type mismatch, which is read as null.
    `declared_total` holds `total_videos` as a string if it is a JSON integer of any size.

    `field_names` lists the keys present in each record. It distinguishes explicit nulls from missing fields,
    so it is only computed for bodies that contain a null or a value that is read as null.
    """
    # Generator expressions prevent downstream steps from re-parsing the body for each reference.
    parsed = files.withColumn(
        "_framed", F.explode_outer(F.array(_framed(_DOCUMENT_SCHEMA)))
    )
    matches_schema = _is_fully_parsed(F.col("_framed"))
    document = F.get(F.col("_framed")[_WRAPPER_KEY], 0)
    validated = parsed.withColumn(
        "well_formed", F.explode_outer(F.array(matches_schema | _is_well_formed()))
    )
    raw_total = F.get(
        F.regexp_extract_all(
            _parse_prefixed_field("total_videos", "string"), F.lit(r"\A-?\d+\z"), 0
        ),
        0,
    )
    video_maps = F.from_json(
        "body", "videos array<map<string, string>>", _STRICT_JSON_OPTIONS
    )["videos"]
    parsed_cols = {
        "channel_handle": document["channel_handle"],
        "extraction_date": document["extraction_date"],
        "declared_total": F.when(
            matches_schema, document["total_videos"].cast("string")
        ).otherwise(raw_total),
        "videos": null_to_empty_array(document["videos"]),
        "field_names": F.when(
            ~matches_schema | F.contains("body", F.lit("null")),
            F.transform(video_maps, F.map_keys),
        ),
    }
    return validated.select(
        *[name for name in files.columns if name != "body"],
        "well_formed",
        *[
            F.when(F.col("well_formed"), expr).alias(name)
            for name, expr in parsed_cols.items()
        ],
    )


def malformed_files(documents: DataFrame) -> DataFrame:
    """Return the name and modification time of each malformed file."""
    return documents.where("NOT well_formed").select("file_name", "modified_at")


def require_well_formed(documents: DataFrame) -> None:
    """Raise MalformedFileError if any file is malformed (strict mode)."""
    malformed_file = malformed_files(documents).first()
    if malformed_file:
        raise MalformedFileError(f"{malformed_file.file_name} is no snapshot document")


def explode_records(documents: DataFrame) -> DataFrame:
    """Explode documents to one row per record, with file metadata, `list_pos`, header, raw fields and `field_names`."""
    exploded = documents.select(
        "file_name",
        "modified_at",
        "channel_handle",
        "extraction_date",
        F.posexplode(
            F.arrays_zip("videos", null_to_empty_array("field_names").alias("names"))
        ).alias("list_pos", "entry"),
    )
    return exploded.select(
        "file_name",
        "modified_at",
        "list_pos",
        "channel_handle",
        "extraction_date",
        "entry.videos.*",
        F.col("entry.names").alias("field_names"),
    )


def parse_untyped_records(files: DataFrame) -> DataFrame:
    """Parse well-formed files to one row per record, with all field `names` and `values`, including unknown fields.

    String values are unquoted and prefixed with `STRING_PREFIX`; other values are returned as JSON text.
    """
    videos = F.when(
        _is_well_formed(), _parse_prefixed_field("videos", "array<map<string, string>>")
    )
    return files.select(
        "file_name", "modified_at", F.explode(videos).alias("record")
    ).selectExpr(
        "file_name",
        "modified_at",
        "transform(map_keys(record), name -> substring(name, 2)) AS names",
        "map_values(record) AS values",
    )

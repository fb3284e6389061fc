"""Parse and validate JSON exports: files that each contain one array of bibliographic records.

The transformations take a batch or streaming DataFrame of (file_id, file_name, body) and parse each body
once, in the JVM, without a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.functions.numeric import parse_year
from yearmark.runtime import create_local_dataframe
from yearmark.sources import files
from yearmark.sources.tables import LABELLED_COLUMNS

# A string field accepts any JSON value, so a parse error always means a malformed file.
EXPORT_RECORD_SCHEMA = "struct<ENTRYTYPE:string,title:string,editor:string,year:string,publisher:string,author:string,abstract:string>"
# The parser reformats numbers that it reads as strings, so quote them first to preserve the original text.
NUMBER_AS_TEXT_PATTERN = r'("(?:ENTRYTYPE|title|year|publisher|abstract)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
# Strings in array fields are prefixed with a marker so that their content cannot be parsed as an array.
STRING_AS_LIST_PATTERN = r'("(?:editor|author)"\s*:\s*")'
URI_SCHEME_PATTERN = "^[^/]*:/+"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

EMPTY_FILE = "empty_file"
INVALID_FILE = "invalid_file"
BAD_YEAR = "bad_year"
UNKNOWN_ORIGIN = "unknown_origin"
HIDDEN_FILE = "hidden_file"


def scan_folder(
    spark: SparkSession, directory: str, **options: str | bool
) -> DataFrame:
    """Recursively read text files as (file_name, file_size, start, value), where `start` is the split's byte offset."""
    raw_df = spark.read.text(directory, recursiveFileLookup=True, **options)
    file_name = F.regexp_replace("_metadata.file_path", URI_SCHEME_PATTERN, "/").alias(
        "file_name"
    )
    return raw_df.select(
        file_name,
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("start"),
        "value",
    )


def read_export_files(
    spark: SparkSession, directory: str, is_large: Column
) -> DataFrame:
    """Recursively read all files as (file_id, file_name, file_size, hidden, body), where `file_name` is the path.

    Spark skips files and directories whose names start with `_` or `.`. Such files are flagged as `hidden`
    and have a null body. The body is also null for files that match `is_large`, a predicate on name and size.
    """
    raw_df = scan_folder(spark, directory, wholetext=True)
    # A scan also returns no row for an empty file, so take the names from file listings.
    visible_paths = {
        re.sub(URI_SCHEME_PATTERN, "/", uri) for uri in raw_df.inputFiles()
    }
    file_sizes = {
        re.sub(URI_SCHEME_PATTERN, "/", uri): size
        for uri, size in files.list_files(spark, directory)
    }
    rows = [
        (path, size, path not in visible_paths) for path, size in file_sizes.items()
    ]
    listing_df = create_local_dataframe(
        spark, rows, "file_name string, file_size bigint, hidden boolean"
    )
    bodies_df = raw_df.filter(~is_large).select(
        "file_name", F.col("value").alias("body")
    )
    exports_df = listing_df.join(bodies_df.hint("merge"), "file_name", "left")
    return exports_df.select(
        F.xxhash64("file_name").alias("file_id"), *listing_df.columns, "body"
    )


def parse_array(body: Column) -> Column:
    """Parse `body` into records, or return null if it is not exactly one JSON array of objects.

    On its own, `from_json` accepts a single object and ignores text after the first value.
    To reject those cases, the body is followed by a sentinel array containing its checksum,
    and is valid only if the sentinel is parsed immediately after it.
    """
    checksum = F.xxhash64(body).cast("string")
    normalized_body = F.regexp_replace(
        F.regexp_replace(body, NUMBER_AS_TEXT_PATTERN, '$1"$2"'),
        STRING_AS_LIST_PATTERN,
        "$1#",
    )
    document = F.concat(
        F.lit('{"arrays":['),
        normalized_body,
        F.lit(',[{"title":"'),
        checksum,
        F.lit('"}]]}'),
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        records = F.get(parsed["arrays"], 0)
        sentinel = F.get(parsed["arrays"], 1)
        is_well_formed = parsed["malformed"].isNull() & (
            F.get(sentinel, 0)["title"] == checksum
        )
        return F.when(
            is_well_formed & F.forall(records, lambda record: record.isNotNull()),
            records,
        )

    schema = f"arrays array<array<{EXPORT_RECORD_SCHEMA}>>, malformed string"
    return let(
        F.from_json(document, schema, STRICT_JSON_OPTIONS), extract_records_if_valid
    )


def parse_lone_record(body: Column) -> Column:
    """Parse `body` into a single record, or return null if it is not a JSON array of exactly one object."""
    return let(
        parse_array(body),
        lambda records: F.when(F.size(records) == 1, F.get(records, 0)),
    )


def parse_files(exports_df: DataFrame) -> DataFrame:
    """Return each file's `status` ('ok', 'empty' or 'invalid') and, if it is ok, its parsed `records`."""
    has_content = F.col("body").rlike(r"[^ \t\r\n]").alias("has_content")
    parsed_df = exports_df.select(
        "file_id", "file_name", has_content, parse_array(F.col("body")).alias("records")
    )
    status = (
        F.when(F.col("records").isNotNull(), "ok")
        .when(F.col("has_content"), "invalid")
        .otherwise("empty")
    )
    return parsed_df.select("file_id", "file_name", status.alias("status"), "records")


def validate_files(exports_df: DataFrame) -> DataFrame:
    """Return each file's status and record counts: total, with a valid, missing or invalid year, and with no title."""

    def count_records_where(predicate) -> Column:
        return F.array_size(F.filter("records", predicate)).cast("bigint")

    return parse_files(exports_df).select(
        "file_id",
        "status",
        F.array_size("records").cast("bigint").alias("n_records"),
        count_records_where(lambda r: parse_year(r["year"]).isNotNull()).alias(
            "n_labelled"
        ),
        count_records_where(lambda r: r["year"].isNull()).alias("n_unlabelled"),
        count_records_where(lambda r: is_invalid_year(r["year"])).alias("n_bad_year"),
        count_records_where(lambda r: r["title"].isNull()).alias("n_no_title"),
    )


def classify_exports(exports_df: DataFrame) -> DataFrame:
    """Return one row per record and per unreadable file, with an `accepted` flag and any rejection `reason`.

    `record_no` is null for file-level rows, and `year_text` holds the raw year value.
    """
    exploded_df = parse_files(exports_df).select(
        "file_id",
        "file_name",
        "status",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    return classify_records(
        exploded_df.filter("record_no is not null or status != 'ok'")
    )


def classify_records(records_df: DataFrame) -> DataFrame:
    """Classify already exploded (file_id, file_name, status, record_no, record) rows. See `classify_exports`."""
    record = F.col("record")
    reason = (
        F.when(F.col("status") == "empty", EMPTY_FILE)
        .when(F.col("status") == "invalid", INVALID_FILE)
        .when(is_invalid_year(record["year"]), BAD_YEAR)
    )
    return records_df.select(
        "file_id",
        "file_name",
        "record_no",
        *to_typed_columns(record),
        record["year"].alias("year_text"),
        reason.alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def to_typed_columns(record: Column) -> list[Column]:
    """Convert a parsed record to the typed columns of the labelled paper schema."""
    return [
        record["ENTRYTYPE"].alias("entrytype"),
        record["title"].alias("title"),
        F.from_json(record["editor"], "array<string>").alias("editor"),
        parse_year(record["year"]).alias("year"),
        record["publisher"].alias("publisher"),
        F.from_json(record["author"], "array<string>").alias("author"),
        record["abstract"].alias("abstract"),
    ]


def get_accepted_records(classified_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return classified_df.filter("accepted").select(
        "file_id", "record_no", *LABELLED_COLUMNS
    )


def get_quarantined_records(classified_df: DataFrame) -> DataFrame:
    """Return the unreadable files and rejected records with their rejection reasons."""
    return classified_df.filter(~F.col("accepted")).drop("accepted", "year")


def get_unvalidated_records(classified_df: DataFrame) -> DataFrame:
    """Return all records from readable files, keeping the year as a raw string."""
    records_df = classified_df.filter(F.col("record_no").isNotNull()).withColumn(
        "year", F.col("year_text")
    )
    return records_df.select("file_id", "record_no", *LABELLED_COLUMNS)


def is_invalid_year(year_text: Column) -> Column:
    return year_text.isNotNull() & parse_year(year_text).isNull()

"""CSV deliveries: one record per line, with RFC 4180 quoting.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``1e3``. An import must
reject those, so files are read as text and each line is validated against the declared schema
before it is passed to the CSV parser.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    from_csv,
    isnotnull,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from starloom.functions.columns import first_matching_name
from starloom.model.table import Table
from starloom.runtime.files import FileSystem

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"-?[0-9]++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"

_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_overflow",
}

# The parser treats these two characters as end of input. Escape them with a carriage return,
# which never appears in a well-formed line.
_ESCAPES = {"\x00": "\r0", "￿": "\r1"}

_SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9_.-]{0,200}\.csv\z"
_UNWRITABLE_LINE_PATTERN = r"[\r\n]|\A\x{FEFF}"
_SIDECAR_LINES_PATH = "_set_aside/lines"
_LINES_SCHEMA = "file_name string, line_text string"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files under ``folder`` as ``file_name`` and ``line_text``."""
    lines = _with_file_name(spark.read.text(folder, recursiveFileLookup=True))
    sidecar_path = f"{folder}/{_SIDECAR_LINES_PATH}"
    if FileSystem(spark, folder).exists(sidecar_path):
        return lines.unionByName(spark.read.schema(_LINES_SCHEMA).parquet(sidecar_path))
    return lines


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Return a folder fingerprint that changes when a file is added, deleted, moved or rewritten."""
    file_count, total_bytes = FileSystem(spark, folder).usage(folder)
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    metadata_hash = listing.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{file_count} files, {total_bytes} bytes, {metadata_hash}"


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = 1 << 36
) -> DataFrame:
    """Stream the lines of files arriving in ``folder`` as ``file_name`` and ``line_text``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return _with_file_name(reader.text(folder, recursiveFileLookup=True))


def write_lines_as_csv(lines: DataFrame, folder: str) -> None:
    """Write a table of lines back to CSV files, partitioned by ``file_name``.

    Lines that contain a line break, start with a byte order mark or have an unsafe file name would
    not round-trip. They go to a Parquet sidecar table, so ``read_lines`` returns them intact.
    """
    text = coalesce("line_text", lit(""))
    is_writable = col("file_name").rlike(_SAFE_FILE_NAME_PATTERN) & ~text.rlike(
        _UNWRITABLE_LINE_PATTERN
    )
    observation = Observation()
    flagged = lines.withColumn("fits", is_writable)
    (
        flagged.observe(observation, count_if(~col("fits")).alias("unfit"))
        .filter("fits")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", text)
        .write.partitionBy("file_name")
        .text(folder)
    )
    if observation.get["unfit"]:
        flagged.filter(~col("fits")).write.parquet(f"{folder}/{_SIDECAR_LINES_PATH}")


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line and accept it, mark it as ``skipped`` or reject it with a ``reason``.

    Null, empty and header lines are skipped. Accepted lines are parsed into the table's schema:
    empty fields become null, money is rounded half away from zero and text is unchanged. Only
    rejected lines keep their ``line_text``.
    """
    line = coalesce("line_text", lit(""))
    record = col("_record")
    is_skipped = line.isin("", ",".join(table.columns))
    schema = f"{table.schema.toDDL()}, _overflow string"
    parsed = from_csv(_replace_all(line, _ESCAPES), schema, _CSV_OPTIONS)

    unescapes = {escape: character for character, escape in _ESCAPES.items()}
    values = []
    has_overflow = record["_overflow"].isNotNull()
    for column in table.schema:
        value = record[column.name]
        if column.dataType == StringType():
            value = _replace_all(value, unescapes)
        elif column.dataType == DoubleType():
            has_overflow |= F.abs(value) == float("inf")
        values.append(value.alias(column.name))

    format_error = first_matching_name(
        line_break=line.rlike(r"[\r\n]"),
        broken_quoting=~line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        field_count=~line.rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(table.columns) - 1}}}\z"
        ),
        invalid_number=lit(True),
    )
    reason = (
        when(is_skipped, None)
        .when(record.isNull(), format_error)
        .when(has_overflow, "number_overflow")
    )
    rejected_line = when(isnotnull("reason"), line).alias("line_text")
    return (
        lines.withColumn(
            "_record", when(line.rlike(_build_record_pattern(table.schema)), parsed)
        )
        .withColumn("reason", reason)
        .select(
            *values, "file_name", rejected_line, "reason", is_skipped.alias("skipped")
        )
    )


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _build_record_pattern(schema: StructType) -> str:
    def build_field_pattern(data_type: DataType) -> str:
        if not isinstance(data_type, NumericType):
            return _FIELD_PATTERN
        number_pattern = (
            _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
        )
        return f'(?:{number_pattern}|"(?:{number_pattern})?")?+'

    return rf"\A{','.join(build_field_pattern(column.dataType) for column in schema)}\z"


def _with_file_name(lines: DataFrame) -> DataFrame:
    """Tag each line with its file name, or the original one for ``write_lines_as_csv`` output."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    base_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    partition_value = when(
        folder.startswith("file_name="), substring_index(folder, "=", -1)
    )
    file_name = coalesce(partition_value, base_name)
    return lines.select(file_name.alias("file_name"), col("value").alias("line_text"))

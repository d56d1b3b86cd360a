"""Read CSV deliveries in any column order, matching columns by each file's header.

Quoted fields may span lines here, so files are not splittable and each is read by a single task.
Deliver large exports as multiple files.
"""

import csv
import re
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    replace,
    sort_array,
    struct,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import StringType

from starloom.functions.columns import any_of, first_matching_name
from starloom.model.table import Table
from starloom.operators.frames import literal_rows, union_all

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def read_by_header(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read CSV records into the table's schema, plus ``file_name``, ``line_text`` and ``reason``.

    Header matching is case-insensitive, unknown columns are dropped, and empty fields become null.
    A record with the wrong field count or an invalid number is rejected with a reason.
    A file with a missing or duplicate column is not parsed and yields one rejected row containing
    its header. Only headers and file paths are collected to the driver.
    """
    record_dfs, rejected_files = [], []
    for header, paths in sorted(_read_headers(spark, folder).collect()):
        header_names = [name.lower() for name in next(csv.reader([header]), [])]
        name_counts = Counter(header_names)
        if all(name_counts[column] == 1 for column in table.columns):
            record_dfs.append(_read_files(spark, paths, header_names, table))
        else:
            reason = (
                "repeated_column"
                if name_counts.keys() >= {*table.columns}
                else "missing_column"
            )
            rejected_files += [
                (unquote(path.rpartition("/")[2]), header, reason) for path in paths
            ]
    rejected_df = literal_rows(
        spark, rejected_files, "file_name string, line_text string, reason string"
    )
    return union_all([literal_rows(spark, [], table.schema), rejected_df, *record_dfs])


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct header line with the paths of the files that use it."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    first_block_lines = lines.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line_no")
    )
    headers = first_block_lines.groupBy("file_path").agg(
        min_by("value", "line_no").alias("header")
    )
    return headers.groupBy("header").agg(sort_array(collect_list("file_path")))


def _read_files(
    spark: SparkSession, paths: list[str], header_names: list[str], table: Table
) -> DataFrame:
    raw_columns = [f"cell_{index}" for index in range(len(header_names))]
    schema = ", ".join(f"{column} string" for column in [*raw_columns, "malformed"])
    # Spark reports paths as URIs but interprets input paths as glob patterns.
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths]
    rows = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(patterns)

    raw_values = {
        name: nullif(raw_columns[header_names.index(name)], lit(""))
        for name in table.columns
    }
    values = {
        column.name: raw_values[column.name].try_cast(column.dataType)
        for column in table.schema
    }
    numeric_columns = [
        column.name for column in table.schema if column.dataType != StringType()
    ]
    reason = first_matching_name(
        field_count=isnotnull("malformed"),
        invalid_number=any_of(
            raw_values[name].isNotNull() & values[name].isNull()
            for name in numeric_columns
        ),
    )
    line = coalesce("malformed", to_csv(struct(*raw_columns)))
    return rows.select(
        *(value.alias(name) for name, value in values.items()),
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        when(reason.isNotNull(), line).alias("line_text"),
        reason.alias("reason"),
    )

"""Text file sources and sinks, and SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV written by the reports keeps leading and trailing spaces and writes NULL
# as an empty field, so that reading it back with the same schema gives the
# same rows.
_CSV_WRITE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "compression": "none",
}
# On reading, an unquoted empty field is NULL and a quoted one ("") is the
# empty string.  The reader tells them apart only when its NULL marker is not
# the empty string, so it is set to a NUL character, which report text never
# holds.
_CSV_READ = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header line.  Without a schema every column is text;
    empty fields are NULL."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types (one extra pass)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def read_json_array(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A file holding one JSON array; one row per element, missing keys NULL.

    A multi-line JSON file is read by a single task, so large inputs should be
    split into many files.  Passing a schema saves the inference pass.
    """
    reader = spark.read.option("multiLine", "true").option("timestampNTZFormat", SOURCE_CSV["timestampNTZFormat"])
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


# Source files as other systems write them: quotes are doubled inside quoted
# fields, texts may hold line breaks, and times have microseconds.
SOURCE_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_source_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = False) -> DataFrame:
    """CSV whose texts may hold line breaks, quotes and outer spaces.  Without a
    schema columns are text, or with ``infer`` typed from the file.  As a file
    with line breaks is read by one task, large exports should be many files."""
    reader = spark.read.options(**SOURCE_CSV, multiLine="true", inferSchema=str(infer).lower())
    return (reader.schema(schema) if schema else reader).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Replace the folder ``path`` with uncompressed CSV part files."""
    df.write.mode("overwrite").options(**_CSV_WRITE).option("header", str(header).lower()).csv(path)


def write_csv_headerless(df: DataFrame, path: str) -> None:
    """As :func:`write_csv`, without a header line; NULL is an empty field."""
    write_csv(df, path, header=False)


def read_csv_back(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the report's schema."""
    return (
        spark.read.options(**_CSV_READ)
        .option("header", str(header).lower())
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword and run ``query``."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)

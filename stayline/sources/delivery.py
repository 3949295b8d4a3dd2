"""Read and write the four raw sources as CSV. Each source is a single file or a directory of files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from stayline.errors import SourceError
from stayline.functions.values import quoted, normalize_missing_values
from stayline.session import map_concurrently
from stayline.sources import files
from stayline.sources.records import SpanningRecords
from stayline.sources.schemas import RAW_SOURCES, SCHEMAS, TEXT, build_schema

# RFC 4180 quoting. Spark's defaults would treat backslashes as escapes and trim whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
STRICT_CSV_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"}

# `from_csv` treats the noncharacter U+FFFF as a record terminator, so it is escaped before parsing.
ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}

# Sources with free-text columns, where a quoted value may span multiple lines.
FREE_TEXT_SOURCES = ("churn_status", "sociodemo")


@dataclass(frozen=True)
class RawSourceFiles:
    """The path of each raw source, and which sources may contain multiline quoted values."""

    paths: Mapping[str, str]
    multiline: Sequence[str] = FREE_TEXT_SOURCES

    @classmethod
    def in_folder(
        cls, folder: str, multiline: Sequence[str] = FREE_TEXT_SOURCES
    ) -> Self:
        """Create an instance for sources stored as `<name>.csv` under `folder`."""
        return cls({name: f"{folder}/{name}.csv" for name in RAW_SOURCES}, multiline)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a source with its declared schema."""
        if name not in self.paths:
            raise SourceError(f"No path was given for the source {name}")
        return read_csv(spark, self.paths[name], SCHEMAS[name], name in self.multiline)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as UTF-8 CSV with a header, one file per partition."""
    df.write.mode(mode).options(**CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV with a declared schema, converting empty strings and NaN to null.

    Columns are matched by header name, ignoring order and case. Extra columns are appended as strings. The read
    fails if the path or a required column is missing, or if a value cannot be cast to its declared type.

    With `multiline`, an extra scan locates line breaks inside quoted values so that the affected files remain
    splittable across tasks. An unterminated quote, as in a truncated file, then fails the read instead of silently
    consuming the following rows. Without `multiline`, a row that spans lines is treated as malformed.
    """
    if not files.exists(spark, path):
        raise SourceError(f"No source at {path}")
    line_sep = _detect_line_separator(spark, path)
    # An explicit LF separator preserves carriage returns inside quotes. Spark detects other line endings itself.
    options = {
        **STRICT_CSV_OPTIONS,
        **({"lineSep": line_sep} if line_sep == "\n" else {}),
    }
    header = spark.read.options(**options).csv(path).columns

    header_lookup = {name.lower(): name for name in header}
    if missing_cols := [
        name for name in schema.names if name.lower() not in header_lookup
    ]:
        raise SourceError(f"{path} lacks the required columns {missing_cols}")
    typed_cols = [
        _cast_to_declared_type(header_lookup.pop(field.name.lower()), field)
        for field in schema
    ]

    df = (
        spark.read.schema(build_schema(**dict.fromkeys(header, TEXT)))
        .options(**options)
        .csv(path)
    )
    if (
        multiline
        and (spanning := SpanningRecords.find(spark, path, line_sep[-1])).files
    ):
        df = df.filter(~F.col("_metadata.file_path").isin(spanning.files)).union(
            _parse_records(spanning.records(), header)
        )
    return normalize_missing_values(
        df.select(*typed_cols, *map(quoted, header_lookup.values()))
    )


def read_raw_sources(
    spark: SparkSession, source_files: RawSourceFiles
) -> dict[str, DataFrame]:
    """Read the four raw sources into DataFrames keyed by source name."""
    return dict(
        zip(
            RAW_SOURCES,
            map_concurrently(
                spark, lambda name: source_files.read(spark, name), RAW_SOURCES
            ),
        )
    )


def write_raw_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> RawSourceFiles:
    """Export tables as CSV that round-trips through `read_raw_sources`. Never overwrites existing data."""

    def export_source(name: str) -> bool:
        write_csv(sources[name], f"{folder}/{name}.csv")
        string_cols = [
            quoted(column)
            for column, dtype in sources[name].dtypes
            if dtype == "string"
        ]
        return (
            not sources[name]
            .filter(F.concat_ws("", *string_cols).rlike(r"[\n\r]"))
            .isEmpty()
        )

    has_newlines = map_concurrently(spark, export_source, sources)
    return RawSourceFiles.in_folder(
        folder,
        tuple(
            name for name, is_multiline in zip(sources, has_newlines) if is_multiline
        ),
    )


def _cast_to_declared_type(name: str, field: StructField) -> Column:
    """Cast a string column to its declared type.

    Unlike the CSV reader's built-in conversion, this accepts formats written by other tools: case-insensitive
    nan and inf, and integers with a trailing .0.
    """
    raw = F.col(quoted(name))
    if field.dataType == TEXT:
        return raw.alias(field.name)
    integer_str = F.when(
        raw.contains("."), F.regexp_replace(raw, r"\.0+$", "")
    ).otherwise(raw)
    normalized = integer_str if isinstance(field.dataType, IntegralType) else raw
    cast_error = F.raise_error(
        f"A value of {field.name} is not a {field.dataType.simpleString()}"
    )
    return F.when(
        raw.isNotNull(), F.coalesce(normalized.try_cast(field.dataType), cast_error)
    ).alias(field.name)


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse complete CSV records into string columns. A header mismatch in any file fails the read."""
    fields = F.from_csv(
        _escape_text(F.col("text")),
        build_schema(**dict.fromkeys(header, TEXT)).toDDL(),
        STRICT_CSV_OPTIONS,
    )
    header_matches = F.lower(F.to_csv(fields)) == F.lower(
        F.to_csv(F.struct(*[_escape_text(F.lit(name)) for name in header]))
    )
    header_error = F.raise_error(f"The header of a file is not {list(header)}")
    is_data_row = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    parsed_df = records_df.filter(is_data_row).select(fields.alias("fields"))
    return parsed_df.select(
        *[_unescape_text(F.col("fields")[name]).alias(name) for name in header]
    )


def _escape_text(text: Column) -> Column:
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape_text(text: Column) -> Column:
    for character, escape in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator (LF, CR or CRLF) from the first line."""
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None or "\r" not in first_line.value:
        return "\n"
    return "\r" if "\r" in first_line.value[:-1] else "\r\n"

"""Parse manually maintained CSV with strict validation, per-file headers, null markers and typing.

Files are represented as a DataFrame of *lines*, with ``file_name``, ``line_no`` (1 is the header)
and ``line_text``. Spark's CSV reader cannot report an unclosed quote, distinguish too few fields
from too many or use each file's own header, so lines are split with regular expressions instead.
For large files, prefer :mod:`tablewright.sources.csv_files`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    decode,
    expr,
    format_string,
    inline_outer,
    length,
    lit,
    lower,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablewright.errors import SchemaError
from tablewright.expressions import (
    Names,
    Schema,
    as_list,
    as_schema,
    quoted,
    sql_string_literal,
)
from tablewright.functions.conversion import parse_or_fail, parse_or_null, text_is_true
from tablewright.operators.joins import lookup

# The default pandas NA values, for files that were written to be read with pandas.
COMMON_NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A DecimalType candidate resolves to the smallest precision and scale that fit the column.
NUMBER_TYPES = (LongType(), DecimalType())
INFERRED_TYPES = (LongType(), DoubleType(), DecimalType(), BooleanType())

PLAIN_NUMBER_PATTERN = r"\A[+-]?(?=[.]?[0-9])0*+([0-9]*+)[.]?([0-9]*?)0*\z"
"""Matches an integer or decimal, capturing the significant digits before and after the point."""

_MAX_DOUBLE_DIGITS, _MAX_DECIMAL_DIGITS = 15, 38


def _literal(characters: str) -> str:
    """Escape characters for use in a regex, inside or outside a character class."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect and parsing options. An empty field is always null."""

    delimiter: str = ","
    quote: str = '"'
    double_quote: bool = True
    """Whether a doubled quote inside a quoted field represents a literal quote."""
    escape: str = ""
    """The escape character; disabled by default."""
    skip_initial_space: bool = False
    line_terminator: str | None = None
    encoding: str = "UTF-8"
    null_markers: Sequence[str] = ()
    column_null_markers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_record_bytes: int = 128 << 20
    """Prevents an unmatched quote from turning much of a large file into a single record."""

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or len(self.quote) != 1 or len(self.escape) > 1:
            raise ValueError(
                "The delimiter, the quote and the escape are single characters"
            )

    def records(self, content: Column) -> Column:
        """Split a file into records. Quoted fields may span lines; blank lines are skipped."""
        terminators = _literal(self.line_terminator or "\r\n")
        field_pattern = f"{self._padding}(?:{self._quoted})?+{self._plain(terminators)}"
        record_pattern = f"(?s)(?![{terminators}]|\\z){field_pattern}(?:{_literal(self.delimiter)}{field_pattern})*+"
        return regexp_extract_all(content, lit(record_pattern), 0)

    def raw_fields(self, line: Column) -> Column:
        """Split a line into fields without removing their quotes."""
        separator = _literal(self.delimiter)
        field_pattern = (
            f"(?s){self._padding}((?:{self._quoted})?+{self._plain()}){separator}"
        )
        fields = regexp_extract_all(self._terminated(line), lit(field_pattern), 1)
        if self.escape or self.skip_initial_space:
            return fields
        plain_fields = split(line, re.escape(self.delimiter))
        return when(line.contains(self.quote), fields).otherwise(plain_fields)

    def leaves_quote_open(self, line: Column) -> Column:
        field_start = f"{self._padding}(?:{self._quoted}|(?!{_literal(self.quote)}))"
        balanced_pattern = (
            f"(?s)\\A(?:{field_start}{self._plain()}{_literal(self.delimiter)})*+\\z"
        )
        return line.contains(self.quote) & ~self._terminated(line).rlike(
            balanced_pattern
        )

    def unquoted(self, raw: Column) -> Column:
        """Unquote and unescape a raw field."""
        quote = _literal(self.quote)
        escape = _literal(self.escape)
        pattern = f"(?s)\\A{quote}({self._inside_quotes}){quote}(.*)"
        inner = regexp_replace(
            regexp_extract(raw, pattern, 1), f"(?s)[{quote}{escape}](.)", "$1"
        )

        def unescape(text: Column) -> Column:
            return regexp_replace(text, f"(?s){escape}(.)", "$1") if escape else text

        unquoted_value = concat(inner, unescape(regexp_extract(raw, pattern, 2)))
        return when(raw.startswith(self.quote), unquoted_value).otherwise(unescape(raw))

    def or_null(self, name: str, value: Column) -> Column:
        """Replace empty strings and the named column's null markers with null."""
        markers = ["", *self.null_markers, *self.column_null_markers.get(name, ())]
        return when(~value.isin(markers), value).alias(name)

    def _terminated(self, line: Column) -> Column:
        return concat(line, lit(self.delimiter))

    @property
    def _padding(self) -> str:
        return " *+" if self.skip_initial_space else ""

    @property
    def _inside_quotes(self) -> str:
        """Regex for the contents of a quoted field.

        Like the other patterns here, it is possessive so long fields cannot overflow the stack.
        """
        quote = _literal(self.quote)
        escape = _literal(self.escape)
        doubled = f"|{quote}{quote}" if self.double_quote else ""
        escaped = f"|{escape}." if escape else ""
        return f"(?:[^{quote}{escape}]++{doubled}{escaped})*+"

    @property
    def _quoted(self) -> str:
        return f"{_literal(self.quote)}{self._inside_quotes}{_literal(self.quote)}"

    def _plain(self, terminators: str = "") -> str:
        char_class = f"[^{_literal(self.delimiter + self.escape)}{terminators}]"
        return (
            f"(?:{char_class}++|{_literal(self.escape)}.)*+"
            if self.escape
            else f"{char_class}*+"
        )


DEFAULT_CSV_FORMAT = CsvFormat()


def read_lines(
    spark: SparkSession, path: str, csv: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the files under a path as lines. Files are read in parallel, each by a single task."""
    content = regexp_replace(decode("content", csv.encoding), r"\A\x{feff}", "")
    return (
        spark.read.load(path, format="binaryFile")
        .select("path", posexplode(csv.records(content)).alias("index", "line_text"))
        .selectExpr("path AS file_name", "index + 1 AS line_no", "line_text")
    )


def read_headers(
    lines: DataFrame, csv: CsvFormat = DEFAULT_CSV_FORMAT, *, keep_case: bool = False
) -> DataFrame:
    """Return each ``file_name`` with its ``header``: the column names, lowercased by default."""
    names = transform(csv.raw_fields(col("line_text")), lambda raw: csv.unquoted(raw))
    header = names if keep_case else transform(names, lambda name: lower(name))
    return lines.filter("line_no = 1").select("file_name", header.alias("header"))


def validate_files(lines: DataFrame, csv: CsvFormat = DEFAULT_CSV_FORMAT) -> DataFrame:
    """Return ``header``, ``record_count``, ``malformed_count`` and ``first_bad_line`` per file.

    A record is malformed if it has an unclosed quote or more fields than the header. Additional
    file-level columns in ``lines``, such as the folder, are preserved.
    """
    file_columns = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    line_text = col("line_text")
    line_stats = lines.groupBy(
        *file_columns,
        expr("line_no != 1").alias("is_record"),
        size(csv.raw_fields(line_text)).alias("width"),
        csv.leaves_quote_open(line_text).alias("is_open"),
    ).agg(expr("count(*) AS line_count"), expr("min(line_no) AS first_line"))
    is_malformed = "is_record AND (is_open OR width > array_size(header))"
    return (
        lookup(line_stats, read_headers(lines, csv), "file_name")
        .groupBy(*file_columns, "header")
        .agg(
            expr("sum(if(is_record, line_count, 0)) AS record_count"),
            expr(f"sum(if({is_malformed}, line_count, 0)) AS malformed_count"),
            expr(f"min(if({is_malformed}, first_line, NULL)) AS first_bad_line"),
        )
    )


def column_names(headers: DataFrame) -> list[str]:
    """Return column names from all headers in position order, deduplicated case-insensitively."""
    names_df = headers.select(posexplode("header").alias("position", "name")).filter(
        "name != ''"
    )
    deduped_df = names_df.groupBy(lower("name")).agg(
        F.min(struct("position", "name")).alias("first")
    )
    return [name for _, name in sorted(row["first"] for row in deduped_df.collect())]


def parse_string_columns(
    lines: DataFrame,
    names: Sequence[str],
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Parse the named columns as strings, resolving them against each file's header.

    Short records are padded with nulls. A malformed record or a header missing a requested column
    fails the job. If ``accepted`` rows from :func:`validate_files` are provided, only those files
    are parsed and their missing columns are null.
    """
    headers = read_headers(lines, csv) if accepted is None else accepted
    return parse_records(
        lines.filter("line_no != 1"), headers, names, csv, accepted is None
    )


def parse_records(
    records: DataFrame,
    headers: DataFrame,
    names: Sequence[str],
    csv: CsvFormat,
    is_strict: bool,
) -> DataFrame:
    """Like :func:`parse_string_columns`, for records already separated from their headers."""
    positions = ", ".join(
        f"int(array_position(header, lower({sql_string_literal(n)}))) - 1"
        for n in names
    )
    headers = headers.withColumn(
        "header", transform("header", lambda name: lower(name))
    )
    headers = headers.selectExpr(
        "file_name", "array_size(header) AS width", f"array({positions}) AS places"
    )
    line_text = col("line_text")
    records = records.select("file_name", "line_no", line_text)
    records = lookup(records, headers, "file_name", "left" if is_strict else "inner")
    records = records.withColumn("split", csv.raw_fields(line_text))

    has_missing_column = expr(f"{is_strict} AND coalesce(array_min(places), -1) < 0")
    error_reason = (
        when(has_missing_column, f"the header lacks one of {names}")
        .when(csv.leaves_quote_open(line_text), "a quote is left open")
        .when(expr("size(split) > width"), "there are more fields than in the header")
    )
    line_ref = expr("coalesce(string(line_no), concat('<', left(line_text, 80), '>'))")
    error_message = format_string(
        "Malformed CSV in %s, line %s: %s", "file_name", line_ref, error_reason
    )
    projection = ", ".join(
        f"get(split, places[{i}]) {quoted(name)}" for i, name in enumerate(names)
    )
    record = when(error_reason.isNull(), expr(f"struct({projection})"))

    def parse_field(name: str) -> Column:
        return csv.or_null(name, csv.unquoted(col(quoted(name))))

    # The generator blocks predicate pushdown, which would duplicate the parsing in later filters.
    validated = inline_outer(array(record.otherwise(raise_error(error_message))))
    return records.select(validated).select(*map(parse_field, names))


def infer_schema(
    df: DataFrame,
    candidates: Sequence[DataType] = INFERRED_TYPES,
    keep_text: Names = (),
    earlier: StructType | None = None,
) -> StructType:
    """Infer the first candidate type that fits each string column, falling back to string.

    Doubles are limited to 15 digits, so long IDs never collide through precision loss. Scientific
    notation is numeric only when declared, since a value such as ``12E3`` could also be a code.

    A column in the ``earlier`` schema keeps its type as long as the values fit, and decimals are
    widened as needed. Codes therefore remain strings even if all values in one load look numeric.
    """

    def profile_column(name: str) -> Column:
        value = col(quoted(name))
        int_digits, frac_digits = (
            length(regexp_extract(value, PLAIN_NUMBER_PATTERN, n)) for n in (1, 2)
        )
        is_long = parse_or_null(value, LongType()).isNotNull() | value.isNull()
        return struct(
            bool_and(lower(value).isin("true", "false")).alias("is_boolean"),
            bool_and(value.rlike(PLAIN_NUMBER_PATTERN)).alias("is_number"),
            bool_and(is_long).alias("is_long"),
            F.max(int_digits).alias("whole"),
            F.max(frac_digits).alias("fraction"),
        )

    def match_type(stats: Row, candidate: DataType) -> DataType | None:
        digits = max(stats.whole + stats.fraction, 1) if stats.is_number else math.inf
        match candidate:
            case BooleanType():
                return candidate if stats.is_boolean else None
            case LongType():
                return candidate if stats.is_number and stats.is_long else None
            case DoubleType():
                return candidate if digits <= _MAX_DOUBLE_DIGITS else None
            case DecimalType():
                fits = digits <= _MAX_DECIMAL_DIGITS
                return DecimalType(digits, stats.fraction) if fits else None
        raise ValueError(
            f"{candidate.simpleString()} is never inferred; declare the columns"
        )

    def evolve_type(stats: Row, previous_type: DataType | None) -> DataType | None:
        if stats.is_number is None:
            return previous_type
        match previous_type:
            case DecimalType(precision=precision, scale=scale):
                int_digits = max(stats.whole, precision - scale)
                frac_digits = max(stats.fraction, scale)
                merged_stats = Row(
                    is_number=stats.is_number, whole=int_digits, fraction=frac_digits
                )
                return match_type(merged_stats, previous_type)
            case BooleanType() | LongType() | DoubleType():
                return match_type(stats, previous_type)
            case NumericType():
                return None
        return previous_type

    schema = StructType()
    previous_types = {column.name.lower(): column.dataType for column in earlier or ()}
    for name, stats in zip(
        df.columns, df.select(*map(profile_column, df.columns)).first()
    ):
        column_candidates = () if name in as_list(keep_text) else candidates
        matching_types = filter(
            None, (match_type(stats, candidate) for candidate in column_candidates)
        )
        evolved_type = evolve_type(stats, previous_types.get(name.lower()))
        schema.add(name, evolved_type or next(matching_types, StringType()))
    return schema


def cast_to_schema(df: DataFrame, schema: StructType, is_declared: bool) -> DataFrame:
    """Cast string columns to a schema. A value that cannot be parsed exactly fails the job.

    A declared boolean is never null: any value not recognized as true is false.
    """

    def cast_column(column: StructField) -> Column:
        value = col(quoted(column.name))
        if isinstance(column.dataType, StringType):
            return value
        if isinstance(column.dataType, BooleanType) and is_declared:
            return text_is_true(value)
        return parse_or_fail(value, column.dataType, column.name)

    return df.select(*map(cast_column, schema)).toDF(*schema.names)


def parse_csv(
    lines: DataFrame,
    columns: Schema | None = None,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
    *,
    keep_text: Names = (),
    default_names: Sequence[str] = (),
) -> DataFrame:
    """Parse lines using the declared schema, or else the header names with inferred types.

    Type inference is skipped for ``keep_text`` columns, such as codes with leading zeros. If there
    is no declared schema and no header, ``default_names`` provides the column names.
    """
    schema = None if columns is None else as_schema(columns)
    names = (
        schema.names
        if schema
        else column_names(read_headers(lines, csv)) or default_names
    )
    if not names:
        raise SchemaError("There is no header to take the columns from")
    raw_df = parse_string_columns(lines, names, csv)
    return cast_to_schema(
        raw_df, schema or infer_schema(raw_df, keep_text=keep_text), schema is not None
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Schema | None = None,
    csv: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read the files under a path and parse them with :func:`parse_csv`."""
    return parse_csv(read_lines(spark, path, csv), columns, csv)

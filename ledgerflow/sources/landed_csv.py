"""Landed CSV files of transactions: lines with their location, parsing, quarantine.

The files are read as text split on ``\\n`` only, so a trailing carriage
return stays visible and is removed per line.  Well-formed lines become
typed rows in a single map-only pass: no shuffle, no join.

Line numbers are needed only for the lines put aside.  A file split is read
by one task in order, so a line's index inside its split is its row id
minus the split's first row id, and the split's offset in its file is the
running sum of the line counts of the earlier splits of that file.  That
per-split table has one row per file split; only the quarantined lines are
joined to it, so no large table is shuffled to number lines.

Parsing follows these rules: a leading byte-order mark and a trailing
carriage return are dropped; empty lines and lines equal to the header are
skipped; fields split on commas outside double quotes, a quoted field loses
its quotes and a doubled quote is one quote; nothing is trimmed.  A line is
well-formed when it has exactly as many fields as the schema and every
non-empty cell parses as its column's type.  Empty cells and ``NULL`` are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import TRANSACTIONS

# Tokens a cell may hold to mean "no value".
NULL_TOKENS = ("", "NULL")

# One field after a separating comma: any mix of quoted parts (with "" as an
# escaped quote), other text and lone quotes.  Lines get a leading comma first so
# every field, the first and empty ones included, is one non-empty match.  The
# possessive quantifiers keep the matcher's stack flat on very long cells.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'
QUOTED_PART = r'"((?:[^"]++|"")*+)"'
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"


# Malformed lines kept aside with their location and the reason.
QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def header_line(schema: T.StructType = TRANSACTIONS) -> str:
    return ",".join(schema.fieldNames())


def _path_part(root: str) -> str:
    """The path of ``root`` without scheme and authority: ``s3a://b/x`` -> ``/x``."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if root.startswith("file:"):
        return root[len("file:"):]
    return root


def relative_path(path: Column, root: str) -> Column:
    """Path of a listed file below ``root``, decoded from its URI form."""
    marker = _path_part(root).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    at = F.instr(plain, marker)
    return F.when(at > 0, F.substring(plain, at + len(marker), F.length(plain))).otherwise(plain)


def line_source_columns() -> list[Column]:
    """Columns a text scan must carry so its lines can be numbered later."""
    return [
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
    ]


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every file under ``folder`` (split on ``\\n`` only) with their split."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(*line_source_columns())
    )


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Add ``__id`` to lines read straight from a text scan (no shuffle in between)."""
    return raw.withColumn("__id", F.monotonically_increasing_id())


def split_offsets(numbered: DataFrame) -> DataFrame:
    """One row per file split: its first row id and the lines of earlier splits of its file."""
    splits = numbered.groupBy("__path", "__block").agg(
        F.min("__id").alias("__first_id"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "__path", "__block", "__first_id", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__offset")
    )


def locate(numbered: DataFrame, offsets: DataFrame, folder: str) -> DataFrame:
    """``numbered`` rows with ``file_name`` (relative to ``folder``) and 1-based ``line_no``."""
    joined = numbered.join(offsets, ["__path", "__block"])
    return joined.withColumns(
        {
            "file_name": relative_path(F.col("__path"), folder),
            "line_no": F.col("__id") - F.col("__first_id") + F.col("__offset") + 1,
        }
    )


def number_lines(raw: DataFrame, folder: str) -> DataFrame:
    """file_name, line_no, line for every raw line of a text scan."""
    numbered = with_row_ids(raw)
    return locate(numbered, split_offsets(numbered), folder).select("file_name", "line_no", "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: file_name, line_no, line.

    ``file_name`` is the file's path relative to ``folder``; ``line`` is the
    text without its ``\\n``.  Large files are split across tasks like any
    text scan; nothing gathers a file in one task.
    """
    return number_lines(text_lines(spark, folder), folder)


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\ufeff", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line, unquoted; commas inside double quotes do not split."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            F.contains(f, F.lit('"')), F.replace(F.regexp_replace(f, QUOTED_PART, "$1"), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def _cell(fields: Column, i) -> Column:
    value = F.get(fields, i)
    return F.when(~value.isin(*NULL_TOKENS), value)


def _parse_cell(cell: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok) for one cell; ok is FALSE when a non-NULL cell does not parse."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        typed = F.when(cell.rlike(INT_PATTERN), cell.try_cast(data_type))
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        typed = F.when(cell.rlike(DOUBLE_PATTERN), cell.try_cast(data_type))
    else:
        typed = cell.cast(data_type)
    ok = cell.isNull() | typed.isNotNull()
    return typed, ok


@dataclass(frozen=True)
class ParsedCsv:
    """Landed lines classified into typed rows and malformed lines with a reason."""

    classified: DataFrame
    offsets: DataFrame
    folder: str
    schema: T.StructType

    @property
    def rows(self) -> DataFrame:
        """Typed rows of the well-formed lines, repeats kept."""
        return self.classified.where(F.col("reason").isNull()).select("row.*")

    @property
    def quarantine(self) -> DataFrame:
        """Malformed lines with file_name, line_no, line (carriage return removed) and reason."""
        bad = self.classified.where(F.col("reason").isNotNull())
        return locate(bad, self.offsets, self.folder).select(
            "file_name", "line_no", F.regexp_replace(F.col("line"), r"\r\z", "").alias("line"), "reason"
        )


def file_headers(numbered: DataFrame, schema: T.StructType = TRANSACTIONS) -> DataFrame:
    """One row per file: its first non-empty line, how many fields that has, and the position
    of each schema column in it (ASCII case ignored, the first if named twice, NULL if missing).
    """
    lines = numbered.select("__path", "__block", "__id", clean_line(F.col("line")).alias("__text"))
    first = lines.where(F.col("__text") != "").groupBy("__path").agg(
        F.min_by("__text", F.struct("__block", "__id")).alias("__header_text")
    )
    named = first.withColumn("__names", split_fields(F.translate("__header_text", ascii_uppercase, ascii_lowercase)))
    positions = [F.array_position("__names", f.name.lower()) for f in schema.fields]
    return named.select(
        "__path",
        "__header_text",
        F.size("__names").alias("__width"),
        F.array(*[F.when(p > 0, (p - 1).cast("int")) for p in positions]).alias("__positions"),
    )


def classify(numbered: DataFrame, schema: T.StructType = TRANSACTIONS, header_order: str = "declared") -> DataFrame:
    """Keep the split columns and add ``reason`` (NULL when well-formed) and a typed ``row``.

    Empty and header lines are dropped.  ``reason`` is ``field_count`` when
    the field count is wrong, else ``bad_value`` when some cell does not
    parse as its column's type.  With ``header_order="declared"`` every
    file's columns are in the schema's order (one map-only pass).  With
    ``"per_file"`` each file's first non-empty line names its columns, in any
    order: columns that it lacks are NULL, unknown ones are ignored, and every
    line needs as many fields as it has.  That costs another pass over the
    lines and a join with a table of one row per file.
    """
    text = clean_line(F.col("line"))
    if header_order == "declared":
        kept = numbered.withColumn("__text", text).where(
            (F.col("__text") != "") & (F.col("__text") != header_line(schema))
        )
        position, width = [F.lit(i) for i in range(len(schema.fields))], F.lit(len(schema.fields))
    elif header_order == "per_file":
        kept = numbered.join(file_headers(numbered, schema), "__path").withColumn("__text", text)
        kept = kept.where((F.col("__text") != "") & (F.col("__text") != F.col("__header_text")))
        position, width = [F.get(F.col("__positions"), i) for i in range(len(schema.fields))], F.col("__width")
    else:
        raise ValueError(f"unknown header order {header_order!r}")
    # A generated column: filters on what is derived from it cannot copy the split below it.
    kept = kept.select("*", F.inline(F.array(F.struct(split_fields(F.col("__text")).alias("__fields")))))
    typed, oks = [], []
    for i, field in enumerate(schema.fields):
        value, ok = _parse_cell(_cell(F.col("__fields"), position[i]), field.dataType)
        typed.append(value.alias(field.name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    width_ok = F.size("__fields") == width
    reason = F.when(~width_ok, F.lit("field_count")).when(~all_ok, F.lit("bad_value"))
    return kept.select(
        "__path", "__block", "__id", "line", reason.alias("reason"), F.struct(*typed).alias("row")
    )


def parse_numbered(
    numbered: DataFrame, folder: str, schema: T.StructType = TRANSACTIONS, header_order: str = "declared"
) -> ParsedCsv:
    """Parse lines that carry ``__path``, ``__block`` and ``__id`` (see ``with_row_ids``)."""
    return ParsedCsv(classify(numbered, schema, header_order), split_offsets(numbered), folder, schema)


def read_transactions_csv(
    spark: SparkSession, folder: str, schema: T.StructType = TRANSACTIONS, header_order: str = "declared"
) -> ParsedCsv:
    """Parse every landed file under ``folder`` with the declared schema."""
    return parse_numbered(with_row_ids(text_lines(spark, folder)), folder, schema, header_order)


def infer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Spark's own CSV reader with a header and type inference (types depend on the data)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )


def inferred_schema(df: DataFrame) -> DataFrame:
    """One row per inferred column: position, name and Spark type."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")

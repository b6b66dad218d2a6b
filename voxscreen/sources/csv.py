"""Comma-separated text: typed reads, type reports and landing folders.

Uploaded files arrive in a landing folder with their own header lines, and
headers differ between files (reordered columns, a trailing blank column, a
missing measurement).  Binding by position would silently swap values, so
`read_landing` binds every file by header name:

1. All '.csv' files are read once as text.  Each line gets its file, its
   split start and a row id taken right at the scan, and lines are numbered
   within their file from those (`number_lines`), with no per-file window
   over the lines themselves.  The numbered lines are staged as Parquet,
   each with its file's layout.
2. Line 0 of each file is its header.  Distinct headers (layouts; few) come
   to the driver.
3. Every line is split into its fields by Spark's CSV parser (`from_csv`)
   once, and each required column is taken from its position in the line's
   layout, so all layouts are parsed in one pass.  Files missing a required
   column are rejected by name and not parsed.
"""

from __future__ import annotations

import csv as _csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxscreen import workspace
from voxscreen.functions.sqltext import string_lit
from voxscreen.sources.sinks import write_parquet

TYPE_NAMES = {
    "IntegerType": "int",
    "LongType": "bigint",
    "DoubleType": "double",
    "FloatType": "float",
    "TimestampType": "timestamp",
    "TimestampNTZType": "timestamp",
    "DateType": "date",
    "StringType": "string",
    "BooleanType": "boolean",
    "DecimalType": "decimal",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Read CSV with a header.  Without a schema, column types are inferred
    from the values (an extra pass); with one, no inference pass is made and
    the header must match the schema's names."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def type_name(data_type) -> str:
    """Short SQL-style name of a Spark data type."""
    return TYPE_NAMES.get(type(data_type).__name__, data_type.simpleString())


def describe_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position, column_name, inferred_type and n_rows (the table's row count)."""
    n_rows = df.count()
    rows = [(i + 1, f.name, type_name(f.dataType), n_rows) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string, n_rows bigint")


def scan_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of matching files with file_path, file_name, its line number
    in the file (0 for the header line) and the file's layout."""
    text = (spark.read.option("pathGlobFilter", pattern).text(folder)
            .select("value",
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row_id")))
    return number_lines(text)


def number_lines(df: DataFrame) -> DataFrame:
    """Add `line_no`, each line's 0-based position in its file, and `layout`,
    the hash of its file's header line.

    Row ids are consecutive within a file split, so a line's number is the
    number of lines in earlier splits of its file plus its offset in its own
    split.  The window runs over one row per split, never over lines.
    """
    splits = df.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_row_id").alias("_first"),
                                                   F.min_by(F.xxhash64("value"), "_row_id").alias("_hash"))
    in_order = Window.partitionBy("file_path").orderBy("_block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            F.first("_hash").over(in_order).alias("layout"))
    numbered = df.join(offsets, ["file_path", "_block"])
    return numbered.select(*[c for c in df.columns if not c.startswith("_")],
                           (F.col("_offset") + F.col("_row_id") - F.col("_first")).alias("line_no"), "layout")


def header_names(header: str, sep: str = ",") -> list[str]:
    """Column names of a header line; a blank name becomes `_c<position>`,
    as Spark names it."""
    names = next(_csv.reader([header], delimiter=sep)) if header else []
    return [n if n.strip() else f"_c{i}" for i, n in enumerate(names)]


def file_headers(lines: DataFrame) -> DataFrame:
    """file_path, file_name and header line of every scanned file."""
    return lines.where(F.col("line_no") == 0).select("file_path", "file_name", F.col("value").alias("header"))


def scan_headers(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """file_path, file_name and header line of every matching file, as
    `file_headers` gives them, from one scan and without numbering lines.

    Only lines of each file's first split are kept; row ids are consecutive
    within a split, so the line with the smallest id there is the header.
    The smallest (id, line) is kept by partial aggregation per file.
    """
    first = (spark.read.option("pathGlobFilter", pattern).text(folder)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.struct(F.monotonically_increasing_id().alias("id"), "value").alias("_line")))
    return (first.groupBy("file_path", "file_name").agg(F.min("_line").alias("_line"))
            .select("file_path", "file_name", F.col("_line.value").alias("header")))


def header_status(headers: DataFrame, required: Sequence[str], sep: str = ",") -> DataFrame:
    """Check each file's header against the required names (exact, case-
    sensitive): 'missing_column' when any is absent, else 'extra_column' when
    the header has other names (a blank one included), else 'reordered' when
    their order differs, else 'ok'; `missing` counts absent names."""
    req = F.expr("array(" + ", ".join(string_lit(r) for r in required) + ")")
    names = F.udf(lambda header: header_names(header, sep), "array<string>")("header")
    missing = F.size(F.array_except(req, names))
    extra = F.size(F.filter(names, lambda n: ~F.array_contains(req, n)))
    in_order = F.filter(names, lambda n: F.array_contains(req, n))
    status = (F.when(missing > 0, F.lit("missing_column"))
              .when(extra > 0, F.lit("extra_column"))
              .when(in_order != req, F.lit("reordered"))
              .otherwise(F.lit("ok")))
    return headers.select("file_path", "file_name", status.alias("status"),
                          F.when(missing > 0, missing).otherwise(F.lit(0)).alias("missing"))


def read_landing(spark: SparkSession, folder: str, required: Sequence[str], sep: str = ",",
                 value_type: str = "double", staging: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read every '.csv' file in `folder`, binding columns by header name.

    Returns (lines, rejected).  `lines` has file_name, row_no (1-based data
    line order in its file) and every required column as `value_type`
    (empty or unparsable cells are null).  `rejected` has file_name and the
    missing names of files whose header lacks a required column; their
    lines are not read.

    The text is scanned and numbered once and staged as Parquet under
    `staging`, a folder that must not exist yet (a fresh run folder in the
    workspace by default); headers and data lines are read from there.  All layouts are parsed in one pass:
    each line is split into its fields once, and a table with one row per
    layout gives the position of every required column in that layout.
    """
    if staging is None:
        staging = f"{workspace.new_run_dir(spark, 'landing_lines')}/lines"
    write_parquet(scan_lines(spark, folder), staging)
    lines = spark.read.parquet(staging)
    headers = file_headers(lines).withColumn("layout", F.xxhash64("header"))
    layouts = headers.groupBy("layout").agg(F.first("header").alias("header")).collect()
    accepted, rejected = [], []
    for layout in layouts:
        names = header_names(layout["header"], sep)
        absent = [r for r in required if r not in names]
        if absent:
            rejected.append((layout["layout"], ",".join(absent)))
        else:
            accepted.append((layout["layout"], [names.index(r) for r in required], len(names)))
    out_schema = ", ".join(["file_name string", "row_no int"] + [f"`{c}` {value_type}" for c in required])
    if accepted:
        width = max(w for _, _, w in accepted)
        positions = spark.createDataFrame([(lid, pos) for lid, pos, _ in accepted],
                                          "layout bigint, _positions array<int>")
        # Parse each line once into a struct of strings, turn it into an
        # array once, then index it; the parse is referenced many times, so
        # Spark keeps it in its own projection instead of repeating it.
        fields = F.from_csv("value", ", ".join(f"_f{i} string" for i in range(width)), {"sep": sep})
        parsed = (lines.where(F.col("line_no") > 0)
                  .join(F.broadcast(positions), "layout")
                  .select("file_name", F.col("line_no").cast("int").alias("row_no"), "_positions",
                          fields.alias("_r")))
        cells = parsed.select("file_name", "row_no", "_positions",
                              F.array(*[F.col(f"_r._f{i}") for i in range(width)]).alias("_cells"))
        out = cells.select("file_name", "row_no",
                           *[F.get("_cells", F.col("_positions")[i]).try_cast(value_type).alias(c)
                             for i, c in enumerate(required)])
    else:
        out = spark.createDataFrame([], out_schema)
    bad = spark.createDataFrame(rejected or [(0, "")], "layout bigint, missing_columns string")
    rejected_files = headers.join(bad.where(F.col("missing_columns") != ""), "layout") \
                            .select("file_name", "missing_columns")
    return out, rejected_files

"""Header CSV extracts: typed landing and column-type inference.

Files are read by Spark's CSV source (distributed; one task per file split,
or per file when quoted line breaks require ``multiLine``).  Every field is
read as text first, so that missing-value tokens can be recognised exactly,
and then cast to the declared type.  A value that does not parse as its
declared numeric, boolean or timestamp type fails the load instead of
silently becoming NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from lakeward.operators.rules import new_observation
from lakeward.sources.tables import ROW_COUNTS_SCHEMA, Warehouse

# Field texts read as missing values (the usual defaults of CSV tools), in
# addition to the empty field.
NA_TOKENS = (
    "",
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

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXT = ("true", "false")

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read header CSV with every field as text (``columns`` checks the header)."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def na_to_null(c: Column) -> Column:
    """NULL when the whole field text is a missing-value token."""
    return F.when(~c.isin(list(NA_TOKENS)), c)


def typed(text: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to ``schema``; unparseable values raise an error."""
    out = []
    for field in schema.fields:
        raw = na_to_null(F.col(f"`{field.name}`"))
        if isinstance(field.dataType, StringType):
            out.append(raw.alias(field.name))
            continue
        value = raw.try_cast(field.dataType)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            # The cast alone would take a type suffix, as in "12d".
            value = F.when(raw.rlike(DECIMAL_TEXT), value)
        message = F.concat(
            F.lit(f"value not of type {field.dataType.simpleString()} in column {field.name}: "), raw
        )
        out.append(F.when(raw.isNotNull() & value.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(value).alias(field.name))
    return text.select(*out)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """A header CSV extract as a typed table, NA tokens as NULL."""
    return typed(read_text_csv(spark, path, schema.fieldNames(), multiline), schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = True) -> DataFrame:
    """A header CSV extract as a typed table, with ``schema`` or an inferred one.

    Without a schema, one aggregate pass picks bigint, double, boolean or
    string per column (see ``infer_column_types``); only that per-column
    summary reaches the driver.  Dates stay text.
    """
    if schema is not None:
        return read_csv_typed(spark, path, schema, multiline)
    text = read_text_csv(spark, path, None, multiline)
    kinds = {r.column_name: r.inferred_type for r in infer_column_types(text, "extract").collect()}
    inferred = StructType.fromDDL(", ".join(f"`{c}` {kinds[c].upper()}" for c in text.columns))
    return typed(text, inferred)


def land_csv(
    wh: Warehouse,
    sources: Mapping[str, str],
    schemas: Mapping[str, StructType],
    multiline: bool = True,
) -> DataFrame:
    """Land every ``name -> path`` extract as table ``name``; return row counts.

    Each table is replaced only after its file was fully parsed and written,
    so a load that fails on a bad value leaves the previous table in place.
    """
    rows = []
    for name, path in sources.items():
        obs = new_observation(f"{name}__landed")
        frame = read_csv_typed(wh.spark, path, schemas[name], multiline).observe(obs, F.count(F.lit(1)).alias("rows"))
        wh.publish(frame, name, comment=f"Landed from {path}")
        rows.append((name, int(dict(obs.get).get("rows", 0) or 0)))
    return wh.spark.createDataFrame(rows, ROW_COUNTS_SCHEMA)


def infer_column_types(text: DataFrame, table_name: str) -> DataFrame:
    """Per column: bigint, double, boolean or string from its non-missing values.

    One aggregate pass counts, per column, the present values and those that
    look like integers (within 64 bits), decimals and booleans.
    """
    aggs = []
    for i, name in enumerate(text.columns):
        v = na_to_null(F.col(f"`{name}`"))
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(is_int).alias(f"i{i}"),
            F.count_if(v.rlike(DECIMAL_TEXT)).alias(f"d{i}"),
            F.count_if(F.lower(v).isin(list(BOOLEAN_TEXT))).alias(f"b{i}"),
        ]
    wide = text.agg(*aggs)
    pieces = ", ".join(
        f"{i + 1}, '{name}', `n{i}`, `i{i}`, `d{i}`, `b{i}`" for i, name in enumerate(text.columns)
    )
    long = wide.selectExpr(f"stack({len(text.columns)}, {pieces}) as (column_position, column_name, n, i, d, b)")
    kind = (
        F.when(F.col("n") == 0, "string")
        .when(F.col("i") == F.col("n"), "bigint")
        .when(F.col("d") == F.col("n"), "double")
        .when(F.col("b") == F.col("n"), "boolean")
        .otherwise("string")
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("column_position").cast("int").alias("column_position"),
        "column_name",
        kind.alias("inferred_type"),
    )


def infer_csv_schema(spark: SparkSession, sources: Mapping[str, str], multiline: bool = True) -> DataFrame:
    """Inferred column types of every extract, one row per column."""
    frames = [infer_column_types(read_text_csv(spark, path, None, multiline), name) for name, path in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Reading source tables and landing them with lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import NULL_TOKENS

# Marks a quoted empty field while reading, so that it is told apart from
# an empty unquoted (null) field.
EMPTY_SENTINEL = "\u0001empty\u0001"

# CSV options that keep text exact: doubled quotes, quoted newlines, no
# trimming, null as an empty unquoted field and "" as the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_SENTINEL,
    "mode": "PERMISSIVE",
}


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, base: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """A source table ``<base>/<name>.<fmt>`` (file or folder), read by
    column name. CSV may also sit in a folder ``<base>/<name>``, or in the
    newest exported snapshot in ``base``; it is read by header and typed by name with
    ``schema`` (default: the football source types), and null tokens such as
    ``NA`` are null. A missing table raises an error."""
    path = source_path(base, name, fmt)
    if fmt == "csv":
        from touchline.defaults import SOURCE_SCHEMAS
        from touchline.sources.store import newest_version, path_exists

        if not path_exists(spark, path):
            snapshot = newest_version(spark, base) or base.rstrip("/")
            path = f"{snapshot}/{name}"
        return read_csv_table(spark, path, schema=schema or SOURCE_SCHEMAS.get(name), tokens_as_null=True)
    return spark.read.format(fmt).load(path)


def read_csv_table(spark: SparkSession, path: str, schema=None, tokens_as_null=False) -> DataFrame:
    """Read CSV by header name. With ``schema`` (a DDL string or StructType)
    columns are typed by name after reading, never by position: the text is
    read first and then cast with ``try_cast``. Columns that the schema doesn't
    know stay text at the end; those the file lacks stay absent."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    df = raw.select(
        *[F.when(F.col(c) == EMPTY_SENTINEL, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )
    if tokens_as_null:
        df = df.select(*[F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in df.columns])
    if schema is None:
        return df
    from pyspark.sql.types import StructType, _parse_datatype_string

    from pyspark.sql.types import IntegralType

    from touchline.functions.numbers import lenient_long

    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    have = set(df.columns)

    def typed(f):
        if isinstance(f.dataType, IntegralType):
            # whole numbers written as decimals ("631.0") keep their value
            return lenient_long(F.col(f.name)).try_cast(f.dataType)
        return F.col(f.name).try_cast(f.dataType)

    known = {f.name for f in st.fields}
    extra = [F.col(c) for c in df.columns if c not in known]
    return df.select(*[typed(f).alias(f.name) for f in st.fields if f.name in have], *extra)


def _csv_field(text: Column) -> Column:
    """Null as nothing, and quotes around the empty string and any text with
    a comma, a quote, a line break or white space at its ends."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[,"\r\n]|^\s|\s$'), quoted).otherwise(text)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write CSV, a header in every file, so that :func:`read_csv_table`
    gives the same rows and text back. Spark's own CSV writer leaves padded
    text unquoted, so the lines are put together here."""
    names = df.sparkSession.range(1).select(F.concat_ws(",", *[_csv_field(F.lit(c)) for c in df.columns]).alias("line"))
    header = names.first()["line"]
    line = F.concat_ws(",", *[_csv_field(F.col(c).cast("string")) for c in df.columns])
    if df.isEmpty():
        lines = names
    else:
        # a task writes one file, and its first row brings the header along
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("line"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def land(df: DataFrame, run_ts: str, source: str | None = None) -> DataFrame:
    """Add lineage: ``_ingested_at`` (one timestamp for the whole run) and
    ``_source_file`` (the file each row was read from, or ``source``)."""
    origin = F.lit(source) if source is not None else F.col("_metadata.file_path")
    return df.select(
        "*",
        F.lit(run_ts).cast("timestamp_ntz").alias("_ingested_at"),
        origin.alias("_source_file"),
    )

"""Row and column cleaning: whole-row dedup, text stripping, all-null rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.defaults import LINEAGE_COLUMNS
from touchline.functions.text import strip_text


def data_columns(df: DataFrame, exclude=LINEAGE_COLUMNS) -> list[str]:
    """Columns of ``df`` other than the lineage columns."""
    return [c for c in df.columns if c not in exclude]


def drop_exact_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``subset`` (all columns by default);
    null equals null and text is compared exactly.

    Rows are dealt out by their values before any are compared. Looking for
    copies while reading would hold nearly every row of a file block in one
    task, as most rows have no copy."""
    return df.repartition(*[F.col(c) for c in subset or df.columns]).dropDuplicates(subset)


def strip_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text column
    (or from ``columns``); other columns are unchanged."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[strip_text(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def drop_all_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows that are null in every column of ``subset`` (all by default)."""
    return df.na.drop(how="all", subset=subset)


def clean_table(df: DataFrame, exclude=LINEAGE_COLUMNS) -> DataFrame:
    """The standard cleaning step: drop exact repeated rows, then strip text,
    then drop rows null in every column.

    Lineage columns are left out of the comparisons, so a row repeated in two
    landed files still counts once. Rows that become equal only through the
    stripping are both kept.
    """
    cols = data_columns(df, exclude)
    out = drop_exact_duplicates(df, cols if len(cols) < len(df.columns) else None)
    out = strip_strings(out, [c for c in cols if isinstance(df.schema[c].dataType, StringType)])
    return drop_all_null_rows(out, cols)


def clean_counts(df: DataFrame, table_name: str, exclude=LINEAGE_COLUMNS) -> DataFrame:
    """Rows before and after :func:`clean_table`, in one aggregation.

    Stripping never makes a value null, so a row survives cleaning exactly
    when it is the first copy of a distinct raw row that is not null in every
    column: counting the distinct rows gives the result without running the
    cleaning itself.
    """
    cols = data_columns(df, exclude)
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows_in"),
        F.count_if(~all_null).cast("long").alias("rows_out"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows_in", F.lit(0).cast("long")).alias("rows_in"),
        "rows_out",
        (F.coalesce("rows_in", F.lit(0).cast("long")) - F.col("rows_out")).alias("removed"),
    )

"""Parsing CSV files that arrive as a table of text lines.

Each file is the lines of one ``file_name`` in ``line_no`` order. Fields are
comma separated; a double-quoted field may hold commas, line breaks and
doubled quotes, so a record may span lines. A line starts a new record when
the quotes before it are balanced, which a running count of quote
characters per file tells without gathering a file in one place. Records
are then split into fields with one regular expression and matched to the
header by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import lenient_date
from touchline.functions.numbers import lenient_double, lenient_long
from touchline.functions.text import NULL_TOKENS, strip_text
from touchline.operators.windows import running_value

# One CSV field: quoted (inner quotes doubled) or unquoted without quotes
# and commas. Possessive repeats keep the match from recursing, however long
# a field is.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Every field is matched with the comma before it (a comma is put in front
# of the record), so no match is empty and an empty first field is kept.
FIELD_SPLIT = r',(' + FIELD + r')'
WELL_FORMED = r'^(?:' + FIELD + r')(?:,(?:' + FIELD + r'))*+$'

# Columns that incoming player files may have.
PLAYER_FILE_COLUMNS = {
    "player_id": "long",
    "name": "string",
    "position": "string",
    "current_club_id": "long",
    "market_value_in_eur": "double",
    "date_of_birth": "string",
    "is_deleted": "boolean",
    "agent_name": "string",
}

# Columns of an incoming game file and their types.
GAME_FEED_COLUMNS = {
    "game_id": "long",
    "competition_id": "string",
    "season": "long",
    "round": "string",
    "date": "date",
    "home_club_id": "long",
    "away_club_id": "long",
    "home_club_goals": "long",
    "away_club_goals": "long",
    "home_club_name": "string",
    "away_club_name": "string",
    "attendance": "long",
    "competition_type": "string",
}


def assemble_records(lines: DataFrame, file_col="file_name", line_no_col="line_no", text_col="line") -> DataFrame:
    """Group physical lines into CSV records.

    Returns file_name, first_line, text (the record's lines joined by line
    breaks), header (the file's first line), is_header and unclosed. Blank
    lines outside quotes are skipped; copies of a (file, line number) count
    once. A quote that is never closed would make one record of all the lines
    after it: these lines stay single records, marked ``unclosed``.
    """
    df = lines.dropDuplicates([file_col, line_no_col]).select(
        F.col(file_col).alias("file_name"), F.col(line_no_col).alias("line_no"), F.col(text_col).alias("line")
    )
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    df = df.withColumn("_odd", (quotes % 2).cast("long"))
    df = running_value(df, "file_name", "line_no", "_odd", "sum_before", "_quotes_before")
    starts = F.col("_quotes_before") % 2 == 0
    df = df.where(~(starts & (strip_text("line") == "")))
    df = df.withColumn("_start_line", F.when(starts, F.col("line_no")))
    df = running_value(df, "file_name", "line_no", "_start_line", "max_upto", "first_line")
    # one row per file, joined back
    files = df.groupBy(F.col("file_name").alias("_file")).agg(
        F.min_by("line", "line_no").alias("header"),
        F.min("line_no").alias("_header_line"),
        F.max("_start_line").alias("_last_start"),
        (F.sum("_odd") % 2 == 1).alias("_open"),
    )
    df = df.join(files, df["file_name"] == files["_file"], "inner")
    df = df.withColumn("unclosed", F.col("_open") & (F.col("first_line") == F.col("_last_start")))
    df = df.withColumn("first_line", F.when(F.col("unclosed"), F.col("line_no")).otherwise(F.col("first_line")))
    records = df.groupBy("file_name", "first_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        F.first("header").alias("header"),
        F.first("_header_line").alias("_header_line"),
        F.first("unclosed").alias("unclosed"),
    )
    return records.select(
        "file_name",
        "first_line",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
        "header",
        (F.col("first_line") == F.col("_header_line")).alias("is_header"),
        "unclosed",
    )


def split_fields(text: Column) -> Column:
    """The raw fields of a record (quoted fields still quoted)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_SPLIT), 1)


def field_value(raw: Column, null_tokens=NULL_TOKENS) -> Column:
    """Unquote a quoted field (keeping its spaces); unquoted null tokens and
    empty fields are null."""
    inner = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), inner).when(~raw.isin(*null_tokens), raw)


def _typed(value: Column, kind: str) -> Column:
    if kind == "long":
        return lenient_long(value)
    if kind == "double":
        return lenient_double(value)
    if kind == "date":
        return lenient_date(value)
    if kind == "boolean":
        text = F.lower(strip_text(value))
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    return value


def parse_records(records: DataFrame, columns: dict[str, str], fields: int | None = None) -> DataFrame:
    """Split assembled records into typed columns, matched to their file's
    header by name; a column that the header lacks is null.

    ``reason`` tells why a record is malformed (else it is null): it isn't
    valid CSV, or hasn't ``fields`` fields (default: as many as its header).
    ``text`` and ``field_count`` are kept for malformed records, ``header``
    lists the names in the header and ``other_columns`` maps those not in
    ``columns`` to their text.
    """
    names = F.transform(split_fields(F.col("header")), lambda f: strip_text(field_value(f)))
    df = records.where(~F.col("is_header")).select(
        "file_name",
        "first_line",
        "text",
        names.alias("header"),
        split_fields(F.col("text")).alias("_raw"),
        (~F.col("unclosed") & F.col("text").rlike(WELL_FORMED)).alias("_valid"),
    )
    count = F.size("_raw")
    expected = F.size("header") if fields is None else F.lit(fields)
    reason = F.when(~F.col("_valid"), "invalid quoting").when(count != expected, "wrong field count")
    values = F.transform("_raw", lambda f: field_value(f))
    typed = []
    for name, kind in columns.items():
        at = F.array_position(F.col("header"), F.lit(name)).cast("int")
        value = F.when(at > 0, F.try_element_at(values, F.greatest(at, F.lit(1))))
        typed.append(_typed(value, kind).alias(name))
    others = F.array_compact(F.array_except("header", F.array(*[F.lit(c) for c in columns])))
    others = F.map_from_arrays(
        others, F.transform(others, lambda n: F.try_element_at(values, F.array_position(F.col("header"), n).cast("int")))
    )
    return df.select(
        "file_name",
        "first_line",
        *typed,
        F.when(reason.isNotNull(), F.col("text")).alias("text"),
        F.when(F.col("_valid") & reason.isNotNull(), count).alias("field_count"),
        reason.alias("reason"),
        "header",
        F.when(reason.isNull(), others).alias("other_columns"),
    )


def split_parsed(parsed: DataFrame, columns=GAME_FEED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Parsed records as (well-formed typed records, malformed records)."""
    good = parsed.where(F.col("reason").isNull()).select("file_name", "first_line", *columns)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "first_line", "text", "field_count", "reason")
    return good, bad


def parse_game_lines(lines: DataFrame, columns: dict[str, str] = GAME_FEED_COLUMNS) -> DataFrame:
    """Parsed records of incoming game files, which have one field for each
    of ``columns``."""
    return parse_records(assemble_records(lines), columns, len(columns))


def parse_csv_lines(lines: DataFrame, columns: dict[str, str] = GAME_FEED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Lines of game files to (well-formed typed records, malformed records)."""
    return split_parsed(parse_game_lines(lines, columns), columns)

"""Parse CSV lines into typed records with line numbers and rejection reasons.

Spark's CSV reader is unsuitable here: it provides no line numbers, supports only one null marker, repairs
unclosed quotes and accepts far more number and date formats than the delivery format allows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.ladders import first_match
from volute.functions.literals import parse_literal
from volute.operators.sizes import broadcast_or_hint
from volute.sources.schemas import TableSchema
from volute.sources.scratch import checkpoint

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with one header line and one record per line. Fields map to columns by position.

    A double-quoted field may contain commas and doubled quotes. A lenient (``forgiving``) format also trims
    spaces around fields, treats a backslash outside quotes as an escape character, accepts records with too few
    or too many fields, and loads the valid records of a file that has invalid ones.
    """

    forgiving: bool
    null_words: tuple[str, ...]


# The two delivery formats and their null markers.
STRICT = CsvFormat(forgiving=False, null_words=("",))
LENIENT = CsvFormat(forgiving=True, null_words=("NULL", "null", "", "N/A", "n/a"))


def read_records(
    lines: DataFrame, table: TableSchema, csv_format: CsvFormat = STRICT
) -> DataFrame:
    """Parse the output of ``folders.read_lines`` into records, skipping headers and empty lines.

    Each record has the table's columns plus ``file_path``, ``last_modified``, ``line_number`` and an
    ``accepted`` flag. Invalid records also have a rejection ``reason`` and the raw ``line``.
    The files are read once, eagerly.
    """
    parsed = checkpoint(_parse_lines(lines, table, csv_format))
    block_metadata = broadcast_or_hint(
        checkpoint(_find_offset_or_invalid_blocks(parsed)), "shuffle_hash"
    )
    joined = parsed.join(block_metadata, ["file_path", "block_start"], "left")
    joined = joined.fillna({"shift": 0, "file_is_clean": True})
    is_accepted = (
        F.col("reason").isNull() if csv_format.forgiving else F.col("file_is_clean")
    )
    return (
        joined.withColumns(
            {"line_number": F.col("serial") + F.col("shift"), "accepted": is_accepted}
        )
        .filter((F.col("line_number") > 1) & ~F.col("is_empty"))
        .select(
            "file_path",
            "last_modified",
            "line_number",
            "accepted",
            "reason",
            "line",
            *table.columns,
        )
    )


def _find_offset_or_invalid_blocks(parsed: DataFrame) -> DataFrame:
    """Return the blocks that have a nonzero line offset (``shift``) or belong to a file with an invalid record.

    Valid single-block files, the common case, produce no rows. Only per-block totals are shuffled to one task,
    so line numbering stays parallel for files of any size.
    """
    # Exclude the header, which is not expected to match the column types.
    is_invalid = F.col("reason").isNotNull() & (
        (F.col("block_start") > 0) | (F.col("serial") > 1)
    )
    blocks = parsed.groupBy("file_path", "block_start").agg(
        F.count("*").alias("lines"), F.max(is_invalid).alias("is_bad")
    )
    file_window = Window.partitionBy("file_path")
    return blocks.select(
        "file_path",
        "block_start",
        (
            F.sum("lines").over(file_window.orderBy("block_start")) - F.col("lines")
        ).alias("shift"),
        (~F.max("is_bad").over(file_window)).alias("file_is_clean"),
    ).filter((F.col("shift") > 0) | ~F.col("file_is_clean"))


def _parse_lines(
    lines: DataFrame, table: TableSchema, csv_format: CsvFormat
) -> DataFrame:
    padding, unquoted = (
        (" *+", r"(?: *+(?:[^,\\ ]++|\\(?s:.)?))*+")
        if csv_format.forgiving
        else ("", "[^,]*+")
    )
    quoted = rf"{_QUOTED_FIELD}(?={padding}(?:,|\z))"
    # Prepend a comma so that every field is a non-empty match starting with the delimiter.
    line = F.concat(F.lit(","), "line")
    fields = F.regexp_extract_all(line, F.lit(f",{padding}({quoted}|{unquoted})"), 1)
    has_valid_quotes = line.rlike(
        rf'\A(?:,{padding}(?:{quoted}|(?!"){unquoted}){padding})*+\z'
    )

    raw_cols = {column: f"{column}_text" for column in table.columns}
    typed = (
        lines.withColumn("fields", fields)
        .withColumns(
            {
                raw: _unquote_field(F.get("fields", i), csv_format)
                for i, raw in enumerate(raw_cols.values())
            }
        )
        .withColumns(
            {
                raw: F.when(~F.col(raw).isin(*csv_format.null_words), F.col(raw))
                for raw in raw_cols.values()
            }
        )
        .withColumns(
            {
                column: parse_literal(F.col(raw), table.types[column])
                for column, raw in raw_cols.items()
            }
        )
    )
    is_empty = F.col("line") == ""
    checks = [
        (is_empty, None),
        (F.col("line").contains('"') & ~has_valid_quotes, "unclosed quote"),
    ]
    if not csv_format.forgiving:
        field_count_error = F.format_string(
            f"%d fields instead of {len(raw_cols)}", F.size("fields")
        )
        checks.append((F.size("fields") != len(raw_cols), field_count_error))
    for column, raw in raw_cols.items():
        checks.append(
            (F.col(raw).isNotNull() & F.col(column).isNull(), f"unreadable {column}")
        )

    validated = typed.withColumns({"reason": first_match(checks), "is_empty": is_empty})
    return validated.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    ).drop("fields", *raw_cols.values())


def _unquote_field(field: Column, csv_format: CsvFormat) -> Column:
    """Strip a field's enclosing quotes and unescape its contents."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unquoted)
    if csv_format.forgiving:
        text = text.when(
            field.contains("\\"), F.regexp_replace(field, r"(?s)\\(.?)", "$1")
        )
    return text.otherwise(field)

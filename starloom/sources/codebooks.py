"""Code lists and label files turned into lookup tables.

The travel model reads three kinds of code text:

* a port code list, one ``'CODE'='LABEL'`` entry per line;
* one-line field comments ``/* CODE - description */`` in the label file;
* value-label blocks ``value NAME`` ... ``;`` in the same file.

All of them arrive as ``(line_no, line)`` rows -- from a Parquet table, or
from text files through :func:`read_text_lines` -- and are parsed with
built-in regular-expression functions, so no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 'CODE'='LABEL': optional blanks around '=', after the label and at the end;
# a doubled quote inside the label stands for one quote.
PORT_LINE = r"^'([^']*)'\s*=\s*'((?:[^']|'')*)'\s*$"

# /* CODE - description */ on one line; the code ends at the first ' - '.
FIELD_COMMENT = r"^\s*/\*(.*?) - (.*)\*/\s*$"

# Start of a value-label block: 'value NAME' (NAME may start with '$').
VALUE_BLOCK = r"^\s*value\s+\$?([A-Za-z0-9_]+)\s*$"

# An entry of a block: CODE = 'LABEL', CODE bare or quoted, optionally
# followed by the ';' that closes the block.
VALUE_ENTRY = r"^\s*(?:'([^']*)'|([^'=\s][^=']*?))\s*=\s*'((?:[^']|'')*)'\s*;?\s*$"

QUOTED_TEXT = r"'(?:[^']|'')*'"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` rows of a small code or label text file, 1-based.

    Each file is read whole so line numbers are exact; use this for code
    lists and label files, not for bulk data.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_port_codes(lines: DataFrame) -> DataFrame:
    """``(ordinal, code, label)``: the code list as an ordered lookup.

    A code listed more than once keeps the line number of its first entry
    and the label of its last.  Codes are case-sensitive.
    """
    entries = lines.where(F.col("line").rlike(PORT_LINE)).select(
        "line_no",
        F.regexp_extract("line", PORT_LINE, 1).alias("code"),
        F.replace(F.regexp_extract("line", PORT_LINE, 2), F.lit("''"), F.lit("'")).alias("label"))
    return (entries.groupBy("code")
            .agg(F.min("line_no").alias("ordinal"),
                 F.max_by("label", "line_no").alias("label"))
            .select(F.col("ordinal").cast("int"), "code", "label"))


def parse_field_descriptions(lines: DataFrame) -> DataFrame:
    """``(line_no, code, description)`` from one-line ``/* CODE - text */`` comments.

    Comments spread over several lines are skipped.
    """
    clean = lines.select("line_no", F.regexp_replace("line", "\r", "").alias("line"))
    return clean.where(F.col("line").rlike(FIELD_COMMENT)).select(
        F.col("line_no").cast("int"),
        F.trim(F.regexp_extract("line", FIELD_COMMENT, 1)).alias("code"),
        F.trim(F.regexp_extract("line", FIELD_COMMENT, 2)).alias("description"))


def parse_value_formats(lines: DataFrame) -> DataFrame:
    """``(format, ordinal, code, label)`` rows of the value-label blocks.

    A block starts at ``value NAME`` and ends at the first line holding ';'
    outside quotes.  Block starts and ends are a handful of rows; each entry
    line is attached to the last start at or before it with a join against
    that small table, so no window runs over the file's lines.
    """
    clean = lines.select("line_no", F.regexp_replace("line", "\r", "").alias("line"))
    starts = clean.where(F.col("line").rlike(VALUE_BLOCK)).select(
        F.col("line_no").alias("start_line"),
        F.regexp_extract("line", VALUE_BLOCK, 1).alias("format"))
    enders = clean.where(
        F.regexp_replace("line", QUOTED_TEXT, "").contains(";")).select(
        F.col("line_no").alias("end_line"))
    blocks = (starts.join(enders, F.col("end_line") >= F.col("start_line"), "left")
              .groupBy("start_line", "format").agg(F.min("end_line").alias("end_line")))
    entries = clean.where(F.col("line").rlike(VALUE_ENTRY)).select(
        "line_no",
        F.trim(F.coalesce(F.nullif(F.regexp_extract("line", VALUE_ENTRY, 1), F.lit("")),
                          F.regexp_extract("line", VALUE_ENTRY, 2)), F.lit(" \t")).alias("code"),
        F.rtrim(F.regexp_extract("line", VALUE_ENTRY, 3)).alias("label"))
    placed = entries.join(F.broadcast(blocks),
                          (entries["line_no"] >= blocks["start_line"])
                          & (blocks["end_line"].isNull() | (entries["line_no"] <= blocks["end_line"])))
    # A line can only sit inside one block; keep the nearest start.
    nearest = placed.groupBy("line_no", "code", "label").agg(
        F.max_by("format", "start_line").alias("format"))
    return nearest.select("format", F.col("line_no").cast("int").alias("ordinal"), "code", "label")

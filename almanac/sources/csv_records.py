"""Split CSV files into records in parallel, with support for multiline cells.

A file is split at line endings into *blocks*. A block starts either at a record boundary or inside a quoted cell, so
it is summarised for both cases: whether it ends inside quotes, and how many records start in it. A prefix scan over
these summaries, one small row per block, determines each block's actual start state and record numbers. Any leading
partial record is then moved to the block in which it started, so that every block contains only complete records.

Spark's built-in CSV reader processes a multiline file in a single task, and can't read files stored in a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.frames import repartition_across_cores

BLOCK_CHARACTERS, BLOCK_LINES = 2**20, 2**12
FILE_COLUMNS = ("file_id", "file_path")

# A cell may start with a quoted section, in which delimiters are literal text and quotes are escaped by doubling.
QUOTED_PATTERN = r'"((?:[^"]++|"")*+)(?:"|\z)'
CELL_PATTERN = rf"(?:{QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
RECORD_PATTERN = rf"(?!\r?\n|\r?\z){CELL_PATTERN}(?:,{CELL_PATTERN})*+"
# Matches text in which every quote that opens a cell is closed.
BALANCED_QUOTES_PATTERN = r'\A(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+\z'
BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_into_records(files: DataFrame) -> DataFrame:
    """Split each file's ``body`` into rows of ``file_id``, ``file_path``, ``record_no`` (zero-based) and ``record``.

    Blank lines are skipped. A file that fits in one block needs no boundary alignment and isn't shuffled.
    """
    texts = files.select(
        *FILE_COLUMNS, F.regexp_replace("body", BYTE_ORDER_MARK, "").alias("text")
    )
    small_files, large_files = (
        texts.where(f"length(text) {op} {BLOCK_CHARACTERS}") for op in ("<=", ">")
    )
    records = _extract_block_records(
        small_files.withColumn("last_record", F.lit(None).cast("long"))
    )
    if large_files.isEmpty():
        return records
    block_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{BLOCK_CHARACTERS}}}+[^\n]*+\n?"), 0
    )
    blocks = repartition_across_cores(
        large_files.select(
            *FILE_COLUMNS, F.posexplode_outer(block_array).alias("block", "text")
        ),
        *FILE_COLUMNS,
        "block",
    )
    return records.union(_extract_block_records(_mended(blocks)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`split_into_records`, but for UTF-8 files of any size under ``path``, read in byte-range splits.

    Newer files have a higher ``file_id``. Every line, including the last, is treated as ending in a line feed.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "unix_micros(_metadata.file_modification_time) AS file_id",
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS line",
        "value",
    )
    blocks = lines.groupBy(
        *FILE_COLUMNS,
        F.expr(f"struct(start, line div {BLOCK_LINES} AS lines) AS block"),
    )
    text_expr = r"array_join(sort_array(collect_list(struct(line, value))).value, '\n') || '\n' AS text"
    return _extract_block_records(_mended(blocks.agg(F.expr(text_expr))))


def parse_cells(record_col: str) -> Column:
    """Parse a CSV record into an array of unquoted cell values."""
    quoted_part, suffix = (
        f"regexp_extract(cell, r'(?s)\\A{QUOTED_PATTERN}(.*)', {group})"
        for group in (1, 2)
    )
    value_expr = f"""if(startswith(cell, '"'), replace({quoted_part}, '""', '"') || {suffix}, cell)"""
    return F.expr(
        f"transform(regexp_extract_all(',' || {record_col}, r',({CELL_PATTERN})', 1), cell -> {value_expr})"
    )


def _extract_block_records(blocks: DataFrame) -> DataFrame:
    """Extract the records of record-aligned blocks, numbered to end at ``last_record``, or from 0 if it is null."""
    with_records = blocks.selectExpr(
        "*", f"regexp_extract_all(text, r'{RECORD_PATTERN}', 0) AS records"
    )
    return (
        with_records.selectExpr(
            *FILE_COLUMNS,
            "coalesce(last_record + 1 - size(records), 0) AS first_record",
            "records",
        )
        .selectExpr(
            *FILE_COLUMNS,
            "first_record",
            "posexplode_outer(records) AS (place, record)",
        )
        .where("record IS NOT NULL")
        .selectExpr(*FILE_COLUMNS, "int(first_record + place) AS record_no", "record")
    )


def _mended(blocks: DataFrame) -> DataFrame:
    """Align blocks to record boundaries. Prepending a quote lets a block that starts inside a cell parse normally."""
    head_length_expr = f"""if(inside, length(regexp_extract('"' || text, r'{RECORD_PATTERN}', 0)) - 1, 0) AS head"""
    with_state = blocks.join(
        _compute_block_states(blocks), [*FILE_COLUMNS, "block"]
    ).selectExpr("*", head_length_expr)
    split_expr = "stack(2, last_record - begun, 0, left(text, head), last_record, 1, substring(text, head + 1))"
    fragments = repartition_across_cores(
        with_state.selectExpr(
            *FILE_COLUMNS, "block", f"{split_expr} AS (last_record, side, text)"
        ),
        *FILE_COLUMNS,
        "last_record",
    )
    concat_expr = "array_join(sort_array(collect_list(struct(block, side, text))).text, '') AS text"
    return fragments.groupBy(*FILE_COLUMNS, "last_record").agg(F.expr(concat_expr))


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Compute whether each block starts ``inside`` quotes, its count of records ``begun``, and its ``last_record``."""
    text_variants = """array(text, '"' || text)"""
    summaries = blocks.selectExpr(
        *FILE_COLUMNS,
        "block",
        f"transform({text_variants}, one -> int(NOT one RLIKE r'{BALANCED_QUOTES_PATTERN}')) AS ends",
        f"transform({text_variants}, one -> size(regexp_extract_all(one, r'{RECORD_PATTERN}', 0))) AS counts",
    )
    running_window = f"OVER (PARTITION BY {', '.join(FILE_COLUMNS)} ORDER BY block)"
    # A block preserves the quote state, flips it, or resets it to a fixed value, so count flips since the last reset.
    flips_since_reset = (
        f"flips - max(if(ends[0] = ends[1], flips - ends[0], 0)) {running_window}"
    )
    return (
        summaries.selectExpr("*", f"sum(ends[0]) {running_window} AS flips")
        .selectExpr("*", f"int(({flips_since_reset}) % 2) AS open")
        .selectExpr("*", f"lag(open, 1, 0) {running_window} AS entry")
        .selectExpr(
            *FILE_COLUMNS,
            "block",
            "entry = 1 AS inside",
            "counts[entry] - entry AS begun",
        )
        .selectExpr("*", f"sum(begun) {running_window} - 1 AS last_record")
    )

"""Note exports printed as aligned tables by a terminal database client.

Layout of one export file: a header line of column names, a dashed separator, records,
a ``(N rows)`` footer and an empty line.  Cells are separated by ``|``; a multi-line note
continues on following lines whose other cells are blank, and every text line but the
last ends in ``+``.

Reassembly is a Spark job over ``(dump_file, line_no, line)`` rows, so a record that
crosses an input split is rebuilt from line numbers, never from the order rows arrive in.
The continuation test is an equi-join with the previous line number; the record a line
belongs to is a running maximum computed per chunk of lines, with per-chunk carries, so
no window ever spans a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 8
TEXT_CELL = CELLS - 1
FOOTER_PATTERN = r"^\(\d+ rows?\)$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DEFAULT_CHUNK_LINES = 100_000


def _text_part(cell):
    """A text line without surrounding blanks and without the trailing ``+`` marker."""
    return F.trim(F.regexp_replace(F.trim(cell), r"\+$", ""))


def reassemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of the exports: ``(dump_file, line_no of the first line, cells array<string>)``.

    The first line of a record splits at ``|`` into at most eight trimmed cells (the eighth
    keeps further pipes).  A line whose previous line ends in ``+`` continues the record
    and contributes what follows its seventh ``|``.  Text lines lose blanks and the marker
    and are joined with one space.  Header, separator, footer and empty lines are dropped.
    A damaged first line with fewer cells is filled up with empty ones; a continued line with
    fewer cells adds no text.
    """
    base = lines.select("dump_file", "line_no", "line")
    ends_plus = F.rtrim(F.col("line")).endswith("+")
    prev = base.select(
        "dump_file", (F.col("line_no") + 1).alias("line_no"), ends_plus.alias("_prev_plus")
    )
    is_record = ~(
        (F.col("line_no") <= 2) | (F.trim("line") == "") | F.trim("line").rlike(FOOTER_PATTERN)
    )
    rec = (
        base.filter(is_record)
        .join(prev, ["dump_file", "line_no"], "left")
        .withColumn("_start", ~F.coalesce(F.col("_prev_plus"), F.lit(False)))
        .withColumn("_cells", F.transform(F.slice(F.concat(F.split("line", r"\|", CELLS), F.array_repeat(F.lit(""), CELLS)), 1, CELLS), lambda c: F.trim(c)))
        .withColumn("_t", F.try_element_at(F.split("line", r"\|", CELLS), F.lit(CELLS)))
        .withColumn("_part", _text_part(F.col("_t")))
        .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(int(chunk_lines))))
    )
    start_no = F.when(F.col("_start"), F.col("line_no"))
    in_chunk = Window.partitionBy("dump_file", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rec = rec.withColumn("_start_in_chunk", F.max(start_no).over(in_chunk))
    chunk_last = rec.groupBy("dump_file", "_chunk").agg(F.max(start_no).alias("_last_start"))
    before = Window.partitionBy("dump_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select("dump_file", "_chunk", F.max("_last_start").over(before).alias("_carry"))
    owned = rec.join(carry, ["dump_file", "_chunk"]).withColumn(
        "_record", F.coalesce("_start_in_chunk", "_carry")
    ).filter(F.col("_record").isNotNull())
    parts = F.array_sort(F.collect_list(F.struct("line_no", "_part")))
    grouped = owned.groupBy("dump_file", "_record").agg(
        F.first(F.when(F.col("_start"), F.col("_cells")), ignorenulls=True).alias("_first_cells"),
        F.array_join(F.transform(parts, lambda p: p["_part"]), " ").alias("_text"),
    )
    cells = F.concat(F.slice(F.col("_first_cells"), 1, TEXT_CELL), F.array(F.col("_text")))
    return grouped.select("dump_file", F.col("_record").alias("line_no"), cells.alias("cells"))


def _cell(i: int):
    c = F.try_element_at(F.col("cells"), F.lit(i))
    return F.when(c != "", c)


def _timestamp(i: int):
    c = _cell(i)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def read_note_dump(records: DataFrame) -> DataFrame:
    """Type reassembled records as notes; a bad or empty cell becomes null, the record stays.

    Cells: 1 subject_id, 2 hadm_id, 3 chartdate, 4 charttime, 5 (skipped), 6 category,
    7 intime, 8 text.  Timestamps are ``yyyy-MM-dd HH:mm:ss``; impossible dates are null.
    """
    return records.select(
        "dump_file",
        "line_no",
        _cell(1).try_cast("bigint").alias("subject_id"),
        _cell(2).try_cast("bigint").alias("hadm_id"),
        _timestamp(3).alias("chartdate"),
        _timestamp(4).alias("charttime"),
        _cell(6).alias("category"),
        _timestamp(7).alias("intime"),
        _cell(8).alias("text"),
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

_CELL_PATTERN = r"^([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|(.*)$"

REASSEMBLE_RECORDS_SQL = f"""
WITH l AS (
  SELECT c.dump_file, c.line_no, c.line,
         coalesce(rtrim(p.line) LIKE '%+', false) AS continues
  FROM note_dump_lines c LEFT JOIN note_dump_lines p
    ON p.dump_file = c.dump_file AND p.line_no = c.line_no - 1
  WHERE c.line_no > 2 AND trim(c.line) <> '' AND NOT regexp_full_match(trim(c.line), '\\(\\d+ rows?\\)')),
r AS (
  SELECT *, max(CASE WHEN NOT continues THEN line_no END)
              OVER (PARTITION BY dump_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record,
         trim(regexp_replace(trim(regexp_extract(line, '{_CELL_PATTERN}', 8)), '\\+$', '')) AS part
  FROM l)
SELECT dump_file, record AS line_no,
       [{', '.join(f"trim(regexp_extract(first(line ORDER BY line_no), '{_CELL_PATTERN}', {i}))" for i in range(1, 8))},
        string_agg(part, ' ' ORDER BY line_no)] AS cells
FROM r WHERE record IS NOT NULL GROUP BY dump_file, record
"""

_TS = r"^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$"


def _cell_sql(i: int) -> str:
    return f"nullif(cells[{i}], '')"


def _ts_sql(i: int) -> str:
    return f"CASE WHEN regexp_matches({_cell_sql(i)}, '{_TS.format()}') THEN TRY_CAST({_cell_sql(i)} AS TIMESTAMP) END"


READ_NOTE_DUMP_SQL = f"""
SELECT dump_file, line_no,
       TRY_CAST({_cell_sql(1)} AS BIGINT) AS subject_id, TRY_CAST({_cell_sql(2)} AS BIGINT) AS hadm_id,
       {_ts_sql(3)} AS chartdate, {_ts_sql(4)} AS charttime, {_cell_sql(6)} AS category,
       {_ts_sql(7)} AS intime, {_cell_sql(8)} AS text
FROM ({REASSEMBLE_RECORDS_SQL})
"""

"""Ingest raw monitor lines into clean samples.

Two sources feed one clean sample table keyed by ``(recording_id, line_no)``:

* streamed trend lines (``trend_samples``): one row per delivered line, whose
  fields are already split; repeated deliveries are exact copies;
* exported CSV files (``export_lines``): one row per text line; line 0 is the
  header, whose column order differs by file.

Values are read leniently (see ``vigil.functions.parsing.parse_number``); a line
without a usable time is set aside, not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.parsing import (
    csv_fields, parse_number, strip_bom, strip_line_end, strip_space, unquote,
)
from vigil.operators.sequence import together

TIME_COLUMN = "RelativeTimeMilliseconds"
HR_COLUMN = "HR"
SPO2_COLUMN = "SpO2"
REQUIRED_COLUMNS = (TIME_COLUMN, HR_COLUMN, SPO2_COLUMN)

SAMPLE_COLUMNS = ["recording_id", "line_no", "t_ms", "hr", "spo2"]

# recording_id is the number in an export's file name, trend_<id>.csv.
FILE_ID_PATTERN = r"trend_([0-9]+)\.csv$"


def recording_id_of_file(path_col) -> F.Column:
    return F.regexp_extract(path_col, FILE_ID_PATTERN, 1).try_cast("long")


# ---------------------------------------------------------------- stream lines

def stream_lines(trend_samples: DataFrame) -> DataFrame:
    """Distinct streamed lines, parsed: one row per (recording_id, line_no).

    Columns: recording_id, line_no, t_ms, hr, spo2, arrived_at, n_extra, n_copies.
    Copies of a line are identical, so keeping one of them loses nothing; they
    meet by line, so a hot recording does not concentrate.
    Text is read before lines are put together, so only numbers are shuffled.
    """
    values = ["t_ms", "hr", "spo2", "arrived_at", "n_extra"]
    parsed = (trend_samples
            .select("recording_id", "line_no",
                    parse_number(F.col("rel_ms")).alias("t_ms"),
                    parse_number(F.col("hr")).alias("hr"),
                    parse_number(F.col("spo2")).alias("spo2"),
                    "arrived_at",
                    F.greatest(F.coalesce(F.size("extra"), F.lit(0)), F.lit(0)).alias("n_extra")))
    return (together(parsed, "recording_id", "line_no").groupBy("recording_id", "line_no")
            .agg(*[F.first(c).alias(c) for c in values], F.count(F.lit(1)).alias("n_copies")))


def clean_stream_samples(trend_samples: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """Clean stream samples: distinct lines with a usable time."""
    cols = SAMPLE_COLUMNS + (["arrived_at"] if keep_arrival else [])
    return stream_lines(trend_samples).filter(F.col("t_ms").isNotNull()).select(*cols)


# ---------------------------------------------------------------- export files

def export_headers(export_lines: DataFrame) -> DataFrame:
    """One row per export file: positions of the required columns in its header.

    Columns: file_path, recording_id, n_header, idx_t, idx_hr, idx_sp, has_required
    (positions are 1-based, 0 when absent). Names match exactly, after a
    leading byte-order mark and the line's carriage return are removed.
    ``explode`` keeps the names as a column: filters of later steps would
    otherwise split every data line to look for names in it.
    """
    names = F.transform(csv_fields(strip_bom(strip_line_end(F.col("line")))), unquote)
    return (export_lines.filter(F.col("line_no") == 0)
            .select("file_path", F.explode(F.array(names)).alias("names"))
            .select("file_path",
                    recording_id_of_file(F.col("file_path")).alias("recording_id"),
                    F.size("names").alias("n_header"),
                    F.array_position("names", TIME_COLUMN).cast("int").alias("idx_t"),
                    F.array_position("names", HR_COLUMN).cast("int").alias("idx_hr"),
                    F.array_position("names", SPO2_COLUMN).cast("int").alias("idx_sp"))
            .withColumn("has_required", (F.col("idx_t") > 0) & (F.col("idx_hr") > 0) & (F.col("idx_sp") > 0)))


def field_at(fields: F.Column, idx: str) -> F.Column:
    return F.when(F.col(idx) > 0, unquote(F.try_element_at(fields, F.col(idx))))


def export_data_lines(export_lines: DataFrame) -> DataFrame:
    """Every data line (line_no >= 1) of every export, parsed by its header.

    Columns: recording_id, line_no, file_path, has_required, blank, n_fields,
    n_header, over_long, t_ms, hr, spo2. Values are null for files lacking a
    required column and for blank lines.

    Headers are few and small, so they go to the lines and long files stay
    spread. ``explode`` and ``inline`` keep the split fields and the values read
    from them as columns: no later expression or filter reads a line again.
    """
    headers = F.broadcast(export_headers(export_lines).drop("recording_id"))
    data = (export_lines.filter(F.col("line_no") > 0)
            .select("file_path", "line_no", strip_line_end(F.col("line")).alias("line"))
            .join(headers, "file_path", "left"))
    fields = csv_fields(F.col("line"))
    blank = strip_space(F.col("line")) == ""
    usable = F.coalesce(F.col("has_required"), F.lit(False)) & ~blank
    return (data
            .withColumn("_f", F.explode(F.array(fields)))
            .select(
                recording_id_of_file(F.col("file_path")).alias("recording_id"),
                "line_no", "file_path",
                F.coalesce(F.col("has_required"), F.lit(False)).alias("has_required"),
                blank.alias("blank"),
                F.size("_f").alias("n_fields"),
                "n_header",
                (F.size("_f") > F.col("n_header")).alias("over_long"),
                F.inline(F.array(F.struct(*[
                    parse_number(F.when(usable, field_at(F.col("_f"), at))).alias(name)
                    for name, at in (("t_ms", "idx_t"), ("hr", "idx_hr"), ("spo2", "idx_sp"))]))),
            ))


def export_columns(export_lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Text of chosen columns on the data lines of files that have all required columns.

    ``columns`` maps each output name to a header name; a column that a file
    lacks is null. Columns: recording_id, line_no, then the chosen ones.
    """
    names = F.transform(csv_fields(strip_bom(strip_line_end(F.col("line")))), unquote)
    headers = (export_lines.filter(F.col("line_no") == 0).select("file_path", names.alias("_names"))
               .where(F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS)), lambda c: F.array_contains("_names", c)))
               .select("file_path", *[F.array_position("_names", name).cast("int").alias(f"_at_{out}") for out, name in columns.items()]))
    line = strip_line_end(F.col("line"))
    data = export_lines.filter((F.col("line_no") > 0) & (strip_space(line) != "")).withColumn("_fields", csv_fields(line)).join(headers, "file_path")
    return data.select(recording_id_of_file(F.col("file_path")).alias("recording_id"), "line_no",
                       *[field_at(F.col("_fields"), f"_at_{out}").alias(out) for out in columns])


def clean_export_samples(export_lines: DataFrame) -> DataFrame:
    """Clean samples of the exports: non-blank data lines of complete files with a time."""
    return (export_data_lines(export_lines)
            .filter(F.col("has_required") & ~F.col("blank") & F.col("t_ms").isNotNull())
            .select(*SAMPLE_COLUMNS))


def export_file_status(export_lines: DataFrame) -> DataFrame:
    """Per export file: ``ok``, or ``missing_column`` when a required column is absent."""
    return export_headers(export_lines).select(
        "file_path", "recording_id",
        F.when(F.col("has_required"), F.lit("ok")).otherwise(F.lit("missing_column")).alias("status"))


# ---------------------------------------------------------------- both sources

def line_inventory(trend_samples: DataFrame, export_lines: DataFrame) -> DataFrame:
    """All distinct raw lines of both sources with parsed values and flags.

    Columns: recording_id, line_no, source ('stream' or 'file'), t_ms, hr, spo2,
    n_copies, over_long, blank, has_required. Profiling jobs count from here.
    """
    s = stream_lines(trend_samples).select(
        "recording_id", "line_no", F.lit("stream").alias("source"), "t_ms", "hr", "spo2",
        "n_copies", (F.col("n_extra") > 0).alias("over_long"),
        F.lit(False).alias("blank"), F.lit(True).alias("has_required"))
    f = export_data_lines(export_lines).select(
        "recording_id", "line_no", F.lit("file").alias("source"), "t_ms", "hr", "spo2",
        F.lit(1).cast("long").alias("n_copies"), "over_long", "blank", "has_required")
    return s.unionByName(f)


def clean_samples(trend_samples: DataFrame, export_lines: DataFrame) -> DataFrame:
    """The clean sample table of both sources: recording_id, line_no, t_ms, hr, spo2."""
    return clean_stream_samples(trend_samples, keep_arrival=False).unionByName(
        clean_export_samples(export_lines))

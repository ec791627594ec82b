"""Raw observation CSV lines to the typed observation table, and per-file checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import from_iso_utc, month_start, serial_day, us_time_to_iso_hour
from gridcast.functions.quantize import BYTE_LAYOUT, MISSING_BYTE, raw_byte
from gridcast.operators.ordering import forward_fill
from gridcast.schemas import OBS_LINE_MEASURES, OBS_LINE_TO_MEASURE, OBS_MEASURES

# Lines per segment when restoring blank times; a segment is one window task.
LINES_PER_SEGMENT = 1 << 18

# Text that is a decimal number once trimmed: '44', '-3', '44.0', '.5'.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _blank(c: Column) -> Column:
    return F.trim(c) == ""


def restore_sparse_times(lines: DataFrame, segment_lines: int = LINES_PER_SEGMENT) -> DataFrame:
    """Give every line the time of the nearest earlier non-blank line of its file.

    Files are cut into segments of ``segment_lines`` consecutive line
    numbers. Each segment fills its own blanks in one window task; the last
    non-blank time of every earlier segment comes from a summary table with
    one row per segment, so a huge file never lands in a single task.
    Copies of a line (equal file name and line number) are reduced to one.
    Adds ``time_text``, ``time`` and ``restored``.
    """
    own = F.when(~_blank(F.col("utc_iso")), F.col("utc_iso"))
    seg = lines.withColumn("_own", own).withColumn("_seg", F.floor(F.col("line_no") / segment_lines))
    w_local = Window.partitionBy("file_name", "_seg").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    w_copy = Window.partitionBy("file_name", "_seg", "line_no").orderBy("line_no")
    local = (
        seg.withColumn("_local", F.last("_own", ignorenulls=True).over(w_local))
        .withColumn("_copy", F.row_number().over(w_copy))
        .where(F.col("_copy") == 1)
    )
    tails = local.groupBy("file_name", "_seg").agg(
        F.max_by("_own", F.when(F.col("_own").isNotNull(), F.col("line_no"))).alias("_tail")
    )
    w_carry = Window.partitionBy("file_name").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("file_name", "_seg", F.last("_tail", ignorenulls=True).over(w_carry).alias("_carry"))
    out = local.join(carry, ["file_name", "_seg"], "left")
    text = F.coalesce(F.col("_local"), F.col("_carry"))
    return out.withColumn("time_text", text).withColumn("time", from_iso_utc(text)).withColumn(
        "restored", F.col("_own").isNull()
    ).drop("_own", "_seg", "_local", "_copy", "_carry")


def measure_value(text: Column) -> Column:
    """Trimmed decimal text truncated toward zero; anything else (blank, 'nan', junk) is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double").try_cast("int"))


def ingest_observations(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed observation rows and the quarantined lines with their reason.

    A line is quarantined when its own or inherited time does not parse,
    or when its station key is blank.
    """
    restored = restore_sparse_times(lines)
    reason = (
        F.when(F.col("time").isNull() & F.col("time_text").isNull(), F.lit("no earlier time"))
        .when(F.col("time").isNull(), F.lit("unparsable time"))
        .when(F.col("who_am_i").isNull() | _blank(F.col("who_am_i")), F.lit("blank station key"))
    )
    flagged = restored.withColumn("_reason", reason)
    good = flagged.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", "time", F.col("who_am_i").alias("station_id"),
        *[measure_value(F.col(src)).alias(dst) for src, dst in OBS_LINE_TO_MEASURE.items()],
    ).select("file_name", "line_no", "time", "station_id", *OBS_MEASURES)
    bad = flagged.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "utc_iso", "time_text", "who_am_i", F.col("_reason").alias("reason")
    )
    return good, bad


def observation_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, layout, blank times, blank, bad and decimal values, stations, line range."""
    def count_over(pred_for):
        return sum((F.coalesce(pred_for(F.col(m)), F.lit(False)).cast("long") for m in OBS_LINE_MEASURES), F.lit(0).cast("long"))

    blank = count_over(_blank)
    bad = count_over(lambda c: ~_blank(c) & ~F.trim(c).rlike(DECIMAL_TEXT))
    dec = count_over(lambda c: F.trim(c).rlike(DECIMAL_TEXT) & F.trim(c).contains("."))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count("row_index") > 0).alias("sparse"),
        F.sum(_blank(F.col("utc_iso")).cast("long")).alias("blank_times"),
        F.sum(blank).alias("blank_values"),
        F.sum(bad).alias("bad_values"),
        F.sum(dec).alias("decimal_values"),
        F.count_distinct("who_am_i").alias("stations"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def time_extent(obs: DataFrame, by: str = "file_name") -> DataFrame:
    """Per file: first and last time, distinct times, serial days and whether the step is 3600 s."""
    times = obs.select(by, "time").distinct()
    w = Window.partitionBy(by).orderBy("time")
    gaps = times.withColumn(
        "_gap", F.unix_micros("time") - F.unix_micros(F.lag("time").over(w))
    )
    per = gaps.groupBy(by).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("times"),
        F.coalesce(F.min(F.col("_gap") == 3600 * 1000000), F.lit(True)).alias("even"),
    )
    return per.select(
        by, "first_time", "last_time", "times",
        serial_day(F.col("first_time")).alias("first_day"), serial_day(F.col("last_time")).alias("last_day"), "even",
    )


def time_axis(obs: DataFrame, by: str = "file_name") -> DataFrame:
    """Per file: the distinct times ascending and the same times as serial days."""
    times = obs.select(by, "time").distinct()
    per = times.groupBy(by).agg(F.sort_array(F.collect_list("time")).alias("times"))
    return per.select(by, "times", F.transform("times", lambda t: serial_day(t)).alias("serial_days"))


def fill_observation_gaps(obs: DataFrame) -> DataFrame:
    """Carry each station's last known value forward into NULL measures within a calendar month.

    Rows at one (station, time) are ordered by file name and line number.
    The fill is segmented by day (see ``forward_fill``), so one busy
    station-month is spread over up to 31 tasks.
    """
    with_month = obs.withColumn("_month", month_start(F.col("time")))
    filled = forward_fill(
        with_month, ["station_id", "_month"], ["time", "file_name", "line_no"], OBS_MEASURES,
        segment=F.to_date(F.col("time")),
    )
    return filled.select(*obs.columns)


def fill_file_gaps(obs: DataFrame, flag_prefix: str) -> DataFrame:
    """Carry each station's last known value forward into NULL measures within its file.

    Adds a column ``<flag_prefix><measure>`` per measure, true where a NULL
    got a value. The fill is segmented by day, as in ``fill_observation_gaps``.
    """
    return forward_fill(
        obs, ["file_name", "station_id"], ["time", "line_no"], OBS_MEASURES,
        segment=F.to_date(F.col("time")), filled_flag_prefix=flag_prefix,
    )


def quantize(obs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight unsigned bytes of each row; out-of-range results are NULL and clear ``in_range``."""
    raw = {b: raw_byte(F.col(m), off, div) for b, m, off, div in BYTE_LAYOUT}
    in_range = F.lit(True)
    for v in raw.values():
        in_range = in_range & v.between(0, 255)
    cols = [F.when(v.between(0, 255), v).alias(b) for b, v in raw.items()]
    return obs.select(*(keep or ["file_name", "line_no"]), *cols, in_range.alias("in_range"))


def frame_hex(entries: Column, byte_field: str, stations: Column) -> Column:
    """Hex text of one variable's run of bytes: one byte per station index 0..L-1, 255 where absent.

    ``entries`` is an array of structs sorted by ``idx`` with unique indexes.
    Each entry contributes the filler for the gap before it and its own
    byte, so the run is built in one linear pass.
    """
    ff = F.lit("FF")

    def piece(x, k):
        prev = F.when(k == 0, F.lit(-1)).otherwise(F.element_at(entries, k)["idx"])
        return F.concat(F.repeat(ff, x["idx"] - prev - 1), F.lpad(F.hex(x[byte_field]), 2, "0"))

    last_idx = F.coalesce(F.try_element_at(entries, F.lit(-1))["idx"], F.lit(-1))
    return F.concat(F.array_join(F.transform(entries, piece), ""), F.repeat(ff, stations - 1 - last_idx))


def pack_frames(indexed: DataFrame, by: list[str]) -> DataFrame:
    """One frame per (export, time): eight runs of L bytes in frame order.

    ``indexed`` carries ``by``, ``time``, ``idx`` (station position 0..L-1),
    ``L`` and the eight byte columns (never NULL). Groups hold at most one
    row per station, so a frame group is bounded by the station count.
    """
    byte_cols = [b for b, _m, _o, _d in BYTE_LAYOUT]
    grouped = indexed.groupBy(*by, "time", "L").agg(
        F.sort_array(F.collect_list(F.struct("idx", *byte_cols))).alias("_e")
    )
    frame = F.concat(*[F.unhex(frame_hex(F.col("_e"), b, F.col("L"))) for b in byte_cols])
    return grouped.select(*by, "time", frame.alias("frame"))


def station_positions(pairs: DataFrame, by: list[str]) -> DataFrame:
    """0-based position of each station in binary key order within its export, and L."""
    w = Window.partitionBy(*by).orderBy("station_id")
    wl = Window.partitionBy(*by)
    return pairs.select(*by, "station_id").distinct().select(
        *by, "station_id", (F.row_number().over(w) - 1).alias("idx"), F.count(F.lit(1)).over(wl).alias("L")
    )


def pww_frames(obs: DataFrame) -> DataFrame:
    """Frames of every file whose rows are unique per (time, station) and fit a byte."""
    q = quantize(obs, ["file_name", "time", "station_id"])
    checks = q.groupBy("file_name", "time", "station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.col("in_range").cast("int")).alias("_ok")
    )
    bad_files = checks.where((F.col("_n") > 1) | (F.col("_ok") == 0)).select("file_name").distinct()
    good = q.join(bad_files, "file_name", "left_anti")
    positions = station_positions(good, ["file_name"])
    indexed = good.join(positions, ["file_name", "station_id"])
    frames = pack_frames(indexed, ["file_name"])
    return frames.select("file_name", "time", serial_day(F.col("time")).alias("serial_day"), "frame")




def iso_hours(texts: DataFrame, column: str = "text") -> DataFrame:
    """Month/day/year text times (``M/d/yyyy H:m``) as ISO UTC hours; unparsable text gives NULL."""
    return texts.select(F.col(column).alias("text"), us_time_to_iso_hour(F.col(column)).alias("iso"))

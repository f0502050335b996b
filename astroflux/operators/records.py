"""Reading lines: decoding topic records, parsing lines, rendering lines.

A line is the eight fields of a reading separated by commas, in wire order.
Fields after the eighth are ignored.  The typed parse requires integer keys
(optional sign and digits, no spaces, within int range) and numeric time and
amplitudes (decimal or exponent form, NaN or Infinity, surrounding white space
allowed).  The text parse only requires numeric amplitudes and keeps every
field as written.  Every check is a column expression, so parsing stays
inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astroflux.functions.rule import anomaly_flag_column
from astroflux.functions.text import INT_PATTERN, NUMBER_PATTERN, parse_double, strip_spaces
from astroflux.schemas import AMPLITUDES, FACT_WIRE_COLUMNS

FIELD_SEPARATOR = ","
WIRE_FIELDS = len(FACT_WIRE_COLUMNS)

# Reasons a line is set aside, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"
BAD_NUMBER = "bad_number"

_KEY_FIELDS = FACT_WIRE_COLUMNS[1:4]
_MEASURE_FIELDS = FACT_WIRE_COLUMNS[4:]


def decode_utf8(c) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with key and value decoded to text, position columns kept."""
    return records.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def split_line(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR, -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _int_ok(s: Column) -> Column:
    return F.coalesce(s.rlike(INT_PATTERN) & s.try_cast("int").isNotNull(), F.lit(False))


def _number_ok(s: Column, stripped: bool = False) -> Column:
    t = s if stripped else strip_spaces(s)
    return F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False))


def _stripped(fields: Column, i: int, strips: dict | None) -> Column:
    return strips[i] if strips and i in strips else strip_spaces(_field(fields, i))


def typed_reason(line: Column, fields: Column | None = None, strips: dict | None = None) -> Column:
    """Why a line fails the typed parse (NULL when it passes).

    ``strips`` may hold already-stripped fields by index, to avoid stripping twice.
    """
    fields = split_line(line) if fields is None else fields
    keys_ok = _int_ok(_field(fields, 1)) & _int_ok(_field(fields, 2)) & _int_ok(_field(fields, 3))
    numbers_ok = None
    for i in range(4, 8):
        ok = _number_ok(_stripped(fields, i, strips), stripped=True)
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    return (
        F.when(F.size(fields) < WIRE_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(~keys_ok, F.lit(BAD_INTEGER))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
    )


def text_reason(line: Column, fields: Column | None = None, strips: dict | None = None) -> Column:
    """Why a line fails the text parse (NULL when it passes): only amplitudes are checked."""
    fields = split_line(line) if fields is None else fields
    amps_ok = None
    for i in range(5, 8):
        ok = _number_ok(_stripped(fields, i, strips), stripped=True)
        amps_ok = ok if amps_ok is None else amps_ok & ok
    return F.when(F.size(fields) < WIRE_FIELDS, F.lit(TOO_FEW_FIELDS)).when(~amps_ok, F.lit(BAD_NUMBER))


def typed_fields(line: Column, fields: Column | None = None, strips: dict | None = None) -> list[Column]:
    """The eight typed columns of a line that passed :func:`typed_reason`."""
    fields = split_line(line) if fields is None else fields
    out = [_field(fields, 0).alias("measurement_id")]
    for i, name in enumerate(_KEY_FIELDS, start=1):
        out.append(_field(fields, i).try_cast("int").alias(name))
    for i, name in enumerate(_MEASURE_FIELDS, start=4):
        if strips and i in strips:
            # the line passed the grammar check, so the stripped field is a number
            out.append(strips[i].try_cast("double").alias(name))
        else:
            out.append(parse_double(_field(fields, i)).alias(name))
    return out


def text_fields(line: Column, fields: Column | None = None, strips: dict | None = None) -> list[Column]:
    """The eight fields of a line as written."""
    fields = split_line(line) if fields is None else fields
    return [_field(fields, i).alias(name) for i, name in enumerate(FACT_WIRE_COLUMNS)]


def _checked(lines: DataFrame, reason: Column, on_error: str) -> DataFrame:
    if on_error not in ("fail", "reject"):
        raise ValueError("on_error must be 'fail' or 'reject'")
    with_reason = lines.withColumn("reason", reason)
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("malformed reading line ("), F.col("reason"), F.lit("): "), F.col("_line")))
        with_reason = with_reason.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
    return with_reason


_STRIPPED = range(4, 8)


def _split_once(lines: DataFrame, line_col: str) -> DataFrame:
    # the split array and the stripped numeric fields are projected once and
    # referenced by every check and field
    split = lines.withColumn("_line", F.col(line_col)).withColumn("_fields", split_line(F.col(line_col)))
    return split.select("*", *[strip_spaces(_field(F.col("_fields"), i)).alias(f"_s{i}") for i in _STRIPPED])


def _parse(lines, line_col, on_error, keep, reason_fn, fields_fn):
    split = _split_once(lines, line_col)
    strips = {i: F.col(f"_s{i}") for i in _STRIPPED}
    helpers = ["_line", "_fields"] + [f"_s{i}" for i in _STRIPPED]
    checked = _checked(split, reason_fn(F.col("_line"), F.col("_fields"), strips), on_error)
    accepted = checked.where(F.col("reason").isNull()).select(*fields_fn(F.col("_line"), F.col("_fields"), strips), *keep)
    rejected = checked.where(F.col("reason").isNotNull()).drop(*helpers)
    return accepted, rejected


def parse_typed(lines: DataFrame, line_col: str = "line", on_error: str = "fail", keep=()) -> tuple[DataFrame, DataFrame]:
    """Typed readings from lines: ``(accepted, rejected)``.

    ``accepted`` has the eight wire columns (plus ``keep``); ``rejected`` has
    the input columns and ``reason``.  With ``on_error='fail'`` the first
    malformed line stops the job instead.
    """
    return _parse(lines, line_col, on_error, keep, typed_reason, typed_fields)


def parse_text(lines: DataFrame, line_col: str = "line", on_error: str = "fail", keep=()) -> tuple[DataFrame, DataFrame]:
    """Text readings from lines (eight fields as written): ``(accepted, rejected)``."""
    return _parse(lines, line_col, on_error, keep, text_reason, text_fields)


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Topic records whose line fails the typed parse: topic, partition, offset, line and reason."""
    lines = records_df.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", decode_utf8("value").alias("line")
    )
    return lines.withColumn("reason", typed_reason(F.col("line"))).where(F.col("reason").isNotNull())


def text_anomaly_flag(df: DataFrame) -> DataFrame:
    """Append ``anomaly`` to text readings, reading the amplitudes as numbers."""
    a1, a2, a3 = (parse_double(F.col(a)) for a in AMPLITUDES)
    return df.withColumn("anomaly", anomaly_flag_column(a1, a2, a3))


def _time_text(t: Column) -> Column:
    whole = (t == F.floor(t)) & (F.abs(t) < F.lit(9.0e18))
    return F.when(whole, F.floor(t).cast("string")).otherwise(t.cast("string"))


def format_lines(df: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Readings rendered as lines: 8 fields in wire order, time as whole milliseconds.

    A NULL value is an empty field (never dropped); doubles use Spark's
    shortest round-trip spelling, so parsing the line gives the same double.
    """
    parts = []
    for name in FACT_WIRE_COLUMNS:
        c = F.col(name)
        text = _time_text(c) if name == "measurement_time" else c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat_ws(sep, *parts).alias("line"))

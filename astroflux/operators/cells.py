"""Wide-column cells: turning readings into cells and cells back into typed rows.

A reading is stored as eight text cells under its id: the seven fields and
the anomaly flag.  The current value of a cell is the put with the largest
arrival sequence number; resolving it is an aggregation per row key with a
map-side partial step, so a hot row key does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astroflux.functions.text import parse_double, parse_int
from astroflux.schemas import CELL_FAMILY, FLAGGED_COLUMNS

# Typed columns of the cell view, with the parser of each.
_CELL_COLUMN_TYPES = {
    "detector_id": "int",
    "galaxy_id": "int",
    "astrophysicist_id": "int",
    "measurement_time": "double",
    "amplitude_1": "double",
    "amplitude_2": "double",
    "amplitude_3": "double",
    "anomaly": "string",
}

# Column -> qualifier as this package writes cells (singular astrophysicist_id).
CELL_QUALIFIERS = {c: c for c in _CELL_COLUMN_TYPES}

# Column -> qualifier for cell tables that spell the astrophysicist qualifier 'astrophysicists_id'.
PLURAL_CELL_QUALIFIERS = dict(CELL_QUALIFIERS, astrophysicist_id="astrophysicists_id")


def rows_to_cells(
    rows: DataFrame, family: str = CELL_FAMILY, qualifiers: dict | None = None, keep=()
) -> DataFrame:
    """Eight text cells per flagged reading, keyed by its measurement_id.

    Repeated rows give repeated cells.  ``rows`` holds text (or typed) fields
    and the anomaly flag; ``keep`` columns (such as an arrival order) are
    copied to each cell.
    """
    q = qualifiers or CELL_QUALIFIERS
    cells = F.explode(
        F.array(*[F.struct(F.lit(q[c]).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in _CELL_COLUMN_TYPES])
    )
    return rows.select(F.col("measurement_id").alias("row_key"), cells.alias("cell"), *keep).select(
        "row_key", F.lit(family).alias("family"), "cell.qualifier", "cell.value", *keep
    )


def current_cells(cells: DataFrame) -> DataFrame:
    """Last write per (row_key, family, qualifier) by ``seq``; empty values count as values."""
    latest = cells.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "seq").alias("value"))
    return latest.select("row_key", "family", "qualifier", "value")


def cell_rows(cells: DataFrame, qualifiers: dict | None = None, family: str = CELL_FAMILY) -> DataFrame:
    """Cells as typed readings: one row per row key with at least one mapped qualifier.

    Each column takes the cell with the largest ``seq``; an absent cell is
    NULL; numbers are the trimmed text read with the strict grammar, else NULL.
    """
    q = qualifiers or CELL_QUALIFIERS
    mapped = cells.where((F.col("family") == F.lit(family)) & F.col("qualifier").isin(list(q.values())))
    aggs = [
        F.max(F.when(F.col("qualifier") == F.lit(q[c]), F.struct("seq", "value")))["value"].alias(c)
        for c in _CELL_COLUMN_TYPES
    ]
    per_key = mapped.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key").alias("measurement_id")]
    for c, kind in _CELL_COLUMN_TYPES.items():
        if kind == "int":
            out.append(parse_int(F.col(c)).alias(c))
        elif kind == "double":
            out.append(parse_double(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return per_key.select(*out).select(*FLAGGED_COLUMNS)

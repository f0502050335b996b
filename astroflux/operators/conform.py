"""Type staged tables.

Staged tables may arrive as text or already typed.  Column *i* of the input
fills column *i* of the target schema, whatever its name.  Text is read with
surrounding white space ignored; text that is not a number of the target type
becomes NULL.  Typed values pass through a cast, and text columns are copied
exactly (no trimming, case and Unicode kept).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astroflux.functions.text import parse_double, parse_int
from astroflux.schemas import (
    ASTROPHYSICIST_SCHEMA,
    DETECTOR_SCHEMA,
    FACT_COLUMNS,
    FACT_WIRE_SCHEMA,
    GALAXY_SCHEMA,
)


def _convert(col, source: T.DataType, target: T.DataType):
    if isinstance(source, T.StringType):
        if isinstance(target, T.IntegerType):
            return parse_int(col)
        if isinstance(target, T.DoubleType):
            return parse_double(col)
        if isinstance(target, T.StringType):
            return col
    if source == target:
        return col
    return col.try_cast(target)


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fill ``schema`` from the columns of ``df`` by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"input has {len(df.columns)} columns, target schema {len(schema.fields)}")
    cols = []
    for src, dst in zip(df.schema.fields, schema.fields):
        cols.append(_convert(F.col(f"`{src.name}`"), src.dataType, dst.dataType).alias(dst.name))
    return df.select(*cols)


def conform_galaxies(stage: DataFrame) -> DataFrame:
    """Key to int; distance and magnitudes to double; text copied exactly."""
    return conform_by_position(stage, GALAXY_SCHEMA)


def conform_detectors(stage: DataFrame) -> DataFrame:
    """Key to int; latitude and longitude (each from its own column) to double."""
    return conform_by_position(stage, DETECTOR_SCHEMA)


def conform_astrophysicists(stage: DataFrame) -> DataFrame:
    """Key and year of birth to int; name and nationality copied exactly."""
    return conform_by_position(stage, ASTROPHYSICIST_SCHEMA)


def conform_measurements(stage: DataFrame) -> DataFrame:
    """Keys to int, time and amplitudes to double, galaxy_id moved last.

    Columns are taken by name when the stage has all eight, else by position
    in wire order (measurement_id, detector_id, galaxy_id, astrophysicist_id,
    time, amplitudes); ids are copied exactly.
    """
    if set(FACT_WIRE_SCHEMA.fieldNames()) <= set(stage.columns):
        stage = stage.select(*FACT_WIRE_SCHEMA.fieldNames())
    typed = conform_by_position(stage, FACT_WIRE_SCHEMA)
    return typed.select(*FACT_COLUMNS)

"""Data-quality audits: what the star join drops or multiplies, and repeated ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from astroflux.functions.rule import anomaly_flag_column
from astroflux.functions.text import parse_double, parse_int, strip_spaces
from astroflux.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast

# (dimension name, key column) in the order the star join applies them.
DIMENSION_KEYS = [("galaxy", "galaxy_id"), ("detector", "detector_id"), ("astrophysicist", "astrophysicist_id")]


def orphan_key_audit(
    fact: DataFrame,
    galaxies: DataFrame,
    detectors: DataFrame,
    astrophysicists: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fact rows the star join drops, per (dimension, key value) with the reason.

    The fact is first counted per key combination (map-side, to a few
    thousand rows at any scale); only those counts are split into one row per
    dimension and anti-joined to the union of dimension keys.  A NULL key never
    matches and is reported as 'null_key', an unmatched one as 'no_match'.
    """
    keys = [key for _, key in DIMENSION_KEYS]
    combos = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    per_dim = F.explode(
        F.array(
            *[
                F.struct(F.lit(dim).alias("dimension"), F.col(key).alias("key_value"), F.col("rows").alias("rows"))
                for dim, key in DIMENSION_KEYS
            ]
        )
    )
    split = combos.select(per_dim.alias("k")).select("k.dimension", "k.key_value", "k.rows")
    known = None
    for (dim, key), table in zip(DIMENSION_KEYS, (galaxies, detectors, astrophysicists)):
        part = table.where(F.col(key).isNotNull()).select(F.lit(dim).alias("dimension"), F.col(key).alias("key_value"))
        known = part if known is None else known.unionByName(part)
    known = bounded_broadcast(known.distinct(), max_broadcast_rows)
    bad = split.join(known, on=["dimension", "key_value"], how="left_anti")
    reason = F.when(F.col("key_value").isNull(), F.lit("null_key")).otherwise(F.lit("no_match"))
    return bad.groupBy("dimension", "key_value").agg(F.sum("rows").alias("rows")).select(
        "dimension", "key_value", reason.alias("reason"), "rows"
    )


def duplicate_measurement_audit(fact: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Ids present in two or more rows: row count, distinct versions and whether they conflict.

    Rows are first counted per 64-bit hash of the id, which shuffles eight
    bytes per row instead of the id text.  The hashes seen twice or more are
    checkpointed to the shared checkpoint folder (cutting the lineage and
    giving an exact size); when a bounded count proves them small they are
    broadcast, so the fact's rows are filtered map-side and never shuffled,
    otherwise a shuffle join is used.  Only those rows are then collapsed to
    distinct versions (all columns, NULL = NULL, NaN = NaN) and counted per id;
    an id that only shared its hash with another is dropped by the final
    ``rows >= 2``, so the result is exact.  Every aggregation is partial
    map-side, so an id with a huge number of copies never concentrates its raw
    rows in one task.
    """
    with_id = fact.where(F.col("measurement_id").isNotNull()).withColumn("_h", F.xxhash64("measurement_id"))
    repeated = (
        with_id.groupBy("_h").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2).select("_h")
    ).checkpoint(eager=True)
    candidates = with_id.join(bounded_broadcast(repeated, max_broadcast_rows), on="_h", how="left_semi").drop("_h")
    versions = candidates.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("measurement_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2).withColumn("conflict", F.col("versions") > 1)


def dimension_key_duplicates(galaxies: DataFrame, detectors: DataFrame, astrophysicists: DataFrame) -> DataFrame:
    """Conformed dimension keys present in two or more rows, with their distinct versions."""
    out = None
    for (dim, key), table in zip(DIMENSION_KEYS, (galaxies, detectors, astrophysicists)):
        versions = table.where(F.col(key).isNotNull()).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        part = per_key.where(F.col("rows") >= 2).select(F.lit(dim).alias("dimension"), "key_value", "rows", "versions")
        out = part if out is None else out.unionByName(part)
    return out


def flag_reconcile(wide: DataFrame) -> DataFrame:
    """Wide rows whose id-match flag differs from their own per-row flag, counted per group."""
    flagged = wide.withColumn("anomaly", anomaly_flag_column())
    return (
        flagged.where(F.col("detected") != F.col("anomaly"))
        .groupBy("measurement_id", "detected", "anomaly")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def conversion_losses(stages: dict[str, tuple[DataFrame, T.StructType]], null_text: str | None = None) -> DataFrame:
    """The staged values that typing turns into NULL: table_name, column_name, value, rows.

    ``stages`` maps a table name to its staged text columns and the schema they
    are typed to, column by column.  Only int and double columns can lose a
    value.  NULL, empty text and ``null_text`` (how an extract writes NULL) hold
    no value to lose.  Values are reported without surrounding spaces.
    """
    parse = {"int": parse_int, "double": parse_double}
    found = []
    for table, (staged, schema) in stages.items():
        checked = []
        for column, field in zip(staged.columns, schema.fields, strict=True):
            kind = field.dataType.simpleString()
            if kind in parse:
                text = strip_spaces(F.col(f"`{column}`"))
                empty = text.isin("", *([null_text] if null_text is not None else []))
                lost = F.when(~empty & parse[kind](text).isNull(), text)
                checked.append(F.struct(F.lit(field.name).alias("column_name"), lost.alias("value")))
        values = staged.select(F.lit(table).alias("table_name"), F.inline(F.array(*checked)))
        found.append(values.where("value IS NOT NULL"))
    return reduce(DataFrame.unionByName, found).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("rows"))

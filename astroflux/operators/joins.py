"""Star join of the fact to its dimensions, and the id-match detection flag.

Dimensions are broadcast only after a bounded count proves them small; a
dimension above the bound is joined with a shuffle, where adaptive execution
splits the hot galaxy's partition.  The detection flag joins the fact to the
per-id count of anomalous rows, pre-aggregated so that each id crosses the
shuffle once; rows with a NULL id never match and are spread over salt
buckets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astroflux.operators.detect import detect_filter
from astroflux.schemas import (
    ASTROPHYSICIST_SCHEMA,
    DETECTOR_SCHEMA,
    GALAXY_SCHEMA,
    JOINED_COLUMNS,
)

# Largest dimension, in rows, that the joins broadcast.
BROADCAST_MAX_ROWS = 1_000_000

# Buckets over which rows with a NULL join key are spread.
NULL_KEY_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.  Reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its row count is within the bound, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dimensions(
    rows: DataFrame,
    galaxies: DataFrame,
    detectors: DataFrame,
    astrophysicists: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner-join ``rows`` to the three dimensions on their ids (all columns kept)."""
    out = rows
    for dim, key in (
        (galaxies, GALAXY_SCHEMA.fields[0].name),
        (detectors, DETECTOR_SCHEMA.fields[0].name),
        (astrophysicists, ASTROPHYSICIST_SCHEMA.fields[0].name),
    ):
        right = bounded_broadcast(dim, max_broadcast_rows)
        out = out.join(right, on=key, how="inner")
    return out


def star_join(
    fact: DataFrame,
    galaxies: DataFrame,
    detectors: DataFrame,
    astrophysicists: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The 21-column join of conformed fact rows to their galaxy, detector and astrophysicist.

    A NULL or unmatched key drops the fact row; a dimension key present k times
    yields k rows; repeated fact rows stay repeated.
    """
    joined = join_dimensions(fact, galaxies, detectors, astrophysicists, max_broadcast_rows)
    return joined.select(*JOINED_COLUMNS)


def hit_counts(detections: DataFrame) -> DataFrame:
    """Number of anomalous rows per non-NULL measurement_id."""
    return (
        detections.where(F.col("measurement_id").isNotNull())
        .groupBy("measurement_id")
        .agg(F.count(F.lit(1)).alias("_hits"))
    )


# Column holding the id, or a salt for rows without one; used as join and bucket key.
ID_KEY = "_id_key"


def salted_id_key(cols) -> F.Column:
    """The measurement_id, or for a NULL id a salt text derived from the row (spread over buckets)."""
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(NULL_KEY_SALT_BUCKETS))
    return F.coalesce(F.col("measurement_id"), F.concat(F.lit("\u0000null-id-"), salt.cast("string")))


def _flag_on_key(rows: DataFrame, counts: DataFrame, out_cols) -> DataFrame:
    """Join rows on ``ID_KEY`` to hit counts (``_hit_id``, ``_hits``) and repeat each row per hit."""
    matched = rows.join(
        counts, (rows[ID_KEY] == counts["_hit_id"]) & rows["measurement_id"].isNotNull(), how="left"
    )
    copies = F.coalesce(F.col("_hits"), F.lit(1)).cast("int")
    return (
        matched.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .withColumn("detected", F.when(F.col("_hits").isNull(), F.lit("N")).otherwise(F.lit("Y")))
        .select(*[F.col(f"`{c}`") for c in out_cols], "detected")
    )


def flag_by_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """:func:`flag_by_id_match` with the anomalous rows already counted: ``measurement_id`` and ``_hits``."""
    cols = rows.columns
    counts = hits.select(F.col("measurement_id").alias("_hit_id"), "_hits")
    return _flag_on_key(rows.withColumn(ID_KEY, salted_id_key(cols)), counts, cols)


def flag_by_id_match(rows: DataFrame, detections: DataFrame) -> DataFrame:
    """Append ``detected`` by matching each row's id against the anomalous rows.

    With k anomalous rows sharing the row's id, the row appears k times with
    'Y'; with none it appears once with 'N'.  A NULL id is always 'N'.  The
    join key of a NULL-id row is a salt text (with the condition that the id is
    not NULL, so it never matches): such rows spread over
    ``NULL_KEY_SALT_BUCKETS`` partitions instead of one.
    """
    return flag_by_hits(rows, hit_counts(detections))


def flag_by_id_match_colocated(rows: DataFrame, detections: DataFrame) -> DataFrame:
    """:func:`flag_by_id_match` for rows stored bucketed by their ``ID_KEY`` column.

    The join is on the stored key, so the buckets stay aligned and neither the
    hit counts nor the rows are shuffled; NULL ids were spread over buckets by
    their salt when the rows were stored.
    """
    cols = [c for c in rows.columns if c != ID_KEY]
    # grouped by the stored key (equal to the id wherever there is one), so the
    # counts keep the buckets' partitioning
    counts = (
        detections.where(F.col("measurement_id").isNotNull())
        .groupBy(ID_KEY)
        .agg(F.count(F.lit(1)).alias("_hits"))
        .select(F.col(ID_KEY).alias("_hit_id"), "_hits")
    )
    return _flag_on_key(rows, counts, cols)


def detected_flag_join(joined: DataFrame, detections: DataFrame) -> DataFrame:
    """The 21 star-join columns plus ``detected`` (see :func:`flag_by_id_match`)."""
    return flag_by_id_match(joined, detections).select(*JOINED_COLUMNS, "detected")


def wide_detection_rows(
    fact: DataFrame,
    galaxies: DataFrame,
    detectors: DataFrame,
    astrophysicists: DataFrame,
    detections: DataFrame | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    colocated: bool = False,
) -> DataFrame:
    """The 22-column wide table: star join plus the id-match ``detected`` flag.

    Equal to ``detected_flag_join(star_join(...), detections)``, but the flag is
    computed on the 8-column fact before the dimensions are attached, so the
    only shuffle (fact against per-id hit counts) moves narrow rows; the
    dimension joins that follow are broadcast and need no shuffle.  With
    ``colocated`` (a fact stored bucketed by measurement_id) that shuffle goes
    away too.
    """
    if detections is None:
        detections = detect_filter(fact)
    flagged = (flag_by_id_match_colocated if colocated else flag_by_id_match)(fact, detections)
    joined = join_dimensions(flagged, galaxies, detectors, astrophysicists, max_broadcast_rows)
    return joined.select(*JOINED_COLUMNS, "detected")

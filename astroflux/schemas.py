"""Schemas of the measurement model.

The fact travels in *wire order* (the order of the fields in a stream line and
in landed extracts).  Once conformed, ``galaxy_id`` moves to the last column,
because the curated fact is partitioned by galaxy.
"""

from pyspark.sql import types as T

# Field order of a reading on the wire and in the staged fact.
FACT_WIRE_COLUMNS = [
    "measurement_id",
    "detector_id",
    "galaxy_id",
    "astrophysicist_id",
    "measurement_time",
    "amplitude_1",
    "amplitude_2",
    "amplitude_3",
]

# Column order of the conformed (curated) fact: galaxy_id last.
FACT_COLUMNS = [
    "measurement_id",
    "detector_id",
    "astrophysicist_id",
    "measurement_time",
    "amplitude_1",
    "amplitude_2",
    "amplitude_3",
    "galaxy_id",
]

AMPLITUDES = ["amplitude_1", "amplitude_2", "amplitude_3"]

_FACT_TYPES = {
    "measurement_id": T.StringType(),
    "detector_id": T.IntegerType(),
    "galaxy_id": T.IntegerType(),
    "astrophysicist_id": T.IntegerType(),
    "measurement_time": T.DoubleType(),
    "amplitude_1": T.DoubleType(),
    "amplitude_2": T.DoubleType(),
    "amplitude_3": T.DoubleType(),
}

FACT_WIRE_SCHEMA = T.StructType([T.StructField(c, _FACT_TYPES[c]) for c in FACT_WIRE_COLUMNS])
FACT_SCHEMA = T.StructType([T.StructField(c, _FACT_TYPES[c]) for c in FACT_COLUMNS])

GALAXY_SCHEMA = T.StructType(
    [
        T.StructField("galaxy_id", T.IntegerType()),
        T.StructField("galaxy_name", T.StringType()),
        T.StructField("galaxy_type", T.StringType()),
        T.StructField("distance_ly", T.DoubleType()),
        T.StructField("absolute_magnitude", T.DoubleType()),
        T.StructField("apparent_magnitude", T.DoubleType()),
        T.StructField("galaxy_group", T.StringType()),
    ]
)

DETECTOR_SCHEMA = T.StructType(
    [
        T.StructField("detector_id", T.IntegerType()),
        T.StructField("detector_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ASTROPHYSICIST_SCHEMA = T.StructType(
    [
        T.StructField("astrophysicist_id", T.IntegerType()),
        T.StructField("astrophysicist_name", T.StringType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("nationality", T.StringType()),
    ]
)


def all_strings(schema: T.StructType) -> T.StructType:
    """The same columns as ``schema``, every one typed as text (a staging layout)."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


# The 21 columns of the star join: the conformed fact, then the non-key
# attributes of galaxies, detectors and astrophysicists.
JOINED_COLUMNS = (
    FACT_COLUMNS
    + [f.name for f in GALAXY_SCHEMA.fields[1:]]
    + [f.name for f in DETECTOR_SCHEMA.fields[1:]]
    + [f.name for f in ASTROPHYSICIST_SCHEMA.fields[1:]]
)

# The 22 columns of the wide detection table.
WIDE_COLUMNS = JOINED_COLUMNS + ["detected"]

WIDE_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, *GALAXY_SCHEMA.fields[1:], *DETECTOR_SCHEMA.fields[1:], *ASTROPHYSICIST_SCHEMA.fields[1:]]
    + [T.StructField("detected", T.StringType())]
)

# A flagged stream row: the reading in wire order, then its Y/N flag.
FLAGGED_COLUMNS = FACT_WIRE_COLUMNS + ["anomaly"]
FLAGGED_SCHEMA = T.StructType(
    [T.StructField(c, _FACT_TYPES[c]) for c in FACT_WIRE_COLUMNS]
    + [T.StructField("anomaly", T.StringType())]
)

# Records as a topic source delivers them (the Kafka source's columns).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A wide-column cell with its arrival order.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

CELL_FAMILY = "cf1"

# A cell put by the topic routes: its arrival order is the record's position.
UPSERT_CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(
            "seq",
            T.StructType([TOPIC_RECORD_SCHEMA[c] for c in ("timestamp", "topic", "partition", "offset")]),
        ),
    ]
)

"""Building blocks of the DuckDB statements of expected results that tests compare jobs with.

The statements run over the raw input tables registered as views under
their own names.  These fragments restate, in plain SQL, the conforming rules
and the anomaly rule that the Spark jobs apply.
"""

from astroflux.functions.rule import HIGH, LOW
from astroflux.functions.text import INT_PATTERN, NUMBER_PATTERN


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def int_sql(x: str) -> str:
    """Text to int with the strict grammar, as a DuckDB expression."""
    s = strip_sql(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_matches({s}, '{INT_PATTERN}') THEN TRY_CAST({s} AS INTEGER) END)"


def double_sql(x: str) -> str:
    """Text to double with the strict grammar, as a DuckDB expression."""
    s = strip_sql(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END)"


def hit_sql(prefix: str = "") -> str:
    """The anomaly rule as a DuckDB boolean expression, never NULL."""
    a1, a2, a3 = (f"{prefix}amplitude_{i}" for i in (1, 2, 3))
    return (
        f"coalesce({a1} > {HIGH} AND {a3} > {HIGH} AND {a2} < {LOW} "
        f"AND NOT isnan({a1}) AND NOT isnan({a3}), false)"
    )


# Conformed inputs as common table expressions: fact (galaxy_id last), gal, det, ast.
CONFORMED_CTES = f"""
fact AS (
  SELECT CAST(measurement_id AS VARCHAR) AS measurement_id,
         CAST(detector_id AS INTEGER) AS detector_id,
         CAST(astrophysicist_id AS INTEGER) AS astrophysicist_id,
         CAST(measurement_time AS DOUBLE) AS measurement_time,
         CAST(amplitude_1 AS DOUBLE) AS amplitude_1,
         CAST(amplitude_2 AS DOUBLE) AS amplitude_2,
         CAST(amplitude_3 AS DOUBLE) AS amplitude_3,
         CAST(galaxy_id AS INTEGER) AS galaxy_id
  FROM measurements),
gal AS (
  SELECT CAST(galaxy_id AS INTEGER) AS galaxy_id, galaxy_name, galaxy_type,
         CAST(distance_ly AS DOUBLE) AS distance_ly,
         CAST(absolute_magnitude AS DOUBLE) AS absolute_magnitude,
         CAST(apparent_magnitude AS DOUBLE) AS apparent_magnitude, galaxy_group
  FROM galaxies),
det AS (
  SELECT {int_sql('detector_id')} AS detector_id, detector_name, country,
         {double_sql('latitude')} AS latitude, {double_sql('longitude')} AS longitude
  FROM detectors),
ast AS (
  SELECT {int_sql('astrophysicist_id')} AS astrophysicist_id, astrophysicist_name,
         {int_sql('year_of_birth')} AS year_of_birth, nationality
  FROM astrophysicists)"""

# The 21-column star join over the conformed CTEs.
JOINED_CTE = """
joined AS (
  SELECT f.measurement_id, f.detector_id, f.astrophysicist_id, f.measurement_time,
         f.amplitude_1, f.amplitude_2, f.amplitude_3, f.galaxy_id,
         g.galaxy_name, g.galaxy_type, g.distance_ly, g.absolute_magnitude,
         g.apparent_magnitude, g.galaxy_group,
         d.detector_name, d.country, d.latitude, d.longitude,
         a.astrophysicist_name, a.year_of_birth, a.nationality
  FROM fact f
  JOIN gal g ON f.galaxy_id = g.galaxy_id
  JOIN det d ON f.detector_id = d.detector_id
  JOIN ast a ON f.astrophysicist_id = a.astrophysicist_id)"""

# The 22-column wide table over the CTEs above.
WIDE_CTE = f"""
hits AS (SELECT measurement_id FROM fact WHERE {hit_sql()} AND measurement_id IS NOT NULL),
wide AS (
  SELECT j.*, CASE WHEN h.measurement_id IS NULL THEN 'N' ELSE 'Y' END AS detected
  FROM joined j LEFT JOIN hits h ON j.measurement_id = h.measurement_id)"""

"""astroflux: Spark jobs for gravitational-wave detector measurements.

The package ingests a fact of detector readings and three dimensions
(galaxies, detectors, astrophysicists), conforms staged text into typed
Parquet, joins everything into one wide table and flags anomalous readings.
The same parsing and detection logic runs on Structured Streaming for topic
and landing-folder feeds, feeding raw archives and keyed tables that serve SQL.

Modules:
  schemas    the measurement model's schemas and column orders
  session    where jobs keep checkpoints, scratch tables and stream state
  functions  column expressions: the anomaly rule, strict number parsing
  operators  DataFrame -> DataFrame transformations (conform, detect, join,
             reports, audits, record and cell conversion, synthetic readings)
  sources    readers and writers: catalog tables, delimited text, JDBC, topics
  streaming  Structured Streaming jobs (archives, keyed tables, alerts)
  plans      end-to-end jobs that take (spark, data_dir) and return a DataFrame
  cli        command-line entry points
"""

__version__ = "0.1.0"

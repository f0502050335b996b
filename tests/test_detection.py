import pytest

from astroflux.plans import detection
from tests.helpers import assert_same_rows

CASES = [
    ("conform_galaxies", detection.conform_galaxies, detection.CONFORM_GALAXIES_SQL),
    ("conform_detectors", detection.conform_detectors, detection.CONFORM_DETECTORS_SQL),
    ("conform_astrophysicists", detection.conform_astrophysicists, detection.CONFORM_ASTROPHYSICISTS_SQL),
    ("conform_measurements", detection.conform_measurements, detection.CONFORM_MEASUREMENTS_SQL),
    ("detect_filter", detection.detect_filter, detection.DETECT_FILTER_SQL),
    ("anomaly_flag", detection.anomaly_flag, detection.ANOMALY_FLAG_SQL),
    ("star_join", detection.star_join, detection.STAR_JOIN_SQL),
    ("detected_flag_join", detection.detected_flag_join, detection.DETECTED_FLAG_JOIN_SQL),
    ("detection_wide_table", detection.detection_wide_table, detection.DETECTION_WIDE_TABLE_SQL),
    (
        "detection_wide_table_colocated",
        detection.detection_wide_table_colocated,
        detection.DETECTION_WIDE_TABLE_COLOCATED_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, job, sql):
    for folder in (small, odd):
        assert_same_rows(job(spark, folder), sql, folder)

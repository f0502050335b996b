from pyspark.sql import functions as F

from astroflux.operators.generate import generate_measurements


def test_generated_readings(spark):
    a = generate_measurements(spark, 5000, seed=7, partitions=3)
    b = generate_measurements(spark, 5000, seed=7, partitions=11)
    assert a.count() == 5000
    assert a.select("measurement_id").distinct().count() == 5000
    stats = a.agg(
        F.min("detector_id"), F.max("detector_id"), F.min("galaxy_id"), F.max("galaxy_id"),
        F.min("astrophysicist_id"), F.max("astrophysicist_id"),
        F.min("amplitude_1"), F.max("amplitude_3"),
    ).first()
    assert (stats[0], stats[1]) == (1, 8)
    assert (stats[2], stats[3]) == (1, 128)
    assert (stats[4], stats[5]) == (1, 106)
    assert 0.0 <= stats[6] and stats[7] < 1.0
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.length("measurement_id") != 36).count() == 0

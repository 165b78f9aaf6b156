import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.ml import outliers as O
from corvid.ml.features import load_features


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_equals_the_distance_worked_out_per_class(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = load_features(spark, path).collect()
    found = {r.specimen_id: r.squared_distance for r in O.run_specimen_outliers(spark, path).collect()}
    assert len(found) == len(rows) > 0
    for label in {r.label for r in rows}:
        ids = [r.specimen_id for r in rows if r.label == label]
        x = np.array([r.features[1:] for r in rows if r.label == label])
        got = [found[i] for i in ids]
        if len(ids) < 8:
            assert set(got) == {None}
            continue
        away = x - x.mean(axis=0)
        want = np.einsum("ij,jk,ik->i", away, np.linalg.inv(np.cov(x.T, bias=True)), away)
        assert got == pytest.approx(want, rel=1e-6, abs=1e-9) and np.mean(got) == pytest.approx(7)


def test_units_and_classes_without_an_inverse(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 0, [0.0, *rng.normal(size=7)]) for i in range(40)]
    rows += [(100 + i, 1, [0.0, *rng.normal(size=7)]) for i in range(7)]                                  # too few
    rows += [(200 + i, 2, [0.0, *v, v.sum()]) for i, v in enumerate(rng.normal(size=(40, 6)))]            # one is the sum of the others
    rows += [(300 + i, 3, [0.0, *v, 0.7]) for i, v in enumerate(rng.normal(size=(40, 6)))]                # one never changes
    table = spark.createDataFrame([(i, label, [float(x) for x in f]) for i, label, f in rows], "specimen_id long, label int, features array<double>")
    other = table.withColumn("features", F.transform("features", lambda x, i: x * F.pow(F.lit(1000.0), i - 4)))
    plain, scaled = ({r.specimen_id: r.squared_distance for r in O.specimen_outliers(t).collect()} for t in (table, other))
    assert all(plain[i] == pytest.approx(scaled[i], rel=1e-6) and plain[i] >= 0 for i in range(40))
    assert {v for i, v in plain.items() if i >= 100} == {v for i, v in scaled.items() if i >= 100} == {None}
    assert O.specimen_outliers(table.limit(0)).count() == 0

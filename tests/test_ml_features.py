import pytest
from pyspark.sql import functions as F

from corvid.ml import features as FE
from tests.compare import assert_same

CASES = [
    ("specimen_features", FE.run_specimen_features, FE.SPECIMEN_FEATURES_SQL,
     ["specimen_id", "sex_code", "rings", "label", "features"]),
    ("specimen_rejects", FE.run_specimen_rejects, FE.SPECIMEN_REJECTS_SQL, ["specimen_id", "reason"]),
    ("normalize_rows", FE.run_normalize_rows, FE.NORMALIZE_ROWS_SQL, ["specimen_id", "label", "features"]),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb(spark, duck, request, folder, name, job, sql, columns):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql, columns)


def test_label_bins_and_codes(spark):
    rows = [(i, "M" if i % 3 == 0 else ("F" if i % 3 == 1 else "I"), 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, r)
            for i, r in enumerate([1, 7, 8, 10, 11, 15, 16, 29])]
    rows += [(100, "m", 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 5), (101, "M", 0.1, 0.1, 0.1, -1.0, 0.1, 0.1, None, 5),
             (102, "F", 0.1, 0.1, 0.1, -1.0, 0.1, 0.1, 0.1, 5), (103, "I", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)]
    df = spark.createDataFrame(rows, "specimen_id long, sex string, length double, diameter double, height double, "
                                     "whole_weight double, shucked_weight double, viscera_weight double, "
                                     "shell_weight double, rings int")
    got = {r.specimen_id: r.label for r in FE.specimen_features(df).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3}
    reasons = {r.specimen_id: r.reason for r in FE.specimen_rejects(df).collect()}
    assert reasons == {100: "bad_sex", 101: "missing_measurement", 102: "negative_measurement", 103: "no_label"}


def test_split_depends_only_on_seed_and_id(spark, sf01):
    feats = FE.run_specimen_features(spark, sf01)
    a = {r.specimen_id: r.split for r in FE.train_test_split(feats.repartition(3)).collect()}
    b = {r.specimen_id: r.split for r in FE.train_test_split(feats.repartition(11)).collect()}
    c = {r.specimen_id: r.split for r in FE.train_test_split(feats, seed=1).collect()}
    assert a == b and a != c
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.4) < 0.03


def test_normalized_rows_have_unit_norm(spark):
    df = spark.createDataFrame([(1, 0, [3.0, 4.0]), (2, 1, [0.0, 0.0])], "specimen_id long, label int, features array<double>")
    got = {r.specimen_id: r.features for r in FE.normalize_rows(df).collect()}
    assert got[1] == pytest.approx([0.6, 0.8]) and got[2] == [0.0, 0.0]


def test_quantile_bins_rank_error(spark, sf01):
    feats = FE.run_specimen_features(spark, sf01)
    bins = FE.feature_quantile_bins(feats).collect()
    assert len(bins) == 7 * 31
    values = {m: sorted(r.features[i + 1] for r in feats.collect()) for i, m in enumerate(FE.MEASUREMENTS)}
    n = len(values["length"])
    by_feature = {}
    for r in bins:
        vs = values[r.feature]
        below = sum(v < r.value for v in vs)
        at_or_below = sum(v <= r.value for v in vs)
        assert below - 0.01 * n <= r.q * n <= at_or_below + 0.01 * n
        by_feature.setdefault(r.feature, []).append((r.q, r.value))
    for pts in by_feature.values():
        vals = [v for _, v in sorted(pts)]
        assert vals == sorted(vals)


def test_csv_load_keeps_bad_records(spark, tmp_path):
    from corvid.ml.features import load_specimen_csv
    good = "M,1,2,3,4,5,6,7,9\n"
    (tmp_path / "a.csv").write_text(good * 2 + "F,3,2,3,4,5,6,7,8\nM,x,2,3,4,5,6,7,9\nM,1,2\nI,1,2,3,4,5,6,,9\nM,1,2,3,-4,5,6,7,20\nF,1,2,3,4,5,6,7,\n")
    profile = load_specimen_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "out")).collect()
    assert len(profile) == 7 and {(r.label, r.records) for r in profile} == {(1, 3)}
    length = next(r for r in profile if r.feature == "length")
    assert (length.mean, length.std, length.minimum, length.maximum) == (pytest.approx(5 / 3), pytest.approx(8 ** 0.5 / 3), 1.0, 3.0)
    reasons = spark.read.parquet(str(tmp_path / "out" / "rejected")).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"malformed": 2, "missing_measurement": 1, "negative_measurement": 1, "no_label": 1}

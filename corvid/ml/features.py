"""Model input: coded predictors, four-class age label, seeded split, row normalisation, quantile bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import scratch_path
from corvid.sources.tables import scan_table

MEASUREMENTS = ["length", "diameter", "height", "whole_weight", "shucked_weight", "viscera_weight", "shell_weight"]
FEATURES = ["sex_code"] + MEASUREMENTS
# Sex codes, used as a number: male, female, infant.
SEX_CODES = {"M": 0, "F": 1, "I": 2}
# Right-closed ring bins (0,7], (7,10], (10,15], (15,inf) give labels 0..3.
RING_EDGES = [7, 10, 15]
NUM_CLASSES = 4


def sex_code(col: str = "sex") -> Column:
    expr = None
    for code, value in SEX_CODES.items():
        expr = (F.when(F.col(col) == code, value) if expr is None else expr.when(F.col(col) == code, value))
    return expr


def ring_label(col: str = "rings") -> Column:
    """Right-closed bins: 1-7 -> 0, 8-10 -> 1, 11-15 -> 2, 16+ -> 3; NULL below 1."""
    r = F.col(col)
    return (F.when(r < 1, None).when(r <= RING_EDGES[0], 0).when(r <= RING_EDGES[1], 1)
            .when(r <= RING_EDGES[2], 2).otherwise(3))


def _reject_reason() -> Column:
    missing = F.lit(False)
    negative = F.lit(False)
    for m in MEASUREMENTS:
        missing = missing | F.col(m).isNull()
        negative = negative | (F.col(m) < 0)
    return (F.when(F.col("sex").isNull() | ~F.col("sex").isin(*SEX_CODES), "bad_sex")
            .when(missing, "missing_measurement")
            .when(negative, "negative_measurement")
            .when(F.col("rings").isNull() | (F.col("rings") < 1), "no_label"))


def specimen_features(specimens: DataFrame) -> DataFrame:
    """``(specimen_id, sex_code, rings, label, features)`` for each distinct valid specimen."""
    valid = specimens.distinct().where(_reject_reason().isNull())
    features = F.array(*[F.col(c).cast("double") for c in ["sex_code"] + MEASUREMENTS])
    return (valid.withColumn("sex_code", sex_code())
            .select("specimen_id", "sex_code", "rings", ring_label().alias("label"), features.alias("features")))


def specimen_rejects(specimens: DataFrame) -> DataFrame:
    """Distinct specimens that cannot become model input, with the first reason that applies."""
    return (specimens.distinct().withColumn("reason", _reject_reason())
            .where(F.col("reason").isNotNull()).select("specimen_id", "reason"))


def read_specimen_csv(spark: SparkSession, path: str) -> DataFrame:
    """Specimens from CSV files without a header: numbered records, and in ``malformed`` the text of those with unreadable fields."""
    fields = ", ".join(["sex string", *[f"{m} double" for m in MEASUREMENTS], "rings int", "malformed string"])
    rows = spark.read.schema(fields).option("columnNameOfCorruptRecord", "malformed").csv(path)
    return rows.select(F.monotonically_increasing_id().alias("specimen_id"), "*")


def measurement_profile(features: DataFrame) -> DataFrame:
    """``(label, feature, records, mean, std, minimum, maximum)`` of each measurement in each age class (population spread)."""
    value = {m: F.col("features")[i + 1] for i, m in enumerate(MEASUREMENTS)}
    figures = [F.struct(F.lit(m).alias("feature"), F.count(v).alias("records"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
                        F.min(v).alias("minimum"), F.max(v).alias("maximum")) for m, v in value.items()]
    return features.groupBy("label").agg(F.array(*figures).alias("figures")).select("label", F.inline("figures"))


def load_specimen_csv(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Whole job: headerless CSV files in, valid and rejected records out under ``output_path``, and a profile of each age class.

    ``rejected`` holds each record that can't become model input with its reason, ``malformed`` where a field has the
    wrong type or the record the wrong number of fields.
    """
    records = read_specimen_csv(spark, path).withColumn("reason", F.when(F.col("malformed").isNotNull(), "malformed").otherwise(_reject_reason()))
    written = {name: f"{output_path.rstrip('/')}/{name}" for name in ("valid", "rejected")}
    records.where("reason IS NOT NULL").write.parquet(written["rejected"])
    specimen_features(records.where("reason IS NULL").drop("reason", "malformed")).write.parquet(written["valid"])
    return measurement_profile(spark.read.parquet(written["valid"]))


def split_fraction(seed: int, key: str = "specimen_id") -> Column:
    """A uniform number in [0, 1) from a hash of (seed, key): same on any partitioning, changes with the seed."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def train_test_split(features: DataFrame, test_fraction: float = 0.4, seed: int = 0) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_fraction`` of rows, else 'train' (not stratified)."""
    return features.withColumn("split", F.when(split_fraction(seed) < test_fraction, "test").otherwise("train"))


def hash_folds(features: DataFrame, folds: int = 3, seed: int = 123) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a hash of (seed, specimen_id)."""
    return features.withColumn("fold", F.floor(split_fraction(seed) * folds).cast("int"))


def normalize_rows(features: DataFrame, col: str = "features") -> DataFrame:
    """Divide each vector by its L2 norm; an all-zero vector stays all zero."""
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x * x))
    scaled = F.when(norm > 0, F.transform(F.col(col), lambda x: x / norm)).otherwise(F.col(col))
    return features.withColumn(col, scaled)


def feature_quantile_bins(features: DataFrame, bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """Approximate cut points at q = 1/bins .. (bins-1)/bins of each measurement (rank error about 1/accuracy).

    One pass: the measurements are unpivoted to (feature, value) and each feature keeps a
    mergeable quantile sketch, combined after the shuffle.
    """
    qs = [i / bins for i in range(1, bins)]
    pairs = ", ".join(f"'{m}', {m}" for m in MEASUREMENTS)
    long = (features.select(F.col("features"), *[F.col("features")[i + 1].alias(m) for i, m in enumerate(MEASUREMENTS)])
            .selectExpr(f"stack({len(MEASUREMENTS)}, {pairs}) AS (feature, value)"))
    cuts = long.groupBy("feature").agg(F.percentile_approx("value", qs, accuracy).alias("cuts"))
    return cuts.select("feature", F.posexplode("cuts").alias("i", "value")).select(
        "feature", ((F.col("i") + 1) / bins).alias("q"), "value")


# --- bindings -----------------------------------------------------------------------------

def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return specimen_features(scan_table(spark, data_dir, "specimens"))


def run_specimen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_features(spark, data_dir)


def run_specimen_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table and returns it."""
    out = scratch_path(spark, "specimen_rejects")
    specimen_rejects(scan_table(spark, data_dir, "specimens")).write.parquet(out)
    return spark.read.parquet(out)


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(load_features(spark, data_dir)).select("specimen_id", "label", "split")


def run_normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rows(load_features(spark, data_dir)).select("specimen_id", "label", "features")


def run_feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_quantile_bins(load_features(spark, data_dir))


# --- DuckDB statements of the expected results ---------------------------------------------

_VALID = """sex IN ('M', 'F', 'I') AND length >= 0 AND diameter >= 0 AND height >= 0 AND whole_weight >= 0
  AND shucked_weight >= 0 AND viscera_weight >= 0 AND shell_weight >= 0 AND rings >= 1"""

SPECIMEN_FEATURES_SQL = f"""
SELECT specimen_id, CASE sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END AS sex_code, rings,
       CASE WHEN rings <= 7 THEN 0 WHEN rings <= 10 THEN 1 WHEN rings <= 15 THEN 2 ELSE 3 END AS label,
       [CASE sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE 2 END, length, diameter, height, whole_weight,
        shucked_weight, viscera_weight, shell_weight]::DOUBLE[] AS features
FROM (SELECT DISTINCT * FROM specimens) WHERE {_VALID}
"""

SPECIMEN_REJECTS_SQL = """
SELECT specimen_id,
  CASE WHEN sex IS NULL OR sex NOT IN ('M', 'F', 'I') THEN 'bad_sex'
       WHEN length IS NULL OR diameter IS NULL OR height IS NULL OR whole_weight IS NULL OR shucked_weight IS NULL
            OR viscera_weight IS NULL OR shell_weight IS NULL THEN 'missing_measurement'
       WHEN length < 0 OR diameter < 0 OR height < 0 OR whole_weight < 0 OR shucked_weight < 0
            OR viscera_weight < 0 OR shell_weight < 0 THEN 'negative_measurement'
       ELSE 'no_label' END AS reason
FROM (SELECT DISTINCT * FROM specimens)
WHERE NOT coalesce(sex IN ('M', 'F', 'I') AND length >= 0 AND diameter >= 0 AND height >= 0 AND whole_weight >= 0
  AND shucked_weight >= 0 AND viscera_weight >= 0 AND shell_weight >= 0 AND rings >= 1, false)
"""

NORMALIZE_ROWS_SQL = f"""
WITH f AS ({SPECIMEN_FEATURES_SQL}),
n AS (SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM f)
SELECT specimen_id, label,
       CASE WHEN norm > 0 THEN list_transform(features, lambda x: x / norm) ELSE features END AS features
FROM n
"""

SPECIMEN_PROFILE_SQL = f"""
WITH f AS ({SPECIMEN_FEATURES_SQL}), names AS (SELECT unnest({MEASUREMENTS}) AS feature, unnest(range(2, 9)) AS place)
SELECT label, feature, count(*) AS records, avg(features[place]) AS mean, stddev_pop(features[place]) AS std,
       min(features[place]) AS minimum, max(features[place]) AS maximum
FROM f, names GROUP BY label, feature
"""

"""Imputation, encoding, splitting and the price models, as named jobs.

The modelling population is the trimmed listings (price present and strictly
below the exact 0.9 quantile), repeated rows kept.  Fill values are learned
from those rows, vocabularies from the imputed rows, and the train/test split
and folds come from the listing key.  :func:`prepare` materialises the
assembled rows once as a table under the shared folder (cutting lineage, and
surviving the loss of an executor), and every model reads that table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.missing import is_present
from estatelens.operators import features, impute, models, penalised, profile, quantiles, segments
from estatelens.plans.reports import TRIMMED_CTE_SQL, trimmed
from estatelens.session import run_dir
from estatelens.sources.tables import LISTING_COLUMNS, listings

IMPUTED_COLUMNS = [c for c in LISTING_COLUMNS if c != "prev_sold_date"]
FILL_ORDER = ["bed", "bath", "acre_lot", "house_size", "price", "city", "zip_code"]


# --- imputation ---------------------------------------------------------------

def imputation_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fill values learned from trimmed listings: ``column_name, number_value, text_value``."""
    fills = impute.learn_fill_values(trimmed(spark, data_dir), impute.LISTING_FILL_STRATEGIES)
    rows = [(c, None if c == "city" or fills[c] is None else float(fills[c]), fills[c] if c == "city" else None)
            for c in FILL_ORDER]
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("number_value", T.DoubleType()),
                           T.StructField("text_value", T.StringType())])
    return spark.createDataFrame(rows, schema)


def _lower_median_sql(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS number_value, "
            f"CAST(NULL AS VARCHAR) AS text_value FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS rn, "
            f"count(*) OVER () AS n FROM trimmed WHERE {c} IS NOT NULL AND NOT isnan({c}))")


FILL_VALUES_CTE_SQL = TRIMMED_CTE_SQL + ", fills AS (\n" + "\nUNION ALL\n".join(
    [_lower_median_sql("bed"), _lower_median_sql("bath")]
    + [f"SELECT '{c}', round(avg({c}) FILTER (WHERE NOT isnan({c}))), NULL FROM trimmed"
       for c in ("acre_lot", "house_size", "price")]
    + ["SELECT 'city', NULL, (SELECT city FROM trimmed WHERE city IS NOT NULL GROUP BY city "
       "ORDER BY count(*) DESC, city LIMIT 1)",
       "SELECT 'zip_code', (SELECT zip_code FROM trimmed WHERE zip_code IS NOT NULL AND NOT isnan(zip_code) "
       "GROUP BY zip_code ORDER BY count(*) DESC, zip_code LIMIT 1), NULL"]) + "\n)\n"

IMPUTATION_FILL_VALUES_SQL = FILL_VALUES_CTE_SQL + "SELECT column_name, number_value, text_value FROM fills"


def approx_bed_bath_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch medians of bedrooms and bathrooms (accuracy 10,000), the cheap form of the bed and bath fills."""
    rows = trimmed(spark, data_dir)
    aggs = []
    for c in ("bed", "bath"):
        v = F.when(is_present(c), F.col(c))
        aggs += [F.count(v).alias(f"n_{c}"), F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}")]
    return rows.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_values"),
                 F.col(f"m_{c}").cast("double").alias("median")) for c in ("bed", "bath")])).alias("r")).select("r.*")


def rounded_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present-value count, mean and whole-number mean of lot size, floor area and price."""
    return impute.rounded_means(trimmed(spark, data_dir), ["acre_lot", "house_size", "price"])


ROUNDED_COLUMN_MEANS_SQL = TRIMMED_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n_values, avg(v) AS mean, round(avg(v)) AS rounded_mean "
    f"FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM trimmed)"
    for c in ("acre_lot", "house_size", "price"))


def impute_trimmed(rows: DataFrame) -> tuple[DataFrame, impute.ListingImputerModel]:
    """Fill the gaps of trimmed listings and drop the previous-sale date (lazy), plus the fitted imputer."""
    model = impute.ListingImputer(drop=["prev_sold_date"]).fit(rows)
    return model.transform(rows).select(*IMPUTED_COLUMNS), model


def imputed_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, impute.ListingImputerModel]:
    """Trimmed listings of ``data_dir`` with gaps filled, plus the fitted imputer."""
    return impute_trimmed(trimmed(spark, data_dir))


def impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps of the trimmed listings and write the imputed table for feature preparation."""
    imputed, _ = imputed_listings(spark, data_dir)
    path = f"{run_dir(spark, 'imputed-listings')}/table"
    imputed.write.parquet(path)
    return spark.read.parquet(path)


IMPUTED_CTE_SQL = FILL_VALUES_CTE_SQL + """
, f AS (SELECT
    max(number_value) FILTER (WHERE column_name = 'bed') AS f_bed,
    max(number_value) FILTER (WHERE column_name = 'bath') AS f_bath,
    max(number_value) FILTER (WHERE column_name = 'acre_lot') AS f_acre_lot,
    max(number_value) FILTER (WHERE column_name = 'house_size') AS f_house_size,
    max(number_value) FILTER (WHERE column_name = 'price') AS f_price,
    max(text_value) FILTER (WHERE column_name = 'city') AS f_city,
    max(number_value) FILTER (WHERE column_name = 'zip_code') AS f_zip_code
  FROM fills
), imputed AS (
  SELECT listing_id, broker_id, status,
         CASE WHEN price IS NULL OR isnan(price) THEN f_price ELSE price END AS price,
         CASE WHEN bed IS NULL OR isnan(bed) THEN f_bed ELSE bed END AS bed,
         CASE WHEN bath IS NULL OR isnan(bath) THEN f_bath ELSE bath END AS bath,
         CASE WHEN acre_lot IS NULL OR isnan(acre_lot) THEN f_acre_lot ELSE acre_lot END AS acre_lot,
         coalesce(city, f_city) AS city, state,
         CASE WHEN zip_code IS NULL OR isnan(zip_code) THEN f_zip_code ELSE zip_code END AS zip_code,
         CASE WHEN house_size IS NULL OR isnan(house_size) THEN f_house_size ELSE house_size END AS house_size
  FROM trimmed, f
)
"""

IMPUTE_LISTINGS_SQL = IMPUTED_CTE_SQL + "SELECT * FROM imputed"


def null_counts_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of the imputed columns: which gaps remain after filling."""
    imputed, _ = imputed_listings(spark, data_dir)
    return profile.null_counts(imputed).drop("n_rows")


NULL_COUNTS_AFTER_IMPUTATION_SQL = IMPUTED_CTE_SQL + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in ("price", "bed", "bath", "acre_lot", "zip_code", "house_size")
       else "CAST(0 AS BIGINT)") + " AS nan_count FROM imputed"
    for i, c in enumerate(IMPUTED_COLUMNS))


# --- encoding -------------------------------------------------------------------

def category_index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, city and state values numbered by descending frequency over the imputed listings."""
    imputed, _ = imputed_listings(spark, data_dir)
    return features.vocabulary(imputed, features.CATEGORICAL_FEATURES).select(
        "column_name", "value", "n_rows", "index")


VOCABULARY_CTE_SQL = IMPUTED_CTE_SQL + """
, vocab AS (
  SELECT column_name, value, n_rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS index
  FROM (SELECT column_name, value, count(*) AS n_rows FROM (
          SELECT 'status' AS column_name, status AS value FROM imputed
          UNION ALL SELECT 'city', city FROM imputed
          UNION ALL SELECT 'state', state FROM imputed) WHERE value IS NOT NULL GROUP BY column_name, value)
), sizes AS (
  SELECT count(*) FILTER (WHERE column_name = 'status') AS ks, count(*) FILTER (WHERE column_name = 'city') AS kc,
         count(*) FILTER (WHERE column_name = 'state') AS kt FROM vocab
), encoded AS (
  SELECT DISTINCT i.listing_id, i.price AS label, i.bed, i.bath, i.house_size, i.zip_code,
         CAST(coalesce(vs.index, ks) AS DOUBLE) AS status_index,
         CAST(coalesce(vc.index, kc) AS DOUBLE) AS city_index,
         CAST(coalesce(vt.index, kt) AS DOUBLE) AS state_index, ks, kc, kt
  FROM imputed i CROSS JOIN sizes
  LEFT JOIN vocab vs ON vs.column_name = 'status' AND vs.value = i.status
  LEFT JOIN vocab vc ON vc.column_name = 'city' AND vc.value = i.city
  LEFT JOIN vocab vt ON vt.column_name = 'state' AND vt.value = i.state
)
"""

CATEGORY_INDEX_VOCABULARY_SQL = VOCABULARY_CTE_SQL + "SELECT column_name, value, n_rows, index FROM vocab"


def _indexed_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Imputed listings, one row each, with their category indices, and the number of values per category."""
    imputed, _ = imputed_listings(spark, data_dir)
    vocab = features.vocabulary(imputed, features.CATEGORICAL_FEATURES)
    sizes = features.block_sizes(vocab)
    return features.with_category_indices(imputed.dropDuplicates(["listing_id"]), vocab, sizes), sizes


def encode_listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, city and state indices of every imputed listing (unknown values take index k)."""
    indexed, _ = _indexed_listings(spark, data_dir)
    return indexed.select("listing_id", "status_index", "city_index", "state_index")


ENCODE_LISTING_CATEGORIES_SQL = VOCABULARY_CTE_SQL + (
    "SELECT listing_id, status_index, city_index, state_index FROM encoded")


def one_hot_slot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each position of the feature vector means: numeric slots, then one slot per known value."""
    imputed, _ = imputed_listings(spark, data_dir)
    return features.slot_layout(features.vocabulary(imputed, features.CATEGORICAL_FEATURES))


ONE_HOT_SLOT_LAYOUT_SQL = VOCABULARY_CTE_SQL + """
SELECT CAST(slot AS INTEGER) AS slot, source_column, value FROM (
  SELECT 0 AS slot, 'bed' AS source_column, CAST(NULL AS VARCHAR) AS value
  UNION ALL SELECT 1, 'bath', NULL UNION ALL SELECT 2, 'house_size', NULL UNION ALL SELECT 3, 'zip_code', NULL
  UNION ALL SELECT 4 + index, 'status', value FROM vocab WHERE column_name = 'status'
  UNION ALL SELECT 4 + ks + index, 'city', value FROM vocab, sizes WHERE column_name = 'city'
  UNION ALL SELECT 4 + ks + kc + index, 'state', value FROM vocab, sizes WHERE column_name = 'state')
"""


def assembled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero slots of every imputed listing's feature vector, with its label (price)."""
    return features.sparse_slots(*_indexed_listings(spark, data_dir))


ASSEMBLED_FEATURE_VECTORS_SQL = VOCABULARY_CTE_SQL + """
SELECT listing_id, CAST(slot AS INTEGER) AS slot, value, label FROM (
  SELECT listing_id, 0 AS slot, bed AS value, label FROM encoded
  UNION ALL SELECT listing_id, 1, bath, label FROM encoded
  UNION ALL SELECT listing_id, 2, house_size, label FROM encoded
  UNION ALL SELECT listing_id, 3, zip_code, label FROM encoded
  UNION ALL SELECT listing_id, 4 + status_index, 1.0, label FROM encoded WHERE status_index < ks
  UNION ALL SELECT listing_id, 4 + ks + city_index, 1.0, label FROM encoded WHERE city_index < kc
  UNION ALL SELECT listing_id, 4 + ks + kc + state_index, 1.0, label FROM encoded WHERE state_index < kt)
WHERE value IS NOT NULL AND value <> 0
"""


def train_test_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trimmed listing's side (train/test by key) and, for training rows, its fold."""
    keys = trimmed(spark, data_dir).select("listing_id").dropDuplicates()
    return keys.select("listing_id", features.split_column().alias("split"), features.fold_column().alias("fold"))


TRAIN_TEST_SPLIT_ASSIGNMENT_SQL = TRIMMED_CTE_SQL + """
SELECT DISTINCT listing_id,
       CASE WHEN ((listing_id % 10) + 10) % 10 IN (0, 1) THEN 'test' ELSE 'train' END AS split,
       CASE WHEN ((listing_id % 10) + 10) % 10 IN (0, 1) THEN NULL
            ELSE CAST(((((listing_id - ((listing_id % 10) + 10) % 10) // 10) % 5) + 5) % 5 AS INTEGER) END AS fold
FROM trimmed
"""


# --- single-feature penalised fits ---------------------------------------------------

def _single_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a known floor area: x = house_size, y = price, with their fold."""
    rows = trimmed(spark, data_dir).where(is_present("house_size"))
    rows = features.assign_split(rows).where(F.col("split") == "train")
    return rows.select(F.col("house_size").alias("x"), F.col("price").alias("y"), "fold")


def _fold_moments(rows: DataFrame) -> list[dict]:
    """Per fold: n and sums of the globally centred x and y (stable sufficient statistics). Five rows."""
    means = rows.agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).first()
    if means["mx"] is None:
        return []
    mx, my = means["mx"], means["my"]
    xc, yc = F.col("x") - F.lit(mx), F.col("y") - F.lit(my)
    stats = rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(xc).alias("sx"), F.sum(yc).alias("sy"), F.sum(xc * xc).alias("sxx"),
        F.sum(yc * yc).alias("syy"), F.sum(xc * yc).alias("sxy")).collect()
    return [{**r.asDict(), "mx": mx, "my": my} for r in stats]


def _combine(parts: list[dict]) -> dict:
    out = {k: sum(p[k] for p in parts) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")}
    out["mx"], out["my"] = parts[0]["mx"], parts[0]["my"]
    return out


def _penalised_fit(m: dict, reg: float, alpha: float) -> tuple[float | None, float | None]:
    """Closed-form elastic-net slope and intercept of one standardised feature (population moments)."""
    n = m["n"]
    if n == 0:
        return None, None
    ax, ay = m["sx"] / n, m["sy"] / n                       # means of the centred values
    vx = max(m["sxx"] / n - ax * ax, 0.0)
    vy = max(m["syy"] / n - ay * ay, 0.0)
    sx, sy = math.sqrt(vx), math.sqrt(vy)
    if sx == 0 or sy == 0:
        return None, None
    r = (m["sxy"] / n - ax * ay) / (sx * sy)
    slope = math.copysign(max(abs(r) - reg * alpha / sy, 0.0), r) / (1 + reg * (1 - alpha) / sy) * sy / sx
    mean_x, mean_y = m["mx"] + ax, m["my"] + ay
    return slope, mean_y - slope * mean_x


def elastic_net_single_feature_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine penalised fits of price on floor area over all training rows with a known floor area."""
    parts = _fold_moments(_single_feature_rows(spark, data_dir))
    total = _combine(parts) if parts else {"n": 0}
    rows = []
    for reg in models.REG_PARAMS:
        for alpha in models.ELASTIC_NET_PARAMS:
            slope, intercept = _penalised_fit(total, reg, alpha) if parts else (None, None)
            rows.append((reg, alpha, int(total["n"]), slope, intercept))
    schema = T.StructType([T.StructField("reg_param", T.DoubleType()), T.StructField("elastic_net_param", T.DoubleType()),
                           T.StructField("n", T.LongType()), T.StructField("slope", T.DoubleType()),
                           T.StructField("intercept", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def elastic_net_cv_single_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean squared error of each penalised floor-area fit, with the best candidate marked."""
    parts = {p["fold"]: p for p in _fold_moments(_single_feature_rows(spark, data_dir))}
    results = []
    for reg in models.REG_PARAMS:
        for alpha in models.ELASTIC_NET_PARAMS:
            errors = []
            for f, held in sorted(parts.items()):
                rest = [p for g, p in parts.items() if g != f]
                if held["n"] == 0 or not rest:
                    continue
                slope, intercept = _penalised_fit(_combine(rest), reg, alpha)
                if slope is None:
                    continue
                # SSE of y - (a + b x) on the held-out fold, from its centred sums.
                a = intercept + slope * held["mx"] - held["my"]
                sse = (held["syy"] - 2 * a * held["sy"] - 2 * slope * held["sxy"] + held["n"] * a * a
                       + 2 * a * slope * held["sx"] + slope * slope * held["sxx"])
                errors.append(sse / held["n"])
            results.append([reg, alpha, sum(errors) / len(errors) if errors else None])
    scored = [r for r in results if r[2] is not None]
    best = min(scored, key=lambda r: r[2]) if scored else None
    rows = [(r[0], r[1], r[2], r is best) for r in results]
    schema = T.StructType([T.StructField("reg_param", T.DoubleType()), T.StructField("elastic_net_param", T.DoubleType()),
                           T.StructField("mean_mse", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


# --- full-feature models ------------------------------------------------------------

@dataclass
class Prepared:
    """Assembled modelling rows, materialised once, and what was learned to build them."""

    rows: DataFrame                 # listing_id, features, label, split, fold
    plan: features.FeaturePlan
    fills: dict

    @property
    def train(self) -> DataFrame:
        """Training rows, dealt and ordered by key: the trees' samples depend on the session's shuffle
        partitions, never on cores or files."""
        return _dealt_by_key(self.rows.where(F.col("split") == "train")).sortWithinPartitions("listing_id", "label")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Trim, impute, encode and split the listings; write the assembled rows as a table and read it back."""
    return prepare_trimmed(spark, trimmed(spark, data_dir))


def prepare_trimmed(spark: SparkSession, rows: DataFrame) -> Prepared:
    """Impute, encode and split already trimmed listings, materialising the assembled rows."""
    imputed, imputer = impute_trimmed(rows)
    plan = features.fit_feature_plan(imputed)
    assembled = features.assign_split(plan.transform(imputed)).select("listing_id", "features", "label",
                                                                      "split", "fold")
    path = f"{run_dir(spark, 'model-rows')}/table"
    _dealt_by_key(assembled).write.parquet(path)
    return Prepared(spark.read.parquet(path), plan, imputer.fills)


def _dealt_by_key(rows: DataFrame) -> DataFrame:
    """Rows in as many partitions as the session shuffles to, by listing."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "listing_id")


MODEL_METRIC_SCHEMA = ["model", "n_train", "n_test", "mse", "rmse", "mae", "r2"]


def _metrics_row(name: str, train: DataFrame, scored: DataFrame) -> DataFrame:
    n_train = train.count()
    return models.regression_metrics(scored).select(
        F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
        "mse", "rmse", "mae", "r2")


def fit_linear(prep: Prepared):
    return models.linear_regression().fit(prep.train)


def fit_forest(prep: Prepared):
    return models.random_forest().fit(prep.train)


def fit_boosting(prep: Prepared):
    return models.gradient_boosting().fit(prep.train)


def fit_price_model(rows: DataFrame, estimator=None) -> PipelineModel:
    """Fit the forest (or another estimator) on the training side of trimmed listings, as one pipeline.

    The pipeline takes listings as they are: it holds the fill values and vocabularies learned with the
    model, and ignores any price.
    """
    prep = prepare_trimmed(rows.sparkSession, rows)
    fills = impute.ListingImputerModel({c: v for c, v in prep.fills.items() if c != "price"})
    return PipelineModel([fills, *prep.plan.pipeline.stages, (estimator or models.random_forest()).fit(prep.train)])


def train_price_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Train the forest on the listings and save it, with all it needs to score listings; returns its path."""
    path = path or f"{run_dir(spark, 'price-model')}/model"
    fit_price_model(trimmed(spark, data_dir)).save(path)
    return path


def load_price_model(path: str) -> PipelineModel:
    """A saved price model: scores listings without fitting anything."""
    return PipelineModel.load(path)


def _price_model(spark: SparkSession, data_dir: str, model_path: str | None) -> tuple[PipelineModel, DataFrame]:
    """The saved model at the path, or a new one; and the trimmed listings with their label and split."""
    rows = trimmed(spark, data_dir)
    model = load_price_model(model_path) if model_path else fit_price_model(rows)
    return model, features.assign_split(rows).withColumn("label", F.col("price"))


def linear_price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised linear model on all features: held-out MSE, RMSE, MAE and R2."""
    prep = prepare(spark, data_dir)
    return _metrics_row("linear", prep.train, fit_linear(prep).transform(prep.test))


def random_forest_price_model_metrics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fifteen-tree forest of depth up to 25: held-out metrics.  Fits no forest if given a saved one."""
    model, rows = _price_model(spark, data_dir, model_path)
    return _metrics_row("random_forest", rows.where("split = 'train'"), model.transform(rows.where("split = 'test'")))


def gradient_boosted_price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with MLlib's default settings (20 rounds, depth 5, step 0.1): held-out metrics."""
    prep = prepare(spark, data_dir)
    return _metrics_row("gradient_boosting", prep.train, fit_boosting(prep).transform(prep.test))


def _cv(prep: Prepared) -> tuple[list[tuple[float, float]], list[float], int]:
    """The candidates (reg_param, elastic_net_param), their mean errors, and the number of the best."""
    grid = [(reg, alpha) for reg in models.REG_PARAMS for alpha in models.ELASTIC_NET_PARAMS]
    errors = penalised.cross_validated_errors(prep.train, grid)
    return grid, errors, min(range(len(grid)), key=lambda i: (errors[i], i))


def elastic_net_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold MSE of the nine ridge / elastic-net / lasso candidates on all features."""
    prep = prepare(spark, data_dir)
    grid, errors, best = _cv(prep)
    rows = [(reg, alpha, errors[i], i == best) for i, (reg, alpha) in enumerate(grid)]
    schema = T.StructType([T.StructField("reg_param", T.DoubleType()), T.StructField("elastic_net_param", T.DoubleType()),
                           T.StructField("mean_mse", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def _tuned_row(prep: Prepared) -> DataFrame:
    grid, _, best = _cv(prep)
    reg, alpha = grid[best]
    row = _metrics_row("linear_tuned", prep.train, models.linear_regression(reg, alpha).fit(prep.train).transform(prep.test))
    return row.select("model", F.lit(reg).alias("reg_param"), F.lit(alpha).alias("elastic_net_param"),
                      *MODEL_METRIC_SCHEMA[1:])


def tuned_linear_price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validation winner refitted on all training rows: its penalty and held-out metrics."""
    return _tuned_row(prepare(spark, data_dir))


def price_model_leaderboard(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The four price models fitted on one split and ranked by held-out RMSE; the forest may be a saved one."""
    forest = random_forest_price_model_metrics(spark, data_dir, model_path) if model_path else None
    return leaderboard(prepare(spark, data_dir), forest)


def leaderboard(prep: Prepared, forest: DataFrame | None = None) -> DataFrame:
    """Fit the models on the prepared training rows and rank them on the held-out rows.

    ``forest`` may give the metrics of a forest that is already fitted.
    """
    rows = [
        _metrics_row("linear", prep.train, fit_linear(prep).transform(prep.test)),
        _tuned_row(prep).select(*MODEL_METRIC_SCHEMA),
        forest or _metrics_row("random_forest", prep.train, fit_forest(prep).transform(prep.test)),
        _metrics_row("gradient_boosting", prep.train, fit_boosting(prep).transform(prep.test)),
    ]
    board = rows[0]
    for r in rows[1:]:
        board = board.unionByName(r)
    return segments.rank_all(board, [F.col("rmse").asc(), F.col("model").asc()]).select(
        "rank", "model", "n_test", "mse", "rmse", "mae", "r2")


def feature_importance_by_source_column(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Forest importance summed per source column, ranked."""
    stages = _price_model(spark, data_dir, model_path)[0].stages
    sizes = {stage.getInputCol(): len(stage.labels) for stage in stages if isinstance(stage, StringIndexerModel)}
    rows = models.block_importances(stages[-1].featureImportances, sizes, features.NUMERIC_FEATURES)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    schema = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("source_column", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(i + 1, c, v) for i, (c, v) in enumerate(ranked)], schema)


def held_out_price_predictions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The forest's predicted price next to the actual price of every held-out listing."""
    model, rows = _price_model(spark, data_dir, model_path)
    held_out = rows.where("split = 'test'").dropDuplicates(["listing_id"])
    return model.transform(held_out).select("listing_id", "label", "prediction")


def score_unpriced_listings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Price estimates for listings without a price, from the forest; written as a table."""
    model, _ = _price_model(spark, data_dir, model_path)
    unpriced = listings(spark, data_dir).where(~is_present("price")).dropDuplicates(["listing_id"])
    scored = model.transform(unpriced).select("listing_id", F.col("prediction").alias("predicted_price"))
    path = f"{run_dir(spark, 'scored-listings')}/table"
    scored.write.parquet(path)
    return spark.read.parquet(path)


def state_median_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of predicting each price by its state's training median (the bar to beat)."""
    rows = features.assign_split(trimmed(spark, data_dir))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    n_train, (overall,) = quantiles.interpolated_quantiles(train, "price", [0.5])
    medians = segments.grouped_median(train, ["state"], "price", median_name="state_median").select(
        F.col("state").alias("_state"), "state_median")
    predicted = (test.join(medians, test["state"].eqNullSafe(medians["_state"]), "left")
                 .select(F.col("price").alias("label"),
                         F.coalesce(F.col("state_median"), F.lit(overall).cast("double")).alias("prediction")))
    return models.regression_metrics(predicted).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "mae",
        F.when(F.col("n") > 0, F.col("r2")).alias("r2"))


STATE_MEDIAN_BASELINE_METRICS_SQL = TRIMMED_CTE_SQL + """
, s AS (SELECT *, CASE WHEN ((listing_id % 10) + 10) % 10 IN (0, 1) THEN 'test' ELSE 'train' END AS split
        FROM trimmed),
med AS (SELECT state, median(price) AS m FROM s WHERE split = 'train' GROUP BY state),
overall AS (SELECT median(price) AS m, count(*) AS n_train FROM s WHERE split = 'train'),
pred AS (SELECT t.price AS label, coalesce(med.m, overall.m) AS prediction
         FROM s t LEFT JOIN med ON t.state IS NOT DISTINCT FROM med.state, overall WHERE t.split = 'test')
SELECT (SELECT n_train FROM overall) AS n_train, count(*) AS n_test, avg((prediction - label) ^ 2) AS mse,
       sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae,
       CASE WHEN count(*) > 0 AND var_pop(label) > 0
            THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM pred
"""

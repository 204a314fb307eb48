"""Training, scoring and model versions for the laundering classifiers.

Design choices:

* splits and folds are assigned by a seeded hash of ``txn_id`` before any
  resampling, so copies of a row never straddle train and test, and
  oversampling touches training rows only;
* classifiers get a resampled row once, weighted by its copies, which keeps the training
  data at the size of the table;
* the label is the real ``Is_laundering`` value (1.0 = laundering), never a
  frequency index, so predictions cannot come out inverted;
* a model is one ``PipelineModel``: raw-column preparation, indexers, assembler,
  scaler and classifier, so scoring applies exactly the fitted stages;
* texts are parsed once, and every later pass (indexer, scaler, each tree level)
  reads only the parsed inputs or the finished vectors.
"""

from __future__ import annotations

import concurrent.futures as cf
import logging
import time
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import forests, metrics
from ledgerlens.operators.sampling import COPIES, class_draws, fold_by_key, repeat_rows, split_by_key
from ledgerlens.schema import CATEGORICAL_COLUMNS, MODEL_NAME
from ledgerlens.session import materialize, run_path
from ledgerlens.sources import store

log = logging.getLogger(__name__)

LABEL = "label"

# The project's production forest.
FOREST_TREES = 70
FOREST_DEPTH = 5
FOREST_BINS = 128
SEED = 42

# A training keeps some hundred bytes a row in memory, most of them for the draws of its trees.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Payments made ready for training: fitted feature stages (raw payments to vectors), and
    txn_id, label and features of the balanced training rows (each with its ``copies``) and
    the untouched test rows.
    ``test_rows`` are the test payments as they came, for models with stages of their own."""

    stages: PipelineModel
    train: DataFrame
    test: DataFrame
    test_rows: DataFrame


def spread(rows: DataFrame, total: int) -> DataFrame:
    """Deal rows by txn_id, so that a table that arrives in few pieces still trains on all
    cores, and the share of one task stays the same however many rows there are in ``total``."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK)), "txn_id")


def parsed_inputs(rows: DataFrame, total: int, keep: list[str], include_typology: bool = False) -> DataFrame:
    """Parse the texts of payments once, of a table with ``total`` rows, and keep only the
    parsed inputs of usable ones."""
    parse = feat.feature_pipeline(include_typology=include_typology).getStages()[0]
    inputs = [*keep, "txn_id", "Is_laundering", *feat.SLOT_COLUMNS, *feat.category_inputs(include_typology)]
    # Picking usable rows before would parse their dates and times a second time.
    built = " AND ".join(f"{c} IS NOT NULL" for c in ("Is_laundering", *feat.SLOT_COLUMNS))
    return materialize(spread(parse.transform(rows).select(inputs), total)).filter(built)


def fit_features(train: DataFrame, seed: int = SEED, scaler: str = "standard",
                 include_typology: bool = False) -> tuple[PipelineModel, DataFrame]:
    """Balance the classes of parsed training rows and fit the feature stages on them. Returns
    the fitted stages and the vectors of the balanced rows, with their ``copies``."""
    drawn = class_draws(train, "Is_laundering", seed).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = feat.fit_stages(drawn, scaler, include_typology)
    vectors = materialize(feature_vectors(fitted, drawn.filter(F.col(COPIES) > 0), [COPIES]))
    drawn.unpersist()
    return fitted, vectors


def feature_vectors(fitted: PipelineModel, parsed: DataFrame, keep: list[str] = ()) -> DataFrame:
    return fitted.transform(parsed).select("txn_id", F.col("Is_laundering").cast("double").alias(LABEL), "features", *keep)


def training_set(df: DataFrame, test_share: float = 0.3, seed: int = SEED, scaler: str = "standard",
                 include_typology: bool = False) -> TrainingSet:
    """Split usable payments by txn_id, balance the classes of the training part, and fit the
    feature stages on it."""
    dealt = split_by_key(df, "txn_id", test_share, seed)
    rows = parsed_inputs(dealt, df.count(), ["split"], include_typology)
    fitted, train = fit_features(rows.filter("split = 'train'"), seed, scaler, include_typology)
    parse = feat.feature_pipeline(include_typology=include_typology).getStages()[0]
    return TrainingSet(PipelineModel([parse, *fitted.stages]), train, feature_vectors(fitted, rows.filter("split = 'test'")),
                       dealt.filter(feat.usable() & (F.col("split") == "test")).withColumn(LABEL, F.col("Is_laundering").cast("double")))


def forest(num_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
           max_bins: int = FOREST_BINS, seed: int = SEED) -> RandomForestClassifier:
    # Deep trees: cache each row's node ids between levels instead of walking the
    # trees again, and give the split statistics more room so each pass over the
    # data grows more nodes.
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=COPIES, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                  cacheNodeIds=max_depth > 8)


def with_stages(data: TrainingSet, classifier) -> PipelineModel:
    """A fitted classifier with the feature stages before it: it scores raw payments."""
    return PipelineModel([*data.stages.stages, classifier])


def laundering_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("laundering_probability", vector_to_array("probability")[1])


def split_metrics(classifier, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per split of feature vectors: weighted F1, precision and recall. Rows with
    ``copies`` count that often."""
    def predicted(name: str, rows: DataFrame) -> DataFrame:
        copies = COPIES if COPIES in rows.columns else F.lit(1).alias(COPIES)
        return repeat_rows(classifier.transform(rows).select(F.lit(name).alias("split"), LABEL, "prediction", copies))

    scored = reduce(DataFrame.unionByName, [predicted(name, rows) for name, rows in parts.items()])
    return metrics.weighted_scores(scored, LABEL, "prediction", ["split"]).select(
        "split", F.col("f1").alias("f1_score"), F.col("weightedPrecision").alias("precision_score"), F.col("weightedRecall").alias("recall_score"))


def test_metrics(scored: DataFrame, names: list[str], with_auc: bool = False) -> DataFrame:
    """Long-form metrics of a scored test set, optionally with exact ROC AUC."""
    m = metrics.weighted_metrics(scored, LABEL, "prediction").filter(F.col("metric").isin(names))
    if with_auc:
        auc = metrics.roc_auc(laundering_probability(scored), "laundering_probability", LABEL)
        m = m.unionByName(auc.select(F.lit("areaUnderROC").alias("metric"), F.col("auc").alias("value")))
    return m


def boosted_trees(data: TrainingSet, seed: int = SEED) -> DataFrame:
    """Gradient-boosted trees on the standard-scaled 14 slots; each test row with
    its laundering probability and the 0.5-threshold prediction."""
    model = GBTClassifier(featuresCol="features", labelCol=LABEL, weightCol=COPIES, seed=seed).fit(data.train)
    p = F.col("laundering_probability")
    return laundering_probability(model.transform(data.test)).select(
        "txn_id", F.col(LABEL).cast("int").alias("Is_laundering"), p.alias("probability"),
        F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def cross_validate(df: DataFrame, grid: list[dict], folds: int = 3, seed: int = SEED,
                   parallelism: int = 8) -> DataFrame:
    """Mean held-out ROC AUC per grid point over ``folds`` folds assigned by
    txn_id. Feature stages are fitted once per fold on its oversampled training
    rows; the forests of one fold share that persisted, transformed training set.
    Forests with the same bins come from one training (see ``forests``), and every grid
    point is measured with a forest of its own size."""
    rows = parsed_inputs(fold_by_key(df, "txn_id", folds, seed), df.count(), ["fold"])
    sizes: dict[int, list[forests.Size]] = {}
    for point in grid:
        sizes.setdefault(point["max_bins"], []).append((point["num_trees"], point["max_depth"]))
    results = []
    for k in range(folds):
        fitted, train = fit_features(rows.filter(F.col("fold") != k), seed)
        t_train = train.persist(StorageLevel.MEMORY_AND_DISK)
        t_test = feature_vectors(fitted, rows.filter(F.col("fold") == k)).persist(StorageLevel.MEMORY_AND_DISK)

        def grown(bins, t_train=t_train):
            folder = run_path(df.sparkSession, "cross_validation", unique=True)
            sized = forests.sized_forests(df.sparkSession, sizes[bins], lambda size: forest(*size, bins, seed).fit(t_train), folder)
            return [(*size, bins, model) for size, model in sized.items()]

        def measure(point, k=k, t_test=t_test):
            *setting, model = point
            scored = laundering_probability(model.transform(t_test))
            return (*setting, k, metrics.roc_auc(scored, "laundering_probability", LABEL).first()["auc"])

        with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
            results += pool.map(measure, [point for part in pool.map(grown, sizes) for point in part])
        t_train.unpersist()
        t_test.unpersist()
    spark = df.sparkSession
    per_fold = spark.createDataFrame(results, "num_trees int, max_depth int, max_bins int, fold int, auc double")
    means = per_fold.groupBy("num_trees", "max_depth", "max_bins").agg(F.avg("auc").alias("mean_auc"))
    best = means.orderBy(F.desc("mean_auc"), "num_trees", "max_depth", "max_bins").first()
    return means.withColumn("best", (F.col("num_trees") == best["num_trees"])
                            & (F.col("max_depth") == best["max_depth"])
                            & (F.col("max_bins") == best["max_bins"]))


def walk_forward(df: DataFrame, seed: int = SEED, parallelism: int = 3) -> DataFrame:
    """Train on all months before each one and score it, as regular retraining would.

    Features are fitted anew for every month, on its training rows alone. Months are few, so
    the driver goes through them, some at a time. Returns a row per month but the first: year,
    month, train_rows (before resampling), test_rows, laundering_rows, alerts, and precision,
    recall and auc for laundering; null where they are not defined.
    """
    spark = df.sparkSession
    rows = parsed_inputs(df.filter(F.col("Is_laundering").isin(0, 1)), df.count(), [])
    at = (F.col("f_year") * 12 + F.col("f_month") - 1).cast("int")
    months = {r["at"]: r for r in rows.groupBy(at.alias("at")).agg(F.count("*").alias("n"), F.sum("Is_laundering").alias("laundering")).collect()}

    def replay(month: int) -> tuple:
        past = [r for m, r in months.items() if m < month]
        n, laundering = sum(r["n"] for r in past), sum(r["laundering"] for r in past)
        alerts = precision = recall = auc = None
        if 0 < laundering < n:
            fitted, train = fit_features(rows.filter(at < month), seed)
            scored = forest(seed=seed).fit(train).transform(feature_vectors(fitted, rows.filter(at == month)))
            scored = laundering_probability(scored).select(LABEL, "prediction", "laundering_probability").persist()
            alerts, caught = scored.agg(F.count_if(F.expr("prediction = 1")), F.count_if(F.expr(f"prediction = 1 and {LABEL} = 1"))).first()
            precision = caught / alerts if alerts else None
            recall = caught / months[month]["laundering"] if months[month]["laundering"] else None
            auc = metrics.roc_auc(scored, "laundering_probability", LABEL).first()["auc"]
            scored.unpersist()
        return month // 12, month % 12 + 1, n, months[month]["n"], months[month]["laundering"], alerts, precision, recall, auc

    with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(replay, sorted(months)[1:]))
    return spark.createDataFrame(results, "year int, month int, train_rows long, test_rows long, laundering_rows long, "
                                          "alerts long, precision double, recall double, auc double")


# ---------------------------------------------------------------- model versions

def version_path(model_root: str, version_dir: str, model_name: str = MODEL_NAME) -> str:
    return f"{model_root.rstrip('/')}/{version_dir}/{model_name}"


COMPLETE_MARKER = "_COMPLETE"


def save_version(spark, model: PipelineModel, model_root: str, version_dir: str,
                 model_name: str = MODEL_NAME) -> str:
    """Save a model under ``<root>/<version>/<name>`` and only then write the
    completion marker, so readers never load a half-written model. Any failure
    propagates to the caller."""
    path = version_path(model_root, version_dir, model_name)
    model.write().save(path)
    marker = spark.createDataFrame([(version_dir, model_name, int(time.time()))],
                                   "version_dir string, model_name string, saved_at long")
    marker.coalesce(1).write.parquet(f"{model_root.rstrip('/')}/{version_dir}/{COMPLETE_MARKER}")
    return path


def published_versions(spark, model_root: str) -> DataFrame:
    """Listing of the version folders under ``model_root`` in the shape of the registry
    table: version_dir, model_name, published_at, complete. A version counts as published
    from the moment its completion marker was written."""
    rows = []
    for name, _ in store.list_dirs(spark, model_root):
        at = store.modified_at(spark, f"{model_root.rstrip('/')}/{name}/{COMPLETE_MARKER}/_SUCCESS")
        rows.append((name, MODEL_NAME, at, at is not None))
    listed = spark.createDataFrame(rows, "version_dir string, model_name string, millis long, complete boolean")
    return listed.select("version_dir", "model_name", F.timestamp_millis("millis").alias("published_at"), "complete")


def next_version(existing_versions: list[int]) -> str:
    """Epoch seconds now, or one more than the newest existing version."""
    now = int(time.time())
    return str(max([now, *[v + 1 for v in existing_versions]]))


def load_version(model_root: str, version_dir: str, model_name: str = MODEL_NAME) -> PipelineModel:
    return PipelineModel.load(version_path(model_root, version_dir, model_name))


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction (1.0 laundering, 0.0 not) and the laundering
    probability. Rows whose features cannot be built go through with stand-in values and get
    nulls, so that everything is scored in one pass."""
    ok = feat.features_buildable()
    inputs = [F.when(ok, F.col(c)).otherwise(F.lit(v).cast(df.schema[c].dataType)).alias(c) for c, v in feat.STAND_INS.items()]
    categories = [c for c in (*CATEGORICAL_COLUMNS, "Laundering_type") if c in df.columns]
    rows = df.select(F.struct(*keep).alias("__kept"), ok.alias("__ok"), *inputs, *categories)
    scored = laundering_probability(model.transform(rows))
    shown = lambda c, name: F.when(F.col("__ok"), F.col(c).cast("double")).alias(name)
    return scored.select("__kept.*", shown("prediction", "prediction"), shown("laundering_probability", "probability"))

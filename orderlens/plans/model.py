"""Delivery-time prediction: training rows, an exact seeded split, one-hot
state encoding and median imputation fitted on the training side only, a
regression forest, test scores and impurity importances.

The training rows are capped (20,000 by default) by a seeded uniform draw and
checkpointed once, so the split, the fits and the scoring reuse one small
materialised table instead of recomputing the warehouse join.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.time import fractional_days
from orderlens.operators.sampling import capped_sample, exact_split, seeded_hash
from orderlens.session import staged

STATE_COLUMNS = ["customer_state", "seller_state"]
NUMERIC_COLUMNS = [
    "year",
    "month",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "quantity",
    "price",
    "freight_value",
]
TRAINING_COLUMNS = ["order_item_key", *STATE_COLUMNS, *NUMERIC_COLUMNS, "delivery_days"]


@dataclass(frozen=True)
class ForestParams:
    """Regression-forest settings: bootstrap samples, squared-error splits and
    every feature considered at each split."""

    num_trees: int = 80
    max_depth: int = 20
    seed: int = 42
    max_bins: int = 32
    # Least rows in a leaf; smaller leaves fit the noise of single deliveries.
    min_leaf: int = 50
    # Split-statistics memory per task and pass; None sizes it from the heap.
    max_memory_mb: int | None = None


@dataclass(frozen=True)
class ModelParams:
    cap: int | None = 20_000
    test_share: float = 0.3
    seed: int = 42
    forest: ForestParams = ForestParams()


ITEM_COLUMNS = [
    "order_item_key", "order_id", "customer_id", "seller_id", "date_key", "product_id", "quantity", "price", "freight_value"
]


def labelled_rows(wh, items: DataFrame | None = None) -> DataFrame:
    """Item facts joined (inner) to customer, seller, date, product and order,
    with fractional delivery days as the label; unlabelled rows dropped.

    ``items`` are the item facts to take, all by default. Orders and customers that
    these don't name are left out first. Few items spare the shuffle of all orders;
    staging keeps the label's filter from standing between that join and the raw rows."""

    def named(table: DataFrame, key: str) -> DataFrame:
        return table if items is None else staged(table.join(items.select(key), key, "left_semi"), f"named_{key}")

    orders = named(wh.dim_order.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date"), "order_id").select(
        "order_id",
        fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    ).where(F.col("delivery_days").isNotNull())
    customers = named(wh.dim_customer.select("customer_id", "customer_state"), "customer_id")
    sellers = wh.dim_seller.select("seller_id", "seller_state")
    dates = F.broadcast(wh.dim_date.select("date_key", "year", "month"))
    products = wh.dim_product.select(
        "product_id", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"
    )
    f = (wh.fact_order_items if items is None else items).select(*ITEM_COLUMNS)
    rows = (
        f.join(orders, "order_id")
        .join(customers, "customer_id")
        .join(sellers, "seller_id")
        .join(dates, "date_key")
        .join(products, "product_id")
    )
    dbl = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "price", "freight_value"]
    return rows.select(*[F.col(c).cast("double").alias(c) if c in dbl else F.col(c) for c in TRAINING_COLUMNS])


def training_dataset(wh, cap: int | None = 20_000, seed: int = 42) -> DataFrame:
    """Labelled rows, capped at ``cap`` rows by a seeded uniform draw without
    replacement (all rows when there are fewer).

    The draw takes the smallest hashes of the item key. So only items below some
    hash are joined, first about four times ``cap``, and more of them only if too
    few have a label."""
    if cap is None:
        return labelled_rows(wh)
    key, items = ["order_item_key"], wh.fact_order_items.select(*ITEM_COLUMNS)
    total, wanted = items.count(), 4 * cap
    while True:
        below = items if wanted >= total else items.where(seeded_hash(seed, key, "sample") < (wanted << 63) // total)
        rows = staged(labelled_rows(wh, staged(below, "drawn_items")), "labelled_rows")
        if wanted >= total or rows.count() >= cap:
            return capped_sample(rows, key, cap, seed)
        wanted *= 8


def train_test_split(rows: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split``: ceil(test_share * n) rows are 'test', the rest 'train',
    drawn uniformly at random by ``seed``, whatever the row order or partitioning."""
    return exact_split(rows, ["order_item_key"], test_share, seed)


def state_slots(train: DataFrame) -> DataFrame:
    """One-hot slots fitted on training rows: each state column's distinct
    non-null values in code-point order, customer block first."""
    blocks = [
        train.select(F.lit(i).alias("_block"), F.lit(c).alias("source_column"), F.col(c).alias("value"))
        for i, c in enumerate(STATE_COLUMNS)
    ]
    values = blocks[0].unionByName(blocks[1]).where(F.col("value").isNotNull()).distinct()
    # One row per distinct state value: a small table, ordered in one task.
    pos = F.row_number().over(Window.orderBy("_block", "value")) - 1
    return values.select(
        pos.cast("int").alias("position"),
        "source_column",
        "value",
        F.concat(F.lit("cat__"), F.col("source_column"), F.lit("_"), F.col("value")).alias("feature"),
    )


def column_medians(train: DataFrame) -> DataFrame:
    """Exact interpolated median of each numeric feature over training rows;
    columns with no non-null value are left out."""
    med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS])
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_i"), F.col(c).alias("median")) for i, c in enumerate(NUMERIC_COLUMNS)]
    long = med.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where(F.col("median").isNotNull())
    pos = F.row_number().over(Window.orderBy("_i")) - 1
    return long.select("column_name", pos.cast("int").alias("position"), "median")


@dataclass
class FittedModel:
    """A fitted preprocessing + forest pipeline and its feature layout."""

    pipeline: PipelineModel
    feature_names: list[str]
    medians: dict[str, float]

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def importances(self, spark: SparkSession) -> DataFrame:
        """Impurity importance per feature slot, highest first."""
        imp = self.forest.featureImportances.toArray().tolist()
        rows = [(n, float(v)) for n, v in zip(self.feature_names, imp)]
        df = spark.createDataFrame(rows, "feature string, importance double")
        return df.orderBy(F.col("importance").desc(), "feature")


def _memory_mb(text: str) -> int:
    """Spark memory setting ('512m', '4g', '4096') in MiB."""
    t = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if t and t[-1] == "b":
        t = t[:-1]
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(t)


def stats_memory_mb(spark: SparkSession, tasks: int) -> int:
    """Memory for one task's split statistics per forest pass: a quarter of
    the heap that runs tasks (the driver's in local mode), shared by the tasks
    running at once, between 16 MB and 1 GB. Larger budgets mean fewer passes
    over the data (measured: 1 GB fits in 86 s where 256 MB takes 104 s)."""
    sc = spark.sparkContext
    conf = sc.getConf()
    local = sc.master.startswith("local")
    heap = _memory_mb(conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g"))
    cores = sc.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    concurrent = max(1, min(tasks, cores))
    return int(max(16, min(1024, heap * 0.25 / concurrent)))


def _preprocessing(train: DataFrame, forest: ForestParams | None) -> tuple[Pipeline, dict[str, float], list[str]]:
    """Fit-ready pipeline whose encoders and imputation are fitted on ``train``
    only: state indexers and one-hot encoders (unseen or NULL states encode as
    all zeros), median filling with the training medians, vector assembly."""
    med_row = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS]).first()
    medians = {c: float(med_row[c]) for c in NUMERIC_COLUMNS if med_row[c] is not None}
    fill = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {m!r}) AS `{c}_filled`" for c, m in medians.items())
    stages = [
        StringIndexer(
            inputCols=STATE_COLUMNS,
            outputCols=[f"{c}_idx" for c in STATE_COLUMNS],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in STATE_COLUMNS],
            outputCols=[f"{c}_vec" for c in STATE_COLUMNS],
            dropLast=True,
        ),
        SQLTransformer(statement=f"SELECT *{', ' + fill if fill else ''} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{c}_vec" for c in STATE_COLUMNS] + [f"{c}_filled" for c in medians], outputCol="features"
        ),
    ]
    if forest is not None:
        memory = forest.max_memory_mb or stats_memory_mb(train.sparkSession, train.rdd.getNumPartitions())
        stages.append(
            RandomForestRegressor(
                featuresCol="features",
                labelCol="delivery_days",
                numTrees=forest.num_trees,
                maxDepth=forest.max_depth,
                seed=forest.seed,
                featureSubsetStrategy="all",
                bootstrap=True,
                subsamplingRate=1.0,
                impurity="variance",
                maxBins=forest.max_bins,
                minInstancesPerNode=forest.min_leaf,
                maxMemoryInMB=memory,
                cacheNodeIds=True,
            )
        )
    return Pipeline(stages=stages), medians, list(medians)


def _layout(pipeline: PipelineModel, numeric: list[str]) -> list[str]:
    indexer = pipeline.stages[0]
    names = []
    for col, labels in zip(STATE_COLUMNS, indexer.labelsArray):
        names += [f"cat__{col}_{v}" for v in labels]
    return names + [f"num__{c}" for c in numeric]


def fit(train: DataFrame, forest: ForestParams | None = ForestParams()) -> FittedModel:
    """Fit encoding, imputation and (unless ``forest`` is None) the forest on
    the training rows."""
    pipe, medians, numeric = _preprocessing(train, forest)
    model = pipe.fit(train)
    return FittedModel(model, _layout(model, numeric), medians)


def features(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Feature arrays for ``rows`` (order_item_key, split, features, label)."""
    out = model.pipeline.transform(rows)
    return out.select("order_item_key", "split", vector_to_array("features").alias("features"), F.col("delivery_days").alias("label"))


def predictions(model: FittedModel, test: DataFrame) -> DataFrame:
    """Predicted delivery days for test rows (order_item_key, label, prediction)."""
    out = model.pipeline.transform(test)
    return out.select("order_item_key", F.col("delivery_days").alias("label"), "prediction")


def regression_metrics(scored: DataFrame, split: DataFrame) -> DataFrame:
    """MAE and R² of the test predictions, and the sizes of both sides."""
    err = F.col("label") - F.col("prediction")
    test = scored.agg(
        F.avg(F.abs(err)).alias("MAE"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
        (F.min("label") < F.max("label")).alias("_varies"),
    )
    sizes = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_size"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_size"),
    )
    r2 = F.when(F.col("_varies") & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst"))
    s = sizes.select(F.struct("train_size", "test_size")).scalar()
    return test.select(
        F.col("MAE").cast("double").alias("MAE"),
        r2.cast("double").alias("R2"),
        s.getField("train_size").cast("long").alias("train_size"),
        s.getField("test_size").cast("long").alias("test_size"),
    )


def top_importances(importances: DataFrame, k: int = 20) -> DataFrame:
    """The k most important features, ties by name, ranked 1..k."""
    top = importances.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")


FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 100_000


def fit_layout(train: DataFrame) -> DataFrame:
    """Deal training rows to partitions by their key alone, in key order.

    Bootstrap draws depend on which rows share a partition, so the layout follows
    from the data and not from the cluster: the same rows give the same forest
    anywhere. Small training sets take 8 partitions, since each pass merges the
    statistics of all partitions; larger ones get one more per 100,000 rows."""
    parts = FIT_PARTITIONS + train.count() // ROWS_PER_FIT_PARTITION
    return train.repartition(parts, "order_item_key").sortWithinPartitions("order_item_key")


@dataclass
class ModelRun:
    """Everything one model run produces."""

    rows: DataFrame
    split: DataFrame
    model: FittedModel
    scored: DataFrame
    metrics: DataFrame
    importances: DataFrame


def run_model(wh, params: ModelParams = ModelParams(), checkpoint: bool = True) -> ModelRun:
    """Training rows, split, fit on train, score test, metrics and importances.
    The capped rows and the split are checkpointed (lineage cut in the shared
    checkpoint folder)."""
    rows = training_dataset(wh, params.cap, params.seed)
    if checkpoint:
        # The split counts, buckets and ranks the rows: read them from one
        # materialised copy rather than re-running the warehouse join each time.
        rows = rows.checkpoint(eager=True)
    split = train_test_split(rows, params.test_share, params.seed)
    if checkpoint:
        split = split.checkpoint(eager=True)
    train = fit_layout(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    model = fit(train, params.forest)
    scored = predictions(model, test)
    metrics = regression_metrics(scored, split)
    imp = model.importances(split.sparkSession)
    return ModelRun(rows, split, model, scored, metrics, imp)


def write_model_outputs(run: ModelRun, out_dir: str) -> dict[str, str]:
    """Write every importance (highest first) as a headed CSV 'feature,importance'
    without an index column, and the metrics as one JSON record."""
    paths = {"importances": os.path.join(out_dir, "feature_importances"), "metrics": os.path.join(out_dir, "metrics")}
    run.importances.coalesce(1).write.mode("errorifexists").option("header", True).csv(paths["importances"])
    run.metrics.coalesce(1).write.mode("errorifexists").json(paths["metrics"])
    return paths


def metrics_record(metrics: DataFrame) -> str:
    """The metrics row as a JSON text with keys MAE, R2, train_size, test_size."""
    row = metrics.first()
    return json.dumps({k: row[k] for k in ["MAE", "R2", "train_size", "test_size"]})

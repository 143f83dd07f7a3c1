"""Classifiers over curated accidents: lighting and severity, with metrics, importances, tuning.

Training and prediction run on Spark ML (distributed tree learning); only model metadata (label
lists, a few importances or scores) ever reaches the driver. Accidents whose id ends in 0 or 1
are held out for testing, so the split is stable across runs and data sizes. Encoders are fitted
on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.features import frequency_indexer

SEED = 42
SEVERITY_FEATURES = ("lat", "long", "hour", "atm", "dep")
SEVERITY_CLASSES = (1, 2, 3, 4)


def is_test_row(key: str = "Num_Acc") -> Column:
    """Held-out rows: ids ending in the digit 0 or 1."""
    return F.substring(F.col(key), -1, 1).isin("0", "1")


def is_validation_row(key: str = "Num_Acc") -> Column:
    """Validation rows among training rows: ids ending in 2."""
    return F.substring(F.col(key), -1, 1) == F.lit("2")


def _numeric(c: str) -> Column:
    # Trees need numbers: missing or NaN becomes a value no real one takes.
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(-999.0)).otherwise(v).alias(c)


def _feature_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    stages = []
    if categorical:
        stages.append(frequency_indexer(categorical, "__idx"))
    assembler = VectorAssembler(inputCols=[*numeric, *[f"{c}__idx" for c in categorical]],
                                outputCol="features", handleInvalid="keep")
    return [*stages, assembler]


def _feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], classifier) -> Pipeline:
    return Pipeline(stages=[*_feature_stages(numeric, categorical), classifier])


def _forest(label: str = "label", trees: int = 50, depth: int = 10, max_bins: int = 256):
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees,
                                  maxDepth=depth, maxBins=max_bins, seed=SEED)


def _max_bins(df: DataFrame, categorical: Sequence[str]) -> int:
    if not categorical:
        return 32
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max(32, max(int(counts[c]) for c in categorical) + 2)


# ---- severity -----------------------------------------------------------------------------------

def severity_rows(curated: DataFrame, severity: DataFrame) -> DataFrame:
    """Curated rows with a non-null severity label ``grav``."""
    labels = severity.where(F.col("grav").isNotNull()).select("Num_Acc", F.col("grav").cast("int").alias("grav"))
    return curated.join(labels, "Num_Acc", "inner")


def _severity_inputs(rows: DataFrame) -> DataFrame:
    """The label and the features as the trees take them: missing numbers filled, codes still text."""
    return rows.select(*[_numeric(c) for c in ("lat", "long", "hour")], "atm", "dep", F.col("grav").cast("double").alias("label"))


def fit_severity(train: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """Random forest on lat, long, hour (numeric) and atm, dep (indexed on training rows)."""
    data = _severity_inputs(train)
    bins = _max_bins(data, ("atm", "dep"))
    pipe = _feature_pipeline(("lat", "long", "hour"), ("atm", "dep"), _forest(trees=trees, depth=depth,
                                                                              max_bins=bins))
    return pipe.fit(data)


def predict_severity(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("Num_Acc", "grav")) -> DataFrame:
    """The columns ``keep`` and the predicted severity of every row, also where features are missing or unknown to the model."""
    data = rows.select(*keep, *[_numeric(c) for c in ("lat", "long", "hour")], "atm", "dep")
    return model.transform(data).select(*keep, F.col("prediction").cast("int").alias("prediction"))


def classify_severity(curated: DataFrame, severity: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Predictions (Num_Acc, grav, prediction) for held-out labelled accidents, and the model."""
    rows = severity_rows(curated, severity)
    model = fit_severity(rows.where(~is_test_row()))
    return predict_severity(model, rows.where(is_test_row())), model


def classification_metrics(pred: DataFrame, classes: Sequence[int] = SEVERITY_CLASSES,
                           label: str = "grav", prediction: str = "prediction") -> DataFrame:
    """Per class: support, predicted, correct, precision, recall and F1 (0 when undefined)."""
    spark = pred.sparkSession
    support = pred.groupBy(F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pred.groupBy(F.col(prediction).alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    correct = (pred.where(F.col(label) == F.col(prediction))
               .groupBy(F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("correct")))
    # The class list is a parameter (the label's domain), so absent classes still get a row.
    names = spark.createDataFrame([(int(c),) for c in classes], "cls int")
    out = names.join(support, "cls", "left").join(predicted, "cls", "left").join(correct, "cls", "left")
    s, p, c = (F.coalesce(F.col(x), F.lit(0)).cast("bigint") for x in ("support", "predicted", "correct"))
    precision = F.when(p > 0, c / p).otherwise(F.lit(0.0))
    recall = F.when(s > 0, c / s).otherwise(F.lit(0.0))
    out = out.select(F.col("cls").alias(label), s.alias("support"), p.alias("predicted"), c.alias("correct"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def feature_importance(spark, model: PipelineModel,
                       features: Sequence[str] = SEVERITY_FEATURES) -> DataFrame:
    """Importance of each source feature of a fitted severity model, ranked (ties by name)."""
    forest = model.stages[-1]
    assembler = model.stages[-2]
    names = assembler.getInputCols()
    imp = forest.featureImportances.toArray()
    total = {f: 0.0 for f in features}
    for name, value in zip(names, imp):
        base = name[:-len("__idx")] if name.endswith("__idx") else name
        total[base] = total.get(base, 0.0) + float(value)
    ordered = sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def weighted_f1(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                           metricName="weightedFMeasure")
    return float(ev.evaluate(pred.select(F.col(label).cast("double").alias(label),
                                         F.col(prediction).cast("double").alias(prediction))))


def tune_severity(curated: DataFrame, severity: DataFrame, trees_grid: Sequence[int] = (20, 50),
                  depth_grid: Sequence[int] = (5, 10)) -> list[tuple[int, int, float, bool]]:
    """Weighted F1 on validation rows for each grid point, and which one is chosen.

    Validation rows are training rows whose id ends in 2; ties go to fewer trees, then smaller depth.
    """
    # Only what the trees need is joined and kept: the forests pass over these rows many times, and every
    # partition adds its own statistics of all tree nodes to each pass.
    rows = severity_rows(curated.select("Num_Acc", *SEVERITY_FEATURES), severity).where(~is_test_row())
    fit_inputs = _severity_inputs(rows.where(~is_validation_row())).persist()
    bins = _max_bins(fit_inputs, ("atm", "dep"))
    encoder = Pipeline(stages=_feature_stages(("lat", "long", "hour"), ("atm", "dep"))).fit(fit_inputs)
    fit_rows = encoder.transform(fit_inputs).select("features", "label").persist()
    val_rows = encoder.transform(_severity_inputs(rows.where(is_validation_row()))).select("features", "label").persist()
    scores = []
    for trees in trees_grid:
        for depth in depth_grid:
            pred = _forest(trees=trees, depth=depth, max_bins=bins).fit(fit_rows).transform(val_rows)
            scores.append((int(trees), int(depth), weighted_f1(pred)))
    best = min(scores, key=lambda s: (-s[2], s[0], s[1]))
    for kept in (fit_inputs, fit_rows, val_rows):
        kept.unpersist()
    return [(t, d, s, (t, d, s) == best) for t, d, s in scores]


# ---- lighting -----------------------------------------------------------------------------------

LIGHTING_NUMERIC = ("hour", "lat", "long", "mois", "jour", "an")
LIGHTING_CATEGORICAL = ("agg", "int", "atm", "col", "dep", "gps")


def _lighting_classifier(model: str, bins: int):
    if model == "forest":
        return _forest(trees=20, depth=8, max_bins=bins)
    if model == "logistic":
        return LogisticRegression(labelCol="label", featuresCol="features", maxIter=50,
                                  family="multinomial")
    if model == "boosted":
        gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5,
                            maxBins=bins, seed=SEED)
        return OneVsRest(classifier=gbt, labelCol="label", featuresCol="features")
    raise ValueError(f"unknown model {model!r}; use forest, logistic or boosted")


def classify_lighting(curated: DataFrame, model: str = "forest") -> tuple[DataFrame, PipelineModel]:
    """Predict the lighting code of held-out accidents from their other attributes.

    ``model`` is ``forest`` (random forest), ``logistic`` (multinomial logistic regression) or
    ``boosted`` (one-vs-rest gradient-boosted trees, since boosted trees are binary in Spark).
    Returns (Num_Acc, lum, prediction) for test rows with a known lighting code, and the model.
    """
    rows = curated.where(F.col("lum").isNotNull()).select(
        "Num_Acc", "lum", *[_numeric(c) for c in LIGHTING_NUMERIC], *LIGHTING_CATEGORICAL)
    train = rows.where(~is_test_row())
    label_indexer = StringIndexer(inputCol="lum", outputCol="label", stringOrderType="frequencyDesc",
                                  handleInvalid="keep")
    bins = _max_bins(train, LIGHTING_CATEGORICAL)
    features = _feature_pipeline(LIGHTING_NUMERIC, LIGHTING_CATEGORICAL, _lighting_classifier(model, bins))
    label_model = label_indexer.fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_lum", labels=label_model.labels)
    fitted = Pipeline(stages=[label_model, *features.getStages(), to_label]).fit(train)
    pred = fitted.transform(rows.where(is_test_row()))
    return pred.select("Num_Acc", "lum", F.col("predicted_lum").alias("prediction")), fitted

"""Categorical encodings and numeric feature vectors with Spark ML.

Indexing is by descending frequency with ties in string order (`10` before `2`); missing and
unseen values go to an extra index ``k`` (the number of labels). One-hot vectors have ``k`` slots:
the extra index has no slot, so a missing value is all zeros. All columns are
indexed by one multi-column ``StringIndexer`` fit (one pass over the data), and the fitted
``PipelineModel`` can be saved and applied to later data unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.runtime import bounded_broadcast, saved
from roadlens.schema import CATEGORICAL_CODES


def frequency_indexer(columns: Sequence[str], suffix: str = "_idx") -> StringIndexer:
    """A frequency-ordered indexer for ``columns`` that keeps missing values in an extra bucket."""
    return StringIndexer(inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def fit_index(df: DataFrame, columns: Sequence[str] = CATEGORICAL_CODES, suffix: str = "_idx") -> PipelineModel:
    """Fit frequency indexing of ``columns`` on ``df``."""
    return Pipeline(stages=[frequency_indexer(columns, suffix)]).fit(df)


def apply_index(model: PipelineModel, df: DataFrame, columns: Sequence[str] = CATEGORICAL_CODES,
                suffix: str = "_idx") -> DataFrame:
    """Add ``<col><suffix>`` int indices with a fitted index model."""
    out = model.transform(df)
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", F.col(f"{c}{suffix}").cast("int"))
    return out


def fit_one_hot(df: DataFrame, columns: Sequence[str] = CATEGORICAL_CODES) -> PipelineModel:
    """Fit the index that one-hot encoding of ``columns`` needs."""
    return fit_index(df, columns, "__idx")


def _one_hot(index: Column, slots: int) -> Column:
    if not slots:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: (i == index).cast("double"))


def apply_one_hot(model: PipelineModel, df: DataFrame, columns: Sequence[str] = CATEGORICAL_CODES,
                  suffix: str = "_ohe") -> DataFrame:
    """Add ``<col><suffix>`` one-hot arrays of doubles (``k`` slots, missing all zeros); source columns are kept.

    A column that had no value when the model was fitted gets empty arrays.
    """
    slots = dict(zip(columns, model.stages[0].labelsArray))
    out = model.transform(df)
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", _one_hot(F.col(f"{c}__idx"), len(slots[c])))
    return out.drop(*[f"{c}__idx" for c in columns])


def encode_categoricals(df: DataFrame, columns: Sequence[str] = CATEGORICAL_CODES,
                        suffix: str = "_vec") -> tuple[DataFrame, PipelineModel]:
    """Fit and apply one-hot encoding of ``columns``; returns the encoded rows and the model."""
    model = fit_one_hot(df, columns)
    return apply_one_hot(model, df, columns, suffix), model


def frequency_ranks(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Index the text values of ``column`` by descending frequency, ties in string order, and count them.

    Same indices as ``fit_index``, as a table (``column``, ``index``) instead of a list on the driver, for
    columns of many values. Values are numbered within one frequency and prefix at a time; running
    totals over those groups give where each starts.
    """
    counts = saved(df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_prefix", F.substring(column, 1, 3)), "value-counts")
    group = ["_n", "_prefix"]
    before = Window.orderBy(F.desc("_n"), "_prefix").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
              .select(*group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*group).orderBy(column)) - 1
    return counts.join(starts, group).select(column, (F.col("_start") + within).alias("index")), counts.count()


def feature_vectors(df: DataFrame, numeric: Sequence[str] = ("lat", "long"), hour: str = "hour",
                    indexed: Sequence[str] = ("dep", "gps", "com", "atm", "col"),
                    many_valued: Sequence[str] = ("com",)) -> DataFrame:
    """One numeric feature array per row: coordinates (missing -> column mean), hour (missing -> 0),
    then the frequency indices of ``indexed``. Columns: Num_Acc, features.

    Columns in ``many_valued`` are indexed by a join, the others by a fitted indexer.
    """
    coded = [c for c in indexed if c not in many_valued]
    out = apply_index(fit_index(df, coded, "__i"), df, coded, "__i") if coded else df
    for c in many_valued:
        ranks, k = frequency_ranks(df, c)
        out = (out.join(bounded_broadcast(ranks.withColumnRenamed("index", f"__i_{c}")), c, "left")
               .withColumn(f"{c}__i", F.coalesce(f"__i_{c}", F.lit(k))))
    means = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in numeric])
    out = out.crossJoin(F.broadcast(means))
    parts = [F.coalesce(F.col(c), F.col(f"__m_{c}")).cast("double") for c in numeric]
    parts.append(F.coalesce(F.col(hour), F.lit(0)).cast("double"))
    parts += [F.col(f"{c}__i").cast("double") for c in indexed]
    return out.select("Num_Acc", F.array(*parts).alias("features"))


def save_encoder(model: PipelineModel, uri: str) -> None:
    """Keep fitted encodings so later data is encoded exactly the same way."""
    model.write().overwrite().save(uri)


def load_encoder(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)

"""Learn building height from other building attributes and fill the gaps.

Features come from the building's attributes and its geometry (footprint
area and position); a gradient-boosted tree regressor from Spark ML is fit
on rows with a measured height. Rows whose id ends in 0, 1 or 2 are held
out of fitting and used to report the error, beside the error of a plain
per-class median. The fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapframes.functions import udfs
from mapframes.sinks.extract import materialize, new_scratch_folder
from mapframes.sources.catalog import read_table

_NUMERIC = ["num_floors", "min_height", "is_underground", "has_parts", "area_m2", "cx", "cy"]


def building_features(buildings: DataFrame) -> DataFrame:
    """Model inputs per building: attributes plus footprint area and centre."""
    env = udfs.envelope("geometry")
    return buildings.select(
        "id",
        "height",
        F.coalesce(F.col("class"), F.lit("(none)")).alias("class_key"),
        F.coalesce(F.col("roof_shape"), F.lit("(none)")).alias("roof_key"),
        F.coalesce(F.col("num_floors").cast("double"), F.lit(-1.0)).alias("num_floors"),
        F.coalesce(F.col("min_height"), F.lit(-1.0)).alias("min_height"),
        F.coalesce(F.col("is_underground").cast("double"), F.lit(-1.0)).alias("is_underground"),
        F.coalesce(F.col("has_parts").cast("double"), F.lit(-1.0)).alias("has_parts"),
        udfs.area_m2("geometry").alias("area_m2"),
        ((env.xmin + env.xmax) / 2).alias("cx"),
        ((env.ymin + env.ymax) / 2).alias("cy"),
    ).where(F.col("area_m2").isNotNull())


def _is_holdout():
    return F.substring(F.col("id"), -1, 1).isin("0", "1", "2")


def fit_height_model(spark: SparkSession, tables: str, model_dir: str | None = None):
    """Fit, evaluate and save the model; return ``(model, features, report)``.

    ``report`` is a one-row DataFrame with holdout and baseline mean absolute error.
    """
    feats = building_features(read_table(spark, tables, "buildings"))
    feats = materialize(feats, "height-features")
    labelled = feats.where(F.col("height").isNotNull() & ~F.isnan("height") & (F.col("height") > 0))
    fit_rows = labelled.where(~_is_holdout())
    holdout = labelled.where(_is_holdout())
    # The trees need a bin for every category, and one for categories that they haven't seen.
    kinds = fit_rows.agg(F.count_distinct("class_key"), F.count_distinct("roof_key")).first()
    bins = max(64, *(n + 1 for n in kinds))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="class_key", outputCol="class_idx", handleInvalid="keep"),
        StringIndexer(inputCol="roof_key", outputCol="roof_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["class_idx", "roof_idx"] + _NUMERIC, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="height", maxIter=40, maxDepth=5, maxBins=bins, seed=7),
    ])
    model = pipeline.fit(fit_rows)
    target = model_dir or new_scratch_folder(spark, "height-model")
    model.write().overwrite().save(target)
    scored = model.transform(holdout)
    medians = fit_rows.groupBy("class_key").agg(F.percentile_approx("height", 0.5, 10000).alias("class_median"))
    overall = fit_rows.agg(F.percentile_approx("height", 0.5, 10000)).first()[0]
    scored = scored.join(medians, "class_key", "left").withColumn(
        "class_median", F.coalesce("class_median", F.lit(overall))
    )
    report = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("height"))).alias("holdout_mae"),
        F.avg(F.abs(F.col("class_median") - F.col("height"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("holdout_rows"),
    ).withColumn("model_path", F.lit(target))
    return model, feats, report


def impute_heights(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Predicted height for each building without one; always finite and positive."""
    missing = feats.where(F.col("height").isNull())
    pred = model.transform(missing)
    value = F.when(F.isnan("prediction") | (F.col("prediction") <= 0.1), F.lit(0.1)).otherwise(F.col("prediction"))
    return pred.select("id", value.alias("predicted_height"))


def height_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on measured buildings and fill in missing heights."""
    model, feats, _ = fit_height_model(spark, tables)
    return impute_heights(model, feats)


def height_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Holdout and per-class-median baseline errors of a freshly fitted model, and where it is saved."""
    _, _, report = fit_height_model(spark, tables)
    return report

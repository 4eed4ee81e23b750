"""Storm warning a day ahead, from the 30 days before.

Every station's series is extended by one day that has no measures yet, so
the day after the data is judged by the same window expressions as all others.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.operators import stats
from chartwise.operators.relational import compact
from chartwise.plans._io import output_path
from chartwise.plans.weather import MEASURES, series_from
from chartwise.sources.sinks import replace_table

MISSING = -999.0  # below any real measure, so that trees can tell a missing one apart
SPANS = (3, 7)  # days, besides the whole window


def with_next_day(series: DataFrame) -> DataFrame:
    """``station_id, date, position, n_days`` with measures and storm flag, and
    for each station one more row, of the day after its last one."""
    days = series.withColumnRenamed("obs_date", "date")
    ends = days.groupBy("station_id").agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("n_days"))
    following = ends.select("station_id", F.date_add("last", 1).alias("date"), F.col("n_days").alias("position"))
    return days.unionByName(following, allowMissingColumns=True).join(ends.drop("last"), "station_id")


def warning_samples(series: DataFrame, size: int = cfg.SEQUENCE_LENGTH,
                    fraction: float = cfg.TRAIN_FRACTION) -> DataFrame:
    """One row per day with ``size`` earlier ones: ``station_id, date, storm,
    is_train, features``.

    Features are the last two days' measures and storm flags, their means and
    extremes over the last days and the whole window, and the season. None
    comes from the judged day itself. The first ``fraction`` of a station's
    known days are for training.
    """
    order = Window.partitionBy("station_id").orderBy("position")
    features = {"season_sin": F.sin(F.dayofyear("date") * 2 * F.pi() / 365.25),
                "season_cos": F.cos(F.dayofyear("date") * 2 * F.pi() / 365.25)}
    for c in [*MEASURES, "storm"]:
        features |= {f"{c}_{back}_before": F.lag(c, back).over(order) for back in (1, 2)}
        for days in (*SPANS, size):
            recent = order.rowsBetween(-days, -1)
            features |= {f"{c}_mean_{days}": F.avg(c).over(recent), f"{c}_least_{days}": F.min(c).over(recent),
                         f"{c}_most_{days}": F.max(c).over(recent)}
    index = F.col("position") - size
    is_train = index < F.floor((F.col("n_days") - size) * fraction)
    rows = (with_next_day(series)
            .select("station_id", "date", "storm", is_train.alias("is_train"), index.alias("index"),
                    *[F.coalesce(f.cast("double"), F.lit(MISSING)).alias(name) for name, f in features.items()])
            .where("index >= 0"))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select(
        "station_id", "date", "storm", "is_train", "features")


def storm_warnings(samples: DataFrame, warn_from: float = 0.5) -> tuple[DataFrame, GBTClassificationModel | None]:
    """``station_id, date, storm, probability, warning`` for the days that aren't
    for training, and the model that all stations share.

    Without both kinds of training days there is no model and each day's
    probability is 0.
    """
    table = compact(samples)
    train = table.where("is_train AND storm IS NOT NULL")
    days, model = table.where("NOT is_train"), None
    if train.select("storm").distinct().count() == 2:
        model = GBTClassifier(labelCol="storm", maxDepth=5, maxIter=20, seed=0, checkpointInterval=10).fit(train)
        days = model.transform(days)
    probability = vector_to_array("probability")[1] if model else F.lit(0.0)
    return days.select("station_id", "date", "storm", probability.alias("probability"),
                       (probability >= warn_from).cast("int").alias("warning")), model


def run_storm_warning_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Storm warnings for the last fifth of each station's days and the day after them.

    Writes the warnings and their metrics over days with a known label as
    tables and saves the fitted model.
    """
    warnings, model = storm_warnings(warning_samples(series_from(spark, root)))
    table = replace_table(warnings, output_path(spark, "storm_warnings", out_dir))
    known = table.where("storm IS NOT NULL")
    replace_table(stats.metric_rows(stats.confusion_counts(known, "storm", "warning"), known, "storm", "probability"),
                  output_path(spark, "storm_warning_metrics", out_dir))
    if model:
        model.write().overwrite().save(output_path(spark, "storm_warning_model", out_dir))
    return table

"""What each alert threshold would mean: fights caught and false alarms on labelled clips, alerts on live cameras."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST, LAST = 50, 100  # thresholds in hundredths


def _level(confidence: Column) -> Column:
    """How many of the thresholds a confidence reaches, compared at single precision; null reaches none."""
    steps = F.array(*[F.lit(i / 100).cast("float") for i in range(FIRST, LAST + 1)])
    return F.coalesce(F.size(F.filter(steps, lambda t: confidence.cast("float") >= t)), F.lit(0))


def alarm_rates(clips: DataFrame, live: DataFrame) -> DataFrame:
    """``threshold, caught, false_alarms, alerts, cameras`` for the thresholds 0.50, 0.51, … 1.00.

    ``clips`` has ``label`` (1 Fight, 0 NonFight) and ``peak``, a clip's highest Fight confidence or null; ``live`` has
    ``camera_id`` and ``confidence`` of the sequences labelled Fight.  ``caught`` and ``false_alarms`` are shares of the
    Fight and NonFight clips that alarm, null without such clips.  Both tables are first counted by the number
    of thresholds that they reach, so what is left to spread over the thresholds is a few dozen rows.
    """
    zero = F.lit(0).cast("long")
    of_clips = clips.groupBy(_level(F.col("peak")).alias("level")).agg(
        F.count_if(F.col("label") == 1).alias("fights"), F.count_if(F.col("label") == 0).alias("others"))
    by_camera = live.groupBy("camera_id", _level(F.col("confidence")).alias("level")).agg(F.count("*").alias("alerts"))
    of_alerts = by_camera.groupBy("level").agg(F.sum("alerts").alias("alerts"))
    of_cameras = by_camera.groupBy("camera_id").agg(F.max("level").alias("level")).groupBy("level").agg(
        F.count("*").alias("cameras"))
    names = ["fights", "others", "alerts", "cameras"]
    none = clips.sparkSession.range(1).select(F.lit(0).alias("level"))  # keeps all thresholds when the tables are empty
    counts = None
    for part in (none, of_clips, of_alerts, of_cameras):
        part = part.select("level", *[F.col(n) if n in part.columns else zero.alias(n) for n in names])
        counts = part if counts is None else counts.unionByName(part)
    spread = counts.groupBy("level").agg(*[F.sum(n).alias(n) for n in names]).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(LAST - FIRST))))

    def reached(name: str) -> Column:
        return F.sum(F.when(F.col("level") > F.col("step"), F.col(name)).otherwise(zero))

    return spread.groupBy("step").agg(
        F.try_divide(reached("fights"), F.sum("fights")).alias("caught"),
        F.try_divide(reached("others"), F.sum("others")).alias("false_alarms"),
        reached("alerts").alias("alerts"), reached("cameras").alias("cameras"),
    ).select(((F.col("step") + FIRST) / F.lit(100)).cast("decimal(3,2)").alias("threshold"),
             "caught", "false_alarms", "alerts", "cameras")

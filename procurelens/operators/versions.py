"""Joining facts to the version of a record that was in force on their day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.sizing import broadcast_if_small


def validity(history: DataFrame, key: str, since: str) -> DataFrame:
    """``history`` with ``_from`` and ``_until``, the days on which each version is in force; _until is the day after.

    A version ends on the day another begins, so of several on one day the
    latest counts. The earliest version, with a NULL ``since`` before all
    others, also covers the days before it (_from is NULL). Of versions with
    equal ``since`` the smallest by the other columns is kept.
    """
    ties = [F.col(c).asc_nulls_last() for c in history.columns if c not in (key, since)]
    same = Window.partitionBy(key, since).orderBy(*ties)
    single = history.withColumn("_nth", F.row_number().over(same)).where("_nth = 1").drop("_nth")
    order = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    return single.withColumn("_until", F.to_date(F.lead(since).over(order))) \
        .withColumn("_from", F.when(F.row_number().over(order) > 1, F.to_date(since)))


def in_force(facts: DataFrame, history: DataFrame, key: str, day: str, since: str, take: Sequence[str]) -> DataFrame:
    """Every row of ``facts`` once, with the columns ``take`` of the version of ``key`` in force on ``day``.

    Rows with a NULL day get the earliest version, rows with an unknown key NULLs.
    """
    versions = validity(history, key, since).select(
        F.col(key).alias("_key"), F.struct(*take).alias("_version"), "_from", "_until")
    on_day = F.when(F.col(day).isNull(), F.col("_from").isNull()).otherwise(
        (F.col("_from").isNull() | (F.col("_from") <= F.col(day))) & (F.col("_until").isNull() | (F.col("_until") > F.col(day))))
    return facts.join(broadcast_if_small(versions, bound=history), (F.col(key) == F.col("_key")) & on_day, "left") \
        .select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in take])

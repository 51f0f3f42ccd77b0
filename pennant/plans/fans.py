"""How many accounts follow each team and player, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.columns import local_game_date
from pennant.operators.favorites import ADD, REMOVE, item_keys, start_entries

_ITEM = ["kind", "team", "item_no"]


def _fan_changes(accounts: DataFrame, fav_commands: DataFrame) -> DataFrame:
    """Who began (1) or ceased (-1) to follow an item on which day; the day is null for starting lists.

    On a day the command with the highest ``seq`` up to then counts, so the log
    shrinks to one row per account, item and day before anything is ordered.
    """
    last = F.max(F.struct("seq", "op")).alias("last")
    commands = item_keys(fav_commands).where(F.col("op").isin(ADD, REMOVE)).withColumn("day", local_game_date("ts"))
    daily = commands.groupBy("user_id", *_ITEM, "day").agg(last).join(accounts.select("user_id"), "user_id", "left_semi")
    before_all = F.struct(F.lit(-(1 << 63)).cast("long").alias("seq"), F.lit(ADD).alias("op"))
    start = start_entries(accounts).select("user_id", *_ITEM, F.lit(None).cast("date").alias("day"), before_all.alias("last"))
    days = Window.partitionBy("user_id", *_ITEM).orderBy(F.col("day").asc_nulls_first())
    follows = daily.unionByName(start).select(
        "user_id", *_ITEM, "day", (F.max("last").over(days.rowsBetween(Window.unboundedPreceding, 0))["op"] == ADD).cast("int").alias("follows"))
    return follows.withColumn("change", F.col("follows") - F.lag("follows", 1, 0).over(days)).where("change != 0")


def fan_history(accounts: DataFrame, fav_commands: DataFrame) -> DataFrame:
    """Fans of every item after each day on which they changed, with those gained and lost.

    A day is a date in the league's time zone.  Accounts that come and go
    within a day count in neither number.
    """
    per_day = _fan_changes(accounts, fav_commands).groupBy(*_ITEM, "day").agg(
        F.count_if(F.col("change") == 1).alias("gained"), F.count_if(F.col("change") == -1).alias("lost"))
    so_far = Window.partitionBy(*_ITEM).orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = per_day.withColumn("fans", F.sum(F.col("gained") - F.col("lost")).over(so_far))
    number = F.when(F.col("kind") == "player", F.col("item_no"))
    return counted.where("day is not null").select("kind", "team", number.alias("number"), "day", "fans", "gained", "lost")

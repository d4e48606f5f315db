"""Reports on how customers and players behave over hours and days.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.plans.cart import catalog_views, user_cart_events
from rivulet.session import configure
from rivulet.sources.tables import read_table


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For players who registered on the same UTC day: how many of them were
    online ``day`` days later, registration time included.

    Copies and arrival order don't matter to the least and greatest times
    used, so a player's events shrink to one row per day before the join.
    """
    configure(spark)
    events = read_table(spark, data_dir, "player_events")
    players = (
        events.where("kind = 'registered' AND player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(F.min("ts").alias("registered"))
        .withColumn("cohort_day", F.to_date("registered"))
    )
    online = (
        events.where("kind = 'online'")
        .groupBy("player_id", F.to_date("ts").alias("online_day"))
        .agg(F.max("ts").alias("last_ts"))
    )
    active = (
        online.join(players, "player_id")
        .where("last_ts >= registered")
        .groupBy("cohort_day", F.datediff("online_day", "cohort_day").alias("day"))
        .agg(F.count("*").alias("players"))
    )
    sizes = players.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_day").select("cohort_day", "day", "cohort_size", "players")


def shop_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Each user's views and cart changes in sessions: an event at most
    ``gap_s`` seconds after the one before it belongs to the same session.

    Events in one time slot of that length always share a session, so they
    are summed first; only a user's slots, not events, are put in order.
    """
    views = catalog_views(spark, data_dir, "user_id IS NOT NULL").select(
        "user_id", "ts", F.lit("view").alias("what")
    )
    events = user_cart_events(spark, data_dir).select("user_id", "ts", F.col("kind").alias("what")).unionAll(views)
    gap_us = gap_s * 1_000_000
    slots = events.groupBy("user_id", F.floor(F.unix_micros("ts") / gap_us).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(F.count_if(F.col("what") == kind).alias(f"{kind}s") for kind in ("view", "add", "remove")),
    )
    by_user = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_user))
    return (
        slots.withColumn("starts", F.coalesce(pause > gap_us, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(c).alias(c) for c in ("views", "adds", "removes")),
        )
        .drop("session")
    )


PLAYER_RETENTION_SQL = """WITH players AS (
  SELECT player_id, min(ts) AS registered, CAST(min(ts) AS DATE) AS cohort_day
  FROM player_events WHERE kind = 'registered' GROUP BY player_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM players GROUP BY cohort_day)
SELECT cohort_day, CAST(date_diff('day', cohort_day, CAST(ts AS DATE)) AS INT) AS day,
  any_value(cohort_size) AS cohort_size, count(DISTINCT player_id) AS players
FROM player_events JOIN players USING (player_id) JOIN sizes USING (cohort_day)
WHERE kind = 'online' AND ts >= registered GROUP BY 1, 2"""

SHOP_SESSIONS_SQL = """WITH events AS (
  SELECT DISTINCT seq, user_id, ts, kind FROM cart_events WHERE user_id IS NOT NULL
  UNION ALL SELECT DISTINCT seq, user_id, ts, 'view' FROM catalog_views WHERE user_id IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER u > INTERVAL 30 MINUTE, true) AS starts
  FROM events WINDOW u AS (PARTITION BY user_id ORDER BY ts, seq)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (kind = 'view') AS views,
  count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes
FROM numbered GROUP BY user_id, session"""

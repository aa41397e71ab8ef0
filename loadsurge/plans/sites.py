"""Weather-site jobs: gaps filled from station files, forecast errors, surges and peak loads per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.columns import PANEL_COLUMNS
from loadsurge.functions.scalars import nan_to_null, trim_unicode
from loadsurge.operators.panel import latest_per_key
from loadsurge.operators.surge import label_surges
from loadsurge.plans import common
from loadsurge.plans.sql import PANEL_CTE
from loadsurge.sources.tables import read_table
from loadsurge.sources.weather import VARIABLES, station_hours

STATION_MEASURES = list(VARIABLES.values())
HOUR_MICROSECONDS = 3_600_000_000


def fill_weather(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Fill missing weather of panel rows from their site's station; ``filled`` counts the values taken."""
    theirs = stations.select("location", "ts", *[F.col(c).alias(f"_{c}") for c in STATION_MEASURES])
    joined = panel.join(theirs, ["location", "ts"], "left")
    gaps = [(nan_to_null(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in STATION_MEASURES]
    filled = joined.withColumn("filled", sum(gaps[1:], gaps[0]))
    return filled.withColumns({c: F.coalesce(nan_to_null(c), f"_{c}") for c in STATION_MEASURES}).select(
        *PANEL_COLUMNS, "filled")


def backfill_panel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel with missing weather taken from the station files, so that fewer hours go unlabelled."""
    return fill_weather(common.panel(spark, data_dir), station_hours(read_table(spark, data_dir, "weather_lines")))


def forecast_errors(forecasts: DataFrame, homes: DataFrame, stations: DataFrame) -> DataFrame:
    """Error of each forecast variable by lead time, in whole hours from issue to forecast hour.

    ``homes`` names each building's ``location``.  Only pairs of a forecast and an
    observed value count.
    """
    theirs = stations.select("location", "ts", *[F.col(c).alias(f"_{c}") for c in STATION_MEASURES])
    lead = F.floor(F.timestamp_diff("MICROSECOND", F.col("issued_at"), F.col("ts")) / HOUR_MICROSECONDS).cast("int")
    pairs = forecasts.join(homes, "building_id").join(theirs, ["location", "ts"]).select(
        lead.alias("lead_hours"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("variable"), nan_to_null(c).alias("forecast"), nan_to_null(f"_{c}").alias("observed"))
            for c in STATION_MEASURES])))
    miss = F.col("forecast") - F.col("observed")
    return pairs.where(miss.isNotNull()).groupBy("variable", "lead_hours").agg(
        F.count("*").alias("pairs"), F.avg("forecast").alias("mean_forecast"), F.avg("observed").alias("mean_observed"),
        F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"))


def verify_weather_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts miss the station's weather, which limits how far ahead surge risk can be told."""
    homes = common.panel(spark, data_dir).groupBy("building_id").agg(F.max_by("location", "ts").alias("location"))
    stations = station_hours(read_table(spark, data_dir, "weather_lines"))
    return forecast_errors(read_table(spark, data_dir, "weather_forecasts"), homes, stations)


def surge_alerts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surging buildings and surge hours per weather site and day.

    Many buildings of one site surging together point to the weather, a single one to a fault.
    """
    each = label_surges(common.panel(spark, data_dir)).groupBy("location", F.to_date("ts").alias("day"), "building_id").agg(
        F.count_if("is_surge").alias("surges"))
    sites = each.groupBy("location", "day").agg(
        F.count("*").alias("buildings"), F.count_if(F.col("surges") > 0).alias("surging_buildings"),
        F.sum("surges").alias("surge_hours"))
    return sites.select("location", "day", "buildings", "surging_buildings",
                        (F.col("surging_buildings") / F.col("buildings")).alias("surging_share"), "surge_hours")


def peak_shares(panel: DataFrame) -> DataFrame:
    """What each building adds to its site's highest hourly load, beside the building's own highest hour.

    ``panel`` has ``building_id``, ``ts``, ``location`` and ``kwh``; rows without
    usage count nowhere.  Among equal loads the earliest hour counts.
    """
    used = panel.where(F.col("kwh").isNotNull())
    loads = used.groupBy("location", "ts").agg(F.sum("kwh").alias("total"))
    # totals are compared to a millionth, as the order of a sum shows in its last digits
    highest = F.min_by(F.struct("ts", "total"), F.struct((-F.round("total", 6)).alias("load"), "ts"))
    peaks = loads.groupBy("location").agg(highest.alias("_peak")).select(
        "location", F.col("_peak.ts").alias("peak_ts"), F.col("_peak.total").alias("total"))
    own = F.min_by(F.struct("ts", "kwh"), F.struct((-F.col("kwh")).alias("load"), "ts"))
    each = used.join(peaks, "location").groupBy("location", "building_id").agg(
        F.first("peak_ts").alias("peak_ts"), F.first("total").alias("total"),
        F.max(F.when(F.col("ts") == F.col("peak_ts"), F.col("kwh"))).alias("peak_kwh"), own.alias("_own"))
    share = F.when(F.col("total") != 0, F.col("peak_kwh") / F.col("total"))
    return each.select("location", "building_id", "peak_ts", "peak_kwh", share.alias("share"),
                       F.col("_own.ts").alias("own_peak_ts"), F.col("_own.kwh").alias("own_peak_kwh"))


def site_peak_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's part in the highest load of its weather site, to decide whose usage to shift."""
    latest = latest_per_key(common.raw_readings(spark, data_dir), ["building_id", "ts"], "received_at", ["location", "kwh"])
    return peak_shares(latest.select("building_id", "ts", trim_unicode("location").alias("location"), nan_to_null("kwh").alias("kwh")))


SITE_PEAK_SHARES_SQL = f"""WITH {PANEL_CTE},
used AS (SELECT location, building_id, ts, kwh FROM panel WHERE kwh IS NOT NULL),
loads AS (SELECT location, ts, sum(kwh) AS total FROM used GROUP BY location, ts),
peaks AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY location ORDER BY round(total, 6) DESC, ts) = 1),
own AS (SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY location, building_id ORDER BY kwh DESC, ts) = 1)
SELECT own.location, own.building_id, peaks.ts AS peak_ts, used.kwh AS peak_kwh,
       CASE WHEN total <> 0 THEN used.kwh / total END AS share, own.ts AS own_peak_ts, own.kwh AS own_peak_kwh
FROM own JOIN peaks USING (location)
LEFT JOIN used ON used.location = own.location AND used.building_id = own.building_id AND used.ts = peaks.ts"""

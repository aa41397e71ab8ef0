"""Weather-site jobs, cluster comparison, Box-Cox and forecast accuracy on small rows worked out by hand."""

import datetime
import math

import pytest
from loadsurge.plans.series import forecast_accuracy
from loadsurge.plans.sites import fill_weather, forecast_errors
from loadsurge.sources.weather import station_hours

NOON = datetime.datetime(2024, 6, 1, 12)
HOUR = datetime.timedelta(hours=1)
PANEL = ("building_id long, ts timestamp_ntz, location string, kwh double, temp_c double, wind_ms double, humidity_pct double, "
         "precip_mm double, sunshine_hr double, has_nonelectric_cooling boolean, has_solar boolean, received_at timestamp_ntz")


@pytest.fixture()
def stations(spark):
    # Made-up station files for the test; the hour is given twice and the later line counts.
    lines = [("north/hill_기온_202406_202408.csv", 1, "head"), ("north/hill_기온_202406_202408.csv", 2, " 1,1200,20.0"),
             ("north/hill_기온_202406_202408.csv", 3, " 1,1200,21.0"), ("north/hill_풍속_202406_202408.csv", 2, " 1,1200,3.0"),
             ("north/hill_풍속_202406_202408.csv", 3, " 1,1300,")]
    return station_hours(spark.createDataFrame(lines, "path string, line_no int, line string"))


def test_station_hours_take_the_last_value(stations):
    assert [tuple(r) for r in stations.collect()] == [("north/hill", NOON, 21.0, None, None, 3.0)]


def test_weather_gaps_are_filled_from_the_same_site_only(spark, stations):
    rows = [(1, NOON, "north/hill", 5.0, None, 9.0, None, 0.0, None, True, False, NOON),
            (2, NOON, "north/vale", 5.0, None, 9.0, 50.0, 0.0, 1.0, True, False, NOON),
            (3, NOON, "north/hill", None, float("nan"), None, 50.0, 0.0, 1.0, True, False, NOON),
            (4, NOON, None, None, None, None, None, None, None, None, None, NOON)]
    got = {r["building_id"]: r for r in fill_weather(spark.createDataFrame(rows, PANEL), stations).collect()}
    assert [(got[b]["temp_c"], got[b]["wind_ms"], got[b]["filled"]) for b in (1, 2, 3, 4)] == [
        (21.0, 9.0, 1), (None, 9.0, 0), (21.0, 3.0, 2), (None, None, 0)]


def test_forecast_errors_by_lead_time(spark, stations):
    issued = NOON - 3.5 * HOUR
    rows = [(1, NOON, issued, 23.0, 3.0), (2, NOON, issued, 20.0, None), (3, NOON, issued, 50.0, 50.0), (1, NOON, NOON + 0.5 * HOUR, 21.0, None)]
    forecasts = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, issued_at timestamp_ntz, temp_c double, wind_ms double")
    forecasts = forecasts.selectExpr("*", "1D humidity_pct", "1D precip_mm")
    homes = spark.createDataFrame([(1, "north/hill"), (2, "north/hill"), (3, "elsewhere")], "building_id long, location string")
    got = {(r["variable"], r["lead_hours"]): tuple(r)[2:] for r in forecast_errors(forecasts, homes, stations).collect()}
    assert got == {("temp_c", 3): (2, 21.5, 21.0, 1.5, pytest.approx(math.sqrt(2.5))), ("temp_c", -1): (1, 21.0, 21.0, 0.0, 0.0),
                   ("wind_ms", 3): (1, 3.0, 3.0, 0.0, 0.0)}


def test_forecast_accuracy_per_building_and_overall(spark):
    rows = [(1, False, 0.0, 0.1, 0.0, 1.0), (1, False, 1.0, 0.9, 0.0, 1.0), (1, True, 1.0, 0.5, 0.0, 0.8), (1, True, 0.0, 0.0, -0.5, 0.5),
            (2, True, 1.0, None, None, None)]
    df = spark.createDataFrame(rows, "building_id long, is_test boolean, y double, yhat double, lower double, upper double")
    got = {r["building_id"]: tuple(r)[1:] for r in forecast_accuracy(df).collect()}
    assert got == {1: (2, 1, 2, 0.125, 0.25, 0.5, 1.0), 2: (1, 1, 0, None, None, None, None), None: (3, 2, 2, 0.125, 0.25, 0.5, 1.0)}

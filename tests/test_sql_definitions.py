"""Queries that SQL can state are compared with their DuckDB SQL definitions."""

from __future__ import annotations

import pytest

from procurelens.plans import geography, loads, weather, analytics
from procurelens.plans import sql_definitions as R

from helpers import canon

CASES = [
    (geography.supplier_zip5, R.SUPPLIER_ZIP5),
    (geography.supplier_distinct_zips, R.SUPPLIER_DISTINCT_ZIPS),
    (loads.gazetteer_load, R.GAZETTEER_LOAD),
    (geography.zip_centroids, R.ZIP_CENTROIDS),
    (geography.supplier_geocode, R.SUPPLIER_GEOCODE),
    (geography.zip_station_nearest, R.ZIP_STATION_NEAREST),
    (geography.k_nearest_stations, R.K_NEAREST_STATIONS),
    (geography.nearest_distance_distribution, R.NEAREST_DISTANCE_DISTRIBUTION),
    (geography.supplier_zip_quality, R.SUPPLIER_ZIP_QUALITY),
    (geography.supplier_geocode_failures, R.SUPPLIER_GEOCODE_FAILURES),
    (weather.supplier_zip_weather, R.SUPPLIER_ZIP_WEATHER),
    (weather.weather_date_coverage, R.WEATHER_DATE_COVERAGE),
    (weather.zip_weather_monthly, R.ZIP_WEATHER_MONTHLY),
    (weather.station_data_quality, R.STATION_DATA_QUALITY),
    (weather.weather_gaps, R.WEATHER_GAPS),
    (analytics.supplier_latest_version, R.SUPPLIER_LATEST_VERSION),
    (loads.weather_column_binding, R.WEATHER_COLUMN_BINDING),
]


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_definitions(spark, duck, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = query(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert canon(got) == canon(expected)

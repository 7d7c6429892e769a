"""Station queries against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from smogflow.operators import stations as S
from tests.conftest import assert_same_rows

CASES = [
    (S.run_station_daily_means, S.STATION_DAILY_MEANS_SQL),
    (S.run_station_threshold_exceedances, S.STATION_THRESHOLD_EXCEEDANCES_SQL),
    (S.run_station_hour_completeness, S.STATION_HOUR_COMPLETENESS_SQL),
    (S.run_pollution_episodes, S.POLLUTION_EPISODES_SQL),
    (S.run_ozone_eight_hour_max, S.OZONE_EIGHT_HOUR_MAX_SQL),
    (S.run_station_latest_revision, S.STATION_LATEST_REVISION_SQL),
    (S.run_station_revision_log, S.STATION_REVISION_LOG_SQL),
    (S.run_station_directory, S.STATION_DIRECTORY_SQL),
    (S.run_station_attribute_history, S.STATION_ATTRIBUTE_HISTORY_SQL),
    (S.run_numeric_cast, S.NUMERIC_CAST_SQL),
    (S.run_start_date_epoch, S.START_DATE_EPOCH_SQL),
    (S.run_start_date_legacy_epoch, S.START_DATE_LEGACY_EPOCH_SQL),
    (S.run_sql_view_query, S.SQL_VIEW_QUERY_SQL),
    (S.run_document_ordinal_id, S.DOCUMENT_ORDINAL_ID_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_station_query_matches_sql(spark, tables_dir, duck, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_network_daily_summary_matches_sql(spark, tables_dir, duck):
    assert_same_rows(S.run_station_network_daily_summary(spark, tables_dir), duck, S.STATION_NETWORK_DAILY_SUMMARY_SQL)

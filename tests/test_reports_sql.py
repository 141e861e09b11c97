"""Reports checked against independent DuckDB SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from quarry.plans import reports

CASES = [
    (reports.user_activity_summary, reports.USER_ACTIVITY_SUMMARY_SQL),
    (reports.daily_event_type_counts, reports.DAILY_EVENT_TYPE_COUNTS_SQL),
    (reports.device_mix_daily, reports.DEVICE_MIX_DAILY_SQL),
    (reports.route_point_popularity, reports.ROUTE_POINT_POPULARITY_SQL),
    (reports.driver_action_frequency, reports.DRIVER_ACTION_FREQUENCY_SQL),
    (reports.ticket_reopen_rate_by_issue, reports.TICKET_REOPEN_RATE_BY_ISSUE_SQL),
    (reports.ticket_reopened_detection, reports.TICKET_REOPENED_DETECTION_SQL),
    (reports.ticket_resolution_times, reports.TICKET_RESOLUTION_TIMES_SQL),
    (reports.ticket_first_response_time, reports.TICKET_FIRST_RESPONSE_TIME_SQL),
    (reports.review_moderation_summary, reports.REVIEW_MODERATION_SUMMARY_SQL),
    (reports.review_flag_counts, reports.REVIEW_FLAG_COUNTS_SQL),
    (reports.product_rating_summary, reports.PRODUCT_RATING_SUMMARY_SQL),
    (reports.recommendation_review_overlap, reports.RECOMMENDATION_REVIEW_OVERLAP_SQL),
    (reports.recommended_product_popularity, reports.RECOMMENDED_PRODUCT_POPULARITY_SQL),
    (reports.user_engagement_360, reports.USER_ENGAGEMENT_360_SQL),
    (reports.export_sessions_json, reports.EXPORT_SESSIONS_JSON_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)

"""Boundary tests for each report, with manually calculated expected results."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from skyledger.plans import saved_views, trends
from skyledger.queries.catalog import QUERIES
from tests.support import (
    NOW,
    ago,
    make_city,
    make_df,
    make_observation,
    make_response,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def view(view_id: int, cities: str | None, start=ago(hours=2), end=NOW) -> dict:
    return dict(view_id=view_id, cities=cities, time_from=start, time_to=end)


def test_saved_view_uses_inclusive_range_and_ranks_null_temperatures_first(report):
    rows = [
        make_observation(1, ago(hours=2), "A", temperature=5.0),
        make_observation(2, ago(hours=2, microseconds=1), "A", temperature=50.0),
        make_observation(3, NOW, "B", temperature=5.0),
        make_observation(4, NOW, "B"),
        make_observation(5, NOW, "C"),
    ]
    views = [
        view(1, ""),
        view(2, "B|B| A"),
        view(3, None),
        view(4, "", NOW, ago(hours=2)),
    ]
    ranked_df = report("saved_view_rankings", weather_data=rows, dashboard_views=views)
    assert collect_sorted_values(ranked_df, *ranked_df.columns) == [
        (1, 1, "C", None, 1),
        (1, 2, "A", 5.0, 1),
        (1, 3, "B", 5.0, 2),
        (2, 1, "B", 5.0, 2),
    ]


def test_cities_with_only_null_temperatures_outrank_many_with_partial_nulls(report):
    partial_null_cities = [f"A{i:03}" for i in range(170)]
    rows = [
        make_observation(0, ago(minutes=90), name)
        for name in (*partial_null_cities, "Y", "Z")
    ]
    rows += [
        make_observation(0, NOW, name, temperature=1.0) for name in partial_null_cities
    ]
    ranked_df = report(
        "saved_view_rankings", weather_data=rows, dashboard_views=[view(1, "")]
    )
    assert collect_sorted_values(ranked_df, "position", "city_name") == list(
        enumerate(["Y", "Z", *partial_null_cities[:8]], 1)
    )


def test_range_query_count_scales_linearly_with_input_size(spark):
    def count_range_queries(size: int) -> int:
        rows = [
            make_observation(n, NOW, f"{n:04}", temperature=n % 10 or None)
            for n in range(size)
        ]
        views = [view(n, "", ago(hours=n)) for n in range(size)]
        input_dfs = make_df(spark, "dashboard_views", views), make_df(
            spark, "weather_data", rows
        )
        with patch.object(
            saved_views, "_answers", wraps=saved_views._answers
        ) as answers_spy:
            ranked_df = saved_views.saved_view_rankings(*input_dfs)
        assert collect_sorted_values(ranked_df, "city_name") == [
            f"{n:04}" for n in range(0, 100, 10) for _ in views
        ]
        return sum(call.args[0].count() for call in answers_spy.call_args_list)

    assert count_range_queries(600) <= 2.1 * count_range_queries(300)


def test_tiles_are_pruned_to_cities_selected_by_views(spark):
    timestamps = (NOW, ago(hours=1))
    rows = [
        make_observation(0, timestamp, name, temperature=1.0)
        for name in "ABC"
        for timestamp in timestamps
    ]
    views = [view(1, "", NOW, NOW), view(2, "B|Nowhere", ago(hours=1), ago(hours=1))]
    input_dfs = make_df(spark, "dashboard_views", views), make_df(
        spark, "weather_data", rows
    )
    with patch.object(
        saved_views, "_answers", wraps=saved_views._answers
    ) as answers_spy:
        ranked_df = saved_views.saved_view_rankings(*input_dfs)
    assert collect_sorted_values(ranked_df, "view_id", "city_name") == [
        (1, "A"),
        (1, "B"),
        (1, "C"),
        (2, "B"),
    ]
    assert collect_sorted_values(answers_spy.call_args.args[1], "city_name") == [
        "A",
        "B",
        "B",
        "C",
    ]


def test_saved_views_count_duplicates_and_skip_null_city_or_timestamp(report):
    rows = [
        make_observation(1, NOW, "A", temperature=5.0),
        make_observation(2, NOW, None, temperature=7.0),
    ]
    rows += [
        rows[0],
        make_observation(3, None, "A", temperature=9.0),
        make_observation(4, NOW, ""),
    ]
    views = [view(1, ""), view(1, ""), view(2, "A||Nowhere", ago(hours=1))]
    ranked_df = report("saved_view_rankings", weather_data=rows, dashboard_views=views)
    assert collect_sorted_values(ranked_df, *ranked_df.columns) == [
        *[(1, 1, "", None, 1)] * 2,
        *[(1, 2, "A", 5.0, 2)] * 2,
        (2, 1, "", None, 1),
        (2, 2, "A", 5.0, 2),
    ]


@pytest.mark.parametrize("others", [0, 1000], ids=["large city", "small city"])
def test_rolling_window_keeps_latest_duplicate_for_null_city(spark, others):
    readings = [
        (1, ago(hours=24), 1.0),
        (2, ago(hours=23), 9.0),
        (3, ago(hours=23), 2.0),
    ]
    readings += [(4, ago(hours=1), 9.0), (5, ago(hours=1), None), (6, None, 9.0)]
    readings += [(7, NOW, 4.0)] * 2
    rows = [
        make_observation(row_id, timestamp, None, temperature=value)
        for row_id, timestamp, value in readings
    ]
    rows += [make_observation(8 + i, city=str(i)) for i in range(others)]
    rolling_df = trends.rolling_temperature(
        make_df(spark, "weather_data", rows), timedelta(hours=1)
    )
    assert collect_sorted_values(
        rolling_df, "id", "readings_24h", "avg_24h", "min_24h", "max_24h"
    ) == [
        (1, 1, 1.0, 1.0, 1.0),
        (3, 2, 1.5, 1.0, 2.0),
        (7, 2, 3.0, 2.0, 4.0),
    ]


def test_quality_history_includes_row_from_insertion_until_one_day_after_event_time(
    report,
):
    rows = [
        make_observation(1, ago(hours=25), temperature=60.1, created_at=ago(hours=26))
    ]
    history_df = report("quality_history", weather_data=rows)
    metrics_by_hour = {
        as_of: metrics
        for as_of, *metrics in collect_sorted_values(history_df, *history_df.columns)
    }
    assert len(metrics_by_hour) == 30 * 24 + 1
    assert [
        metrics_by_hour[ago(hours=hours_ago)]
        for hours_ago in (27, 26, 25, 24, 23, 1, 0)
    ] == [
        [0, 0, 0, "2/2"],
        [1, 1, 1, "0/2"],
        *[[1, 0, 1, "1/2"]] * 2,
        *[[1, 0, 0, "2/2"]] * 2,
        [0, 0, 0, "2/2"],
    ]


def test_summary_history_does_not_forward_fill_nulls(report):
    rows = [
        make_observation(1, ago(days=20), temperature=4.0),
        make_observation(2, ago(hours=1), temperature=9.0),
        make_observation(3, ago(hours=1)),
        make_observation(4, ago(minutes=59), "Farby", temperature=2.0),
        make_observation(5, None, "Nowhen", temperature=99.0),
    ]
    history = collect_sorted_values(
        report("summary_history", weather_data=rows),
        "as_of",
        "total_cities",
        "max_temperature",
    )
    assert history[-3:] == [
        (ago(hours=2), 1, 4.0),
        (ago(hours=1), 1, None),
        (NOW, 2, 2.0),
    ]


def test_temperature_at_iqr_threshold_is_not_an_outlier(report):
    baseline = [10.1] * 11 + [10.2] * 11
    series = {"Aldby": [*baseline, 10.5, 9.7, 60.1], "Fewby": [*baseline, 40.0]}
    rows = [
        make_observation(0, city=name, temperature=value)
        for name in series
        for value in series[name]
    ]
    result_df = report(
        "temperature_outliers",
        weather_data=[row | {"id": n} for n, row in enumerate(rows)],
    )
    assert collect_sorted_values(result_df, "reason", "temperature", "q1", "q3") == [
        ("out_of_range", 60.1, 10.1, 10.2),
        ("unusual", 9.7, 10.1, 10.2),
    ]


def test_late_arrival_thresholds_are_exclusive(report):
    timestamps = [NOW, NOW, ago(days=1), ago(days=1, microseconds=999_999), None]
    result_df = report(
        "late_arrivals",
        weather_data=[make_observation(*row) for row in enumerate(timestamps)],
    )
    assert collect_sorted_values(result_df, *result_df.columns[2:]) == [
        (4, 2, 1, 86_400)
    ]


def test_previous_rank_can_exceed_ten_but_only_looks_back_one_day(report):
    rows = [
        make_observation(n, ago(days=1), f"{n:02}", temperature=5.0) for n in range(12)
    ]
    rows += [make_observation(20, ago(days=2), "new", temperature=5.0)]
    latest_temperatures = {"11": 60.0, "new": 1.0, "00": 60.1}
    rows += [
        make_observation(21, NOW, name, temperature=value)
        for name, value in latest_temperatures.items()
    ]
    ranked_df = report("daily_country_rankings", weather_data=rows)
    today_df = ranked_df.filter(ranked_df.obs_date == NOW.date())
    assert collect_sorted_values(
        today_df, "position", "city_name", "previous_position"
    ) == [(1, "11", 12), (2, "new", None)]
    assert ranked_df.count() == 1 + 10 + 2


def test_interpolates_six_hour_gap_but_not_seven_hour_gap(report):
    rows = [make_observation(n, ago(hours=n), temperature=float(n)) for n in (0, 7, 15)]
    series = collect_sorted_values(
        report("hourly_series_filled", weather_data=rows),
        "hour_start",
        "temperature",
        "filled",
    )
    assert series == [
        (ago(hours=n), pytest.approx(n), 0 < n < 7) for n in (15, *range(7, -1, -1))
    ]


def test_completeness_window_includes_start_and_excludes_end(report):
    rows = [make_observation(n, ago(hours=n)) for n in range(26)]
    rows += [
        make_observation(30, ago(hours=24), "Farby"),
        make_observation(31, NOW, "Farby"),
    ]
    configured_cities = [
        make_city(1),
        make_city(2),
        make_city(3, "Farby"),
        make_city(4, "Muteby"),
        make_city(5, "Off", is_active=None),
    ]
    result_df = report(
        "city_completeness", weather_data=rows, cities_config=configured_cities
    ).drop("country")
    assert collect_sorted_values(result_df, *result_df.columns) == [
        ("Aldby", 24, 24, None, True),
        ("Farby", 1, 1, ago(hours=23), False),
        ("Muteby", 0, 0, ago(hours=24), False),
    ]


def test_outage_spans_missing_runs_and_ends_on_any_success(report):
    calls = [
        (9, 500),
        (9, None),
        (7, 503),
        (3, 429),
        (2, 500),
        (2, 200),
        (1, 500),
        (0, 500),
    ]
    rows = [
        make_response(n, status=status, run_at=ago(hours=hours_ago))
        for n, (hours_ago, status) in enumerate(calls)
    ]
    result_df = report("fetch_outages", forecast_responses=rows * 2)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        ("aldby", ago(hours=9), ago(hours=3), 3, 4, ago(hours=2))
    ]


def test_retries_are_grouped_by_first_attempt_status(report):
    statuses_by_city = dict(a=[500, 503, 200], b=[500], c=[None, 500], d=[200, 500])
    rows = [
        make_response(
            10 * ord(key) + n,
            status=status,
            city_key=key,
            requested_at=ago(seconds=-3 * n),
        )
        for key, statuses in statuses_by_city.items()
        for n, status in enumerate(statuses)
    ]
    result_df = report("retry_outcomes", forecast_responses=rows * 2)
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (None, 1, 1, 0, None),
        (500, 2, 1, 1, 6.0),
    ]


def test_null_conflicts_with_non_null_in_either_order(report):
    temperatures_by_city = dict(
        a=(None, 1.0), b=(1.0, None), c=(1.0, 2.0), d=(1.0, 1.0), e=(None, None)
    )
    rows = [
        make_observation(
            2 * ord(name) + n, city=name, temperature=temperatures_by_city[name][n]
        )
        for name in temperatures_by_city
        for n in (0, 1)
    ]
    result_df = report("conflicting_readings", weather_data=rows)
    assert collect_sorted_values(result_df, "city_name", "kept_temperature") == [
        ("a", 1.0),
        ("b", None),
        ("c", 2.0),
    ]


def test_reports_reason_for_each_unmonitored_city(report):
    names = ["Old Town", "old_town ", "Offby", "Unsure", "Strayby"]
    configured_cities = [
        make_city(1, "Old Town"),
        make_city(2, "Offby", is_active=False),
        make_city(3, "Unsure", is_active=None),
    ]
    rows = [make_observation(n, city=name) for n, name in enumerate(names)]
    result_df = report(
        "unmonitored_cities", weather_data=rows, cities_config=configured_cities
    )
    assert collect_sorted_values(result_df, "city_name", "reason", "configured_as") == [
        ("Offby", "inactive", None),
        ("Strayby", "not_configured", None),
        ("Unsure", "inactive", None),
        ("old_town ", "other_spelling", "Old Town"),
    ]

"""Tests that the models outperform their baselines on holdout days without data leakage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from skyledger.models import anomalies, climate
from skyledger.queries.catalog import QUERIES
from tests.support import (
    ago,
    assert_same_rows,
    make_df,
    make_observation,
    read_table,
    collect_rows,
    count_shuffled_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)

HOLDOUT_FILTER = "timestamp_utc >= TIMESTAMPTZ '2024-04-05 12:00:00Z'"
VALID_TEMPERATURE_FILTER = "temperature BETWEEN -50 AND 60"
VALID_FEATURES_FILTER = f"{VALID_TEMPERATURE_FILTER} AND humidity BETWEEN 0 AND 100 AND windspeed BETWEEN 0 AND 500"

# Expected output of each model, excluding its prediction column.
EXPECTED_SQL = {
    "feels_like_model": f"SELECT id, feels_like FROM weather_data WHERE {HOLDOUT_FILTER} AND {VALID_FEATURES_FILTER}",
    "precipitation_classifier": f"""
        SELECT id, if(weathercode BETWEEN 0 AND 99, weathercode > 50, NULL) AS wet
        FROM weather_data
        WHERE {HOLDOUT_FILTER} AND humidity BETWEEN 0 AND 100 AND cloud_cover BETWEEN 0 AND 100
          AND pressure BETWEEN 800 AND 1100""",
    "temperature_forecast": f"""
        WITH hours AS (
            SELECT city_name, country, avg(temperature) AS temperature,
                   date_trunc('hour', timezone('UTC', timestamp_utc)) AS hour_start
            FROM weather_data WHERE {HOLDOUT_FILTER} AND {VALID_TEMPERATURE_FILTER} GROUP BY ALL)
        SELECT h.*, later.temperature AS actual
        FROM hours h LEFT JOIN hours later ON later.hour_start = h.hour_start + INTERVAL 3 HOUR
            AND later.city_name = h.city_name AND later.country = h.country""",
    "climate_groups": f"""
        SELECT city_name, country, avg(temperature) AS avg_temperature,
               avg(humidity) AS avg_humidity, avg(windspeed) AS avg_windspeed
        FROM weather_data WHERE {VALID_FEATURES_FILTER} GROUP BY ALL""",
}


@pytest.fixture(params=["sf0.001", "sf0.01"])
def weather_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_every_eligible_row_has_finite_prediction(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    rows = collect_rows(result_df)
    assert all(math.isfinite(row.pop(result_df.columns[-1])) for row in rows)
    assert_same_rows(rows, run_sql(data_dir, EXPECTED_SQL[name]))


def test_feels_like_model_beats_measured_temperature_baseline(spark, weather_dir):
    measured_pdf = pd.read_parquet(
        f"{weather_dir}/weather_data.parquet", columns=["id", "temperature"]
    )
    result_pdf = (
        QUERIES["feels_like_model"](spark, weather_dir)
        .toPandas()
        .merge(measured_pdf)
        .dropna()
    )
    baseline_mae = (result_pdf.temperature - result_pdf.feels_like).abs().mean()
    assert (
        result_pdf.predicted - result_pdf.feels_like
    ).abs().mean() <= 0.7 * baseline_mae


def test_forecast_beats_persistence_baseline(spark, weather_dir):
    result_pdf = QUERIES["temperature_forecast"](spark, weather_dir).toPandas().dropna()
    baseline_mae = (result_pdf.temperature - result_pdf.actual).abs().mean()
    assert (
        result_pdf.predicted - result_pdf.actual
    ).abs().mean() <= 0.75 * baseline_mae


def test_classifier_beats_best_constant_baseline(spark, weather_dir):
    result_pdf = (
        QUERIES["precipitation_classifier"](spark, weather_dir).toPandas().dropna()
    )
    labels = result_pdf.wet.astype(float)
    assert result_pdf.wet_probability.between(0, 1).all()
    assert ((result_pdf.wet_probability - labels) ** 2).mean() <= 0.6 * labels.var(
        ddof=0
    )


def test_future_readings_do_not_leak_into_predictions(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    cutoff = ago(days=2)
    rows = read_table(original_dir, "weather_data")
    for row in rows:
        if row["timestamp_utc"] and row["timestamp_utc"] >= cutoff:
            row.update(feels_like=0.0, weathercode=99)
    relabelled_dir = write_tables(tmp_path / "labels", weather_data=rows)
    for name, label in dict(
        feels_like_model="feels_like", precipitation_classifier="wet"
    ).items():
        assert_same_rows(
            *(
                QUERIES[name](spark, input_dir).drop(label)
                for input_dir in (original_dir, relabelled_dir)
            )
        )

    for row in rows:
        if row["timestamp_utc"] and row["timestamp_utc"] >= cutoff:
            row["temperature"] = 55.0
    forecast_dfs = (
        QUERIES["temperature_forecast"](spark, input_dir).drop("actual")
        for input_dir in (
            original_dir,
            write_tables(tmp_path / "future", weather_data=rows),
        )
    )
    before_cutoff = f"hour_start < TIMESTAMP_NTZ '{cutoff}'"
    assert_same_rows(
        *(forecast_df.where(before_cutoff) for forecast_df in forecast_dfs)
    )


def test_climate_clusters_are_compact(spark, weather_dir):
    cities_pdf = QUERIES["climate_groups"](spark, weather_dir).toPandas()
    features_pdf = cities_pdf.filter(like="avg_")
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    assert sorted(cities_pdf.cluster.unique()) == [0, 1, 2, 3, 4]
    centroids = scaled_pdf.groupby(cities_pdf.cluster).mean().to_numpy()
    squared_distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cities_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cities_pdf)), cities_pdf.cluster].sum()
        <= 0.6 * scaled_pdf.size
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    constant_features = dict(humidity=5, windspeed=0.1)
    rows = [
        make_observation(
            id, city=str(id), temperature=min(id, distinct - 1.0), **constant_features
        )
        for id in range(200)
    ]
    clusters_df = climate.climate_groups(make_df(spark, "weather_data", rows))
    assert sorted(set(collect_sorted_values(clusters_df, "cluster"))) == list(
        range(min(distinct, 5))
    )


def test_injected_faults_are_detected_and_classified(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for id in range(600):
        temperature = round(8 + 4 * math.sin(id * math.pi / 12) + rng.gauss(0, 0.5), 1)
        measures = dict(
            feels_like=temperature - 2, pressure=rng.gauss(1012, 4), humidity=70
        )
        rows.append(
            make_observation(id, ago(hours=id), temperature=temperature, **measures)
        )
    # Inject synthetic sensor faults.
    rows[50]["temperature"] = rows[50]["temperature"] * 1.8 + 32
    rows[60]["temperature"] += 273.15
    rows[70]["pressure"] = 930.0
    rows[80]["humidity"] = 101
    for row in rows[200:210]:
        row["temperature"] = 7.77
    expected_faults = {
        50: "wrong_unit",
        60: "wrong_unit",
        70: "unusual",
        80: "out_of_range",
    }
    expected_faults |= dict.fromkeys(range(200, 210), "stuck")

    input_dir = write_tables(
        tmp_path, weather_data=[*rows, make_observation(600, None, "Blankby")]
    )
    scored_rows = collect_rows(QUERIES["learned_anomaly_scores"](spark, input_dir))
    assert {
        row["id"]: row["fault"] for row in scored_rows if row["fault"]
    } == expected_faults


def test_false_positive_rate_is_low_for_high_volume_city(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        make_observation(id, ago(seconds=3 * id), temperature=round(rng.gauss(9, 2), 1))
        | dict(humidity=rng.randint(40, 90), pressure=round(rng.gauss(1012, 4), 1))
        for id in range(60_000)
    ]
    scored_df = QUERIES["learned_anomaly_scores"](
        spark, write_tables(tmp_path, weather_data=rows)
    )
    assert scored_df.where("fault IS NOT NULL").count() < len(rows) / 1000


def test_faults_are_detected_across_measures_and_scores_are_unbounded(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        make_observation(
            id, ago(hours=id), temperature=rng.gauss(9, 2), pressure=rng.gauss(1012, 4)
        )
        | dict(winddirection=rng.uniform(1, 360), visibility=rng.uniform(5e3, 3e4))
        for id in range(400)
    ]
    # Inject synthetic sensor faults.
    faults = {id: ("stuck", dict(pressure=1010.0)) for id in range(20, 30)}
    faults |= {id: ("stuck", dict(winddirection=90.0)) for id in range(50, 60)}
    faults |= {
        1: ("out_of_range", dict(temperature=1e5)),
        2: ("out_of_range", dict(temperature=1e9)),
    }
    faults |= {
        3: ("not_finite", dict(pressure=math.nan)),
        4: ("unusual", dict(visibility=1e6)),
    }
    for id, (_, overrides) in faults.items():
        rows[id] |= overrides
    scored_df = QUERIES["learned_anomaly_scores"](
        spark, write_tables(tmp_path, weather_data=rows)
    )
    flagged_by_id = {row["id"]: row for row in collect_rows(scored_df) if row["fault"]}
    assert {id: row["fault"] for id, row in flagged_by_id.items()} == {
        id: fault for id, (fault, _) in faults.items()
    }
    assert flagged_by_id[2]["score"] > flagged_by_id[1]["score"] > 1000


def test_every_reading_gets_one_finite_score(spark, data_dir):
    scored_rows = collect_sorted_values(
        QUERIES["learned_anomaly_scores"](spark, data_dir), "id", "score"
    )
    assert [id for id, _ in scored_rows] == sorted(
        r["id"] for r in read_table(data_dir, "weather_data")
    )
    assert all(0 <= score < math.inf for _, score in scored_rows)


STUCK_SENSOR_COLUMNS = (
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "windspeed",
    "winddirection",
)


def test_flatline_detection_does_not_shuffle_rows_per_measure(spark):
    rows = [
        make_observation(
            id,
            ago(hours=id // 100),
            f"City {id % 100}",
            **dict.fromkeys(STUCK_SENSOR_COLUMNS, id),
        )
        for id in range(3000)
    ]
    assert count_shuffled_rows(
        anomalies.find_flatline_runs(make_df(spark, "weather_data", rows))
    ) < 2 * len(rows)


def test_flatline_runs_use_hourly_majority_value_on_skewed_data(spark):
    rng = random.Random(8)
    values = [1.5, 1.5, 1.5, 0.0, -0.0, 7.0, None, math.nan, -math.inf]
    rows = [
        make_observation(
            id, ago(minutes=rng.randrange(1200)), f"City {id % 100 * (id % 7 > 0)}"
        )
        | dict(temperature=rng.choice(values), humidity=rng.choice([40, 40, 41, None]))
        for id in range(6000)
    ]
    hourly_counts = defaultdict(Counter)
    expected_runs = []
    for row in rows:
        for measure in ("temperature", "humidity"):
            if row[measure] is not None and math.isfinite(row[measure]):
                hour = row["timestamp_utc"].replace(minute=0)
                hourly_counts[row["city_name"], measure, hour][row[measure]] += 1
    for (city, measure, hour), counts in sorted(hourly_counts.items()):
        [(value, count)] = counts.most_common(1)
        if 2 * count <= counts.total():
            continue
        run = dict(
            city_name=city, country="Norland", measure=measure, value=float(value)
        )
        if (
            expected_runs
            and (run | dict(end=hour - pd.Timedelta(hours=1))).items()
            <= expected_runs[-1].items()
        ):
            expected_runs[-1] |= dict(end=hour, size=expected_runs[-1]["size"] + 1)
        else:
            expected_runs.append(run | dict(start=hour, end=hour, size=1))
    assert_same_rows(
        anomalies.find_flatline_runs(make_df(spark, "weather_data", rows)),
        expected_runs,
    )

import json
import random
from datetime import timedelta
from statistics import median

import pytest

from almanac.operators import shortlists
from almanac.operators.nearest import NearestJoin
from almanac.plans.observed_weather import load_observed_weather
from almanac.tables import ESTIMATED_MEASURES, OBSERVED_WEATHER
from almanac.weather.neighbours import Screening, estimate_weather, screen_readings
from tests.brute_force import squared_distance
from tests.samples import RUN_TS, make_station_payload, collect_sorted

READING_SCHEMA = "station_name_th string, latitude double, value double, measure string, province string, longitude double"
MORNING = "2024-03-09 07:00:00"
NOON = "2024-03-09 13:00:00"
NETWORK_SCHEMA = "station_name_th string, province string, latitude double, longitude double, observation_time timestamp_ntz"
TIMES = [RUN_TS + timedelta(hours=3 * n) for n in range(12)]


def collect_screened_readings(frame, rows, **config_kwargs):
    readings_df = frame(
        f"{READING_SCHEMA}, observation_time timestamp_ntz",
        [(*row, "P", 100.0, RUN_TS) for row in rows],
    )
    screened_df = screen_readings(readings_df, Screening(**config_kwargs))
    return collect_sorted(
        screened_df, "station_name_th", "neighbours", "neighbour_median", "suspect"
    )


def test_screening_compares_readings_to_median_of_nearest_neighbours(frame):
    rows = [
        ("a", 1.0, 20.0, "tc"),
        ("b", 2.0, 99.9, "tc"),
        ("c", 3.0, 22.0, "tc"),
        ("d", 4.0, 33.0, "tc"),
    ]
    rows += [
        ("e", 50.0, 24.0, "tc"),
        ("f", None, 99.9, "tc"),
        ("g", 1.0, 5.0, "rh"),
        ("h", 1.0, 95.0, "rh"),
    ]
    assert collect_screened_readings(frame, [*rows, ("i", 1.0, 500.0, "rain")]) == [
        ("a", 4, 28.5, False),
        ("b", 4, 23.0, True),
        ("c", 4, 28.5, False),
        ("d", 4, 23.0, False),
        ("e", 4, 27.5, False),
        ("f", 0, None, False),
        ("g", 1, 95.0, False),
        ("h", 1, 5.0, False),
        ("i", 0, None, False),
    ]


def test_colocated_stations_break_ties_by_name_and_exclude_self_matches(frame):
    rows = [
        (name, 1.0, value, "tc") for name, value in zip("abcd", (1.0, 2.0, 3.0, 4.0))
    ]
    assert collect_screened_readings(
        frame, rows, neighbours=1, limits={"tc": 2}, quorum=1
    ) == [
        ("a", 1, 2.0, False),
        ("b", 1, 1.0, False),
        ("c", 1, 1.0, False),
        ("d", 1, 1.0, True),
    ]


def test_load_excludes_suspect_readings_and_is_idempotent(store, frame):
    stations = {
        "a": (1, 20.0),
        "a2": (1, 22.0),
        "b": (2, 99.9),
        "c": (4, 26.0),
        "d": (9, 25.0),
    }
    station_entries = [
        {"StationNameThai": name, "Province": "P", "Latitude": lat, "Longitude": 0}
        for name, (lat, _) in stations.items()
    ]
    observations = [(name, {MORNING: tc}) for name, (_, tc) in stations.items()]
    observations += [("a", {NOON: None}), ("unlisted", {"2024-03-09 10:00:00": 30.0})]
    inputs = (
        frame(
            "observation_payloads",
            [
                make_station_payload(n, readings, name)
                for n, (name, readings) in enumerate(observations)
            ],
        ),
        frame(
            "source_files",
            [(1, "stations", "s.json", json.dumps({"Station": station_entries}))],
        ),
        frame(
            "coordinates",
            [
                (1, 1.0, 0.0, "", True),
                (2, 2.0, 0.0, "", True),
                (3, 2.0, 0.0),
                (4, None, 0, "", True),
            ],
        ),
    )
    for _ in range(2):
        metrics = load_observed_weather(store.run("observed"), *inputs, sources=3)
        assert metrics == {
            "rows_submitted": 4,
            "observations_without_position": 1,
            "suspect_readings": 1,
        }
        assert collect_sorted(
            store.table(OBSERVED_WEATHER).read(),
            "coordinate_id",
            "hour(observation_datetime)",
            "tc",
        ) == [
            (1, 7, 21.0),
            (1, 13, None),
            (2, 7, pytest.approx((20 + 22 + 26 / 4) / 2.25)),
            (2, 13, None),
        ]


@pytest.fixture
def searched(monkeypatch):
    """Capture the DataFrames passed to the nearest-neighbour search, shrinking tiles and time buckets to force many of each."""
    query_dfs = []
    original_search = NearestJoin.with_neighbours
    monkeypatch.setattr(shortlists, "TILE_POINTS", 16)
    monkeypatch.setattr(shortlists, "TIMES_PER_SHARE", 5)
    monkeypatch.setattr(
        NearestJoin,
        "with_neighbours",
        lambda *args: query_dfs.append(args[1]) or original_search(*args),
    )
    return query_dfs


def make_network_readings():
    """Generate readings for synthetic stations on a grid, 40 of them at the same location.

    Southern stations have no readings at the first timestamp, and at most two stations report at the second.
    """
    rng = random.Random(1)
    positions = [
        (float(rng.randrange(12)), float(rng.randrange(12))) for _ in range(110)
    ] + [(9.0, 9.0)] * 40
    return [
        (f"s{n // 2}", "PQ"[n % 2], *position, time, measure, rng.uniform(10, 40))
        for n, position in enumerate(positions)
        for time in TIMES
        for measure in ESTIMATED_MEASURES
        if rng.random() < 0.8
        and (time != TIMES[0] or position[0] > 7)
        and (time != TIMES[1] or n < 2)
    ]


def sort_readings_by_distance(readings, position, *time_and_measure):
    return sorted(
        (squared_distance(position, row[2:4]), *row[:2], row[6])
        for row in readings
        if row[4:6] == time_and_measure
    )


def test_local_outage_searches_only_nearby_readings(frame, monkeypatch):
    candidate_dfs = []
    original_within_reach = shortlists.within_reach
    monkeypatch.setattr(
        shortlists,
        "within_reach",
        lambda *args: candidate_dfs.append(original_within_reach(*args))
        or candidate_dfs[0],
    )
    station_times = [
        (n, time)
        for n in range(400)
        for time in TIMES[:2]
        if n >= 50 or time == TIMES[0]
    ]
    rows = [
        (f"s{n}", "P", n / 8, 0.0, time, "tc", float(n)) for n, time in station_times
    ]
    readings_df = frame(f"{NETWORK_SCHEMA}, measure string, value double", rows)
    estimates_df = estimate_weather(
        frame("coordinates", [(1, 0.0, 0.0), (2, 10.0, 0.0)]),
        readings_df,
        readings_df,
        sources=1,
    )
    assert collect_sorted(estimates_df, "coordinate_id", "tc") == [
        (1, 0.0),
        (1, pytest.approx(50)),
        (2, 80.0),
        (2, 80.0),
    ]
    assert candidate_dfs[0].count() < 30


def test_estimates_match_brute_force_without_searching_every_time_and_measure(
    frame, searched
):
    readings = make_network_readings()
    points = [(n, n % 8 * 1.5, n // 8 * 1.5) for n in range(64)]

    def compute_expected_estimate(*query):
        nearest = sort_readings_by_distance(readings, *query)[:5]
        weighted_values = [
            (1 / dist_sq if nearest[0][0] else float(dist_sq == 0), value)
            for dist_sq, *_, value in nearest
        ]
        return (
            pytest.approx(
                sum(w * value for w, value in weighted_values)
                / sum(w for w, _ in weighted_values)
            )
            if nearest
            else None
        )

    readings_df = frame(f"{NETWORK_SCHEMA}, measure string, value double", readings)
    estimates_df = estimate_weather(
        frame("coordinates", [*points, points[0], (64, None, 1.0)]),
        readings_df,
        readings_df,
    )
    expected = [
        (
            n,
            t,
            *(
                compute_expected_estimate(position, t, measure)
                for measure in ESTIMATED_MEASURES
            ),
        )
        for n, *position in points
        for t in TIMES
    ]
    assert sorted(map(tuple, estimates_df.collect())) == expected + [
        (64, time, None, None, None, None) for time in TIMES
    ]
    assert (
        sum(df.count() for df in searched) < len(expected) * len(ESTIMATED_MEASURES) / 4
    )


def test_screening_matches_brute_force_without_searching_every_time_and_measure(
    frame, searched
):
    readings = [row for row in make_network_readings() if row[5] in ("tc", "slp")]
    expected = []
    for row in readings:
        neighbour_values = [
            neighbour[3]
            for neighbour in sort_readings_by_distance(readings, row[2:4], *row[4:6])
            if neighbour[1:3] != row[:2]
        ][:5]
        neighbour_median = median(neighbour_values) if neighbour_values else None
        expected.append(
            (
                *row,
                len(neighbour_values),
                neighbour_median,
                len(neighbour_values) >= 3 and abs(row[6] - neighbour_median) > 10,
            )
        )
    screened_df = screen_readings(
        frame(f"{NETWORK_SCHEMA}, measure string, value double", readings)
    )
    assert sorted(map(tuple, screened_df.collect())) == sorted(expected)
    assert sum(df.count() for df in searched) < len(readings) / 4

import statistics

import pytest

from almanac.operators.nearest import NearestJoin
from almanac.places import areas, grid, queries, stations
from almanac.places.clustering import cluster_places
from almanac.places.hierarchy import normalize_place_columns
from almanac.plans.location_tables import LocationTables
from almanac.scratch import materialize
from tests.brute_force import squared_distance, is_located, read_rows
from tests.counters import counting
from tests.samples import INF, NAN, RUN_TS, collect_sorted

# Synthetic data with duplicate keys and values of the wrong type.
GRID_JSON = """{"coordinates": {
    "9": {"latitude": 1, "longitude": " 2.00000049 "}, "2": {"latitude": 8, "longitude": 8},
    "1": {"latitude": 1.0, "longitude": 2}, "2": {"latitude": null}, "9": {"latitude": true, "longitude": 0}}}"""
STATIONS_JSON = """{"Station": [null,
    {"StationID": 70000000256, "WmoCode": "007", "StationNameThai": " ก ", "StationNameEnglish": {},
     "Province": "น่าน", "Latitude": ".5", "Longitude": 2},
    {"StationID": "2", "StationNameThai": 5, "Province": "น่าน ", "Latitude": {}, "Longitude": "2"}]}"""
FILES = [
    (1, "grid", "g1", GRID_JSON),
    (2, "grid", "g2", GRID_JSON[:-1]),
    (3, "stations", "s1", STATIONS_JSON),
    (4, "stations", "s2", "{"),
]


def test_grid_parsing_preserves_order_and_duplicates(frame):
    entries_df = grid.parse_grid_entries(frame("source_files", FILES))
    assert collect_sorted(grid.get_latest_grid_points(entries_df)) == [
        ("COOR1", 1, 2, 1, 2),
        ("COOR2", None, None, 1, 3),
        ("COOR9", 1, 2, 1, 0),
    ]


def test_parses_station_fields(frame):
    entries_df = stations.parse_station_entries(frame("source_files", FILES))
    assert collect_sorted(
        entries_df.dropna(subset="entry_no"),
        "entry_no",
        "id",
        "wmo_station_number",
        "name_th",
        "name_en",
        "latitude",
    ) == [(1, "70000000256", "007", " ก ", None, 0.5), (2, "2", None, "5", None, None)]
    assert collect_sorted(stations.get_observing_stations(entries_df)) == [
        ("ก", "น่าน", "70000000256", 0.5, 2.0)
    ]


def test_normalizes_spreadsheet_headers(frame):
    places_df = frame("places", [(1, "Nan", "น่าน")])
    sheet_df = places_df.withColumnsRenamed(
        {"province_thai": " Province (Thai)", "postal_code": "Postal Code"}
    )
    assert normalize_place_columns(sheet_df).collect() == places_df.collect()
    with pytest.raises(ValueError, match="district"):
        normalize_place_columns(sheet_df.drop("district"))


def test_postal_codes_preserve_sheet_order_across_row_ranges(frame):
    codes = {2**40: "last", -1: "first", 70000: None, 3: "20", 70001: "20"}
    places_df = frame(
        "places",
        [{"row_no": row_no, "postal_code": code} for row_no, code in codes.items()],
    )
    assert areas.collect_postal_codes(places_df).first().postal_code == [
        "first",
        "20",
        None,
        "20",
        "last",
    ]


def test_refresh_reports_rejected_and_ambiguous_records(store, frame, tmp_path):
    places = [
        (1, "Nan", "น่าน", "D", "ด", "S", "ส", "1", 0.0, 0.0),
        (2, "Naan", "น่าน"),
        (3, "Nan", None),
    ]
    inputs = {
        "places": frame("places", places),
        "source_files": frame("source_files", FILES),
    }
    inputs |= {
        "geocodes": frame("geocodes", []),
        "regions": frame("regions", [("RE1", "North", "เหนือ", ["Nan"])]),
    }
    run = store.run("locations")
    directory_df = LocationTables(run, inputs, str(tmp_path), RUN_TS).refresh()

    assert collect_sorted(
        directory_df.where("table_name = 'provinces'"),
        "id",
        "parent_id",
        "coordinate_id",
    ) == [("PROV1", "RE1", "COOR9"), ("PROV2", "", "COOR9")]
    assert collect_sorted(run.listing("unresolved_ids"), "table_name", "id") == [
        ("provinces", "")
    ]
    assert collect_sorted(
        run.listing("rejected_grid_entries"), "file_path", "problem"
    ) == [("g1", "unreadable_latitude"), ("g2", "malformed_file")]
    assert collect_sorted(run.listing("parentless_subdistricts"), "subdistrict_id") == [
        ("SUBDIST3",)
    ]
    assert collect_sorted(run.listing("ambiguous_spellings"), "kind", "name") == [
        ("province_spelling", "Nan")
    ]
    assert collect_sorted(run.listing("ambiguous_thai_provinces")) == [
        ("น่าน", "PROV1", 2)
    ]
    assert collect_sorted(run.listing("malformed_station_lists")) == [(4, "s2")]


def test_district_joins_are_not_recomputed(spark, store, frame, tmp_path):
    places_df = materialize(
        frame("places", [(n, "Nan", "น่าน", f"D{n % 3}") for n in range(1000)])
    )
    inputs = {
        "places": places_df,
        "source_files": frame("source_files", FILES),
        "geocodes": frame("geocodes", []),
    }
    with counting(spark) as metrics:
        LocationTables(
            store.run("locations"), inputs, str(tmp_path), RUN_TS
        ).districts()
    # One scan for each ID assignment, plus one to look up each district's province.
    assert metrics["rows_read"] // 1000 == 3


def test_districts_handle_null_names_duplicates_and_empty_input(store, frame, tmp_path):
    def build_districts(places):
        geocodes = [
            (1, "geocoder", "D, Thailand", 1.0, 2.0),
            (2, "manual", "D", NAN, 2.0),
        ] * 2
        tables = {"places": places, "source_files": FILES, "geocodes": geocodes}
        inputs = {name: frame(name, rows) for name, rows in tables.items()}
        districts_df = LocationTables(
            store.run("locations"), inputs, str(tmp_path), RUN_TS
        ).districts()
        return collect_sorted(
            districts_df,
            "id",
            "name_en",
            "province_id",
            "latitude",
            "geocoded",
            "corrected",
            "coordinate_id",
        )

    assert build_districts(
        [(1, "Nan", "น่าน", "D"), (1, "Nan", "น่าน", "D"), (2,), (3, "Nan", "น่าน", "")]
    ) == [
        *[("DIST1", "D", "PROV1", 1.0, True, False, "COOR9")] * 2,
        ("DIST2", None, "PROV2", 0.0, False, False, "COOR9"),
        ("DIST3", "", "PROV1", 0.0, False, False, "COOR9"),
    ]
    assert build_districts([]) == []


def reference_k_means(places, iterations):
    rows = sorted(places, key=lambda row: -row["row_no"])
    points = {
        row["row_no"]: (row["latitude"], row["longitude"])
        for row in rows
        if is_located(row["latitude"], row["longitude"])
    }
    seed_row_nos = {
        row["province"]: row["row_no"]
        for row in rows
        if row["row_no"] in points and row["province"] is not None
    }
    centroids = {row_no: points[row_no] for row_no in sorted(seed_row_nos.values())}
    for _ in range(iterations):
        clusters = {row_no: [] for row_no in centroids}
        for point in points.values():
            clusters[
                min(
                    (squared_distance(point, centroid), row_no)
                    for row_no, centroid in centroids.items()
                )[1]
            ].append(point)
        centroids |= {
            row_no: tuple(map(statistics.fmean, zip(*members)))
            for row_no, members in clusters.items()
            if members
        }
    return [
        pytest.approx((row_no, *centroid, len(clusters[row_no])), rel=1e-12)
        for row_no, centroid in centroids.items()
    ]


def test_k_means_repeats_search_only_near_cluster_boundaries(frame, monkeypatch):
    search_row_counts = []
    original_search = NearestJoin.with_neighbours
    monkeypatch.setattr(
        NearestJoin,
        "with_neighbours",
        lambda *args: search_row_counts.append(args[1].count())
        or original_search(*args),
    )
    rows = [
        (n, "AB"[n % 2], 10.0 * (n % 2) + n // 2 % 20 / 64, 0.0) for n in range(200)
    ] + [(200, "B", 5.05, 0.0)]
    centroids_df = cluster_places(
        frame("row_no bigint, province string, latitude double, longitude double", rows)
    )
    assert (
        search_row_counts[0] == 41
        and max(search_row_counts[1:]) == 1
        and collect_sorted(centroids_df, "place_count") == [(100,), (101,)]
    )


def test_forecast_points_match_reference_k_means(spark, data_dir):
    assert collect_sorted(
        queries.cluster_forecast_points(spark, data_dir)
    ) == reference_k_means(read_rows(data_dir, "places"), 10)


def test_clustering_handles_ties_duplicates_and_empty_clusters(frame):
    seed_places = [
        ("A", NAN, 0.0),
        ("A", 0.0, 0.0),
        ("B", 4.0, 0.0),
        ("C", 50.0, 50.0),
        ("Twin", 50.0, 50.0),
    ]
    other_places = [
        (None, 2.0, 0.0),
        ("B", 1.0, 1.0),
        ("B", 1.0, 1.0),
        ("A", 9.0, 0.5),
        ("D", None, 1.0),
        ("D", INF, 1.0),
    ]
    rows = [(row_no, *place) for row_no, place in enumerate(seed_places + other_places)]
    places_df = frame(
        "row_no bigint, province string, latitude double, longitude double", rows
    )
    assert collect_sorted(cluster_places(places_df, 3)) == reference_k_means(
        places_df.collect(), 3
    )

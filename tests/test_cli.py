import json
import os

import pyarrow.parquet as pq
import pytest

from almanac.catalog import QUERIES
from almanac.cli import main
from almanac.plans import feed_landing
from almanac.sources.catalog_entries import passing_namespace
from tests.samples import make_station_payload, collect_sorted


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(*args):
        main([*map(str, args), "--store", str(tmp_path / "store")])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_cli


def test_query_command_lists_all_queries_with_descriptions(capsys):
    main(["query"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
    assert all(description.endswith(".") for _, description in lines)


def test_jobs_share_a_store(command, data_dir):
    seeded_counts = command(
        "seed", "coordinates", "weather_forecast", "--inputs", data_dir
    )
    assert (
        0
        < command("retention", "--now", "2024-01-30")["rows_deleted"]
        < seeded_counts["weather_forecast"]
    )
    assert command("retention", "--now", "2024-01-30") == {"rows_deleted": 0}
    assert command("switch", "off", "678,-1") == {"locations": 1}
    with pytest.raises(SystemExit, match="observation_payloads"):
        command("observations")
    with pytest.raises(SystemExit, match="no_such_table"):
        command("sql", "SELECT * FROM latest_forecasts, no_such_table")


def test_fetch_passes_options_and_location_selection_to_job(
    command, data_dir, monkeypatch
):
    def fake_land_forecasts(run, requests, service, zone):
        settings = [
            *service.fields,
            service.policy.max_calls,
            service.policy.backoff(3),
        ]
        return {"asked": settings, "at": str(requests.first().run_ts)}

    monkeypatch.setattr(feed_landing, "land_forecasts", fake_land_forecasts)
    fetch_args = (
        "fetch",
        "https://weather.example",
        "--inputs",
        data_dir,
        "--run-id",
        "today",
    )
    first_result = command(
        *fetch_args, "--fields", "tc, rain", "--max-calls", 5, "--backoff", 3
    )
    assert (first_result["asked"], first_result["source"]) == (
        ["tc", "rain", 5, 9],
        "active",
    )
    resumed_result = command(*fetch_args, "--ids", "678")
    assert (resumed_result["at"], resumed_result["source"]) == (
        first_result["at"],
        "list",
    )


def test_only_new_or_modified_files_are_landed(command, tmp_path):
    csv_path = tmp_path / "dictionary.csv"
    landed_counts = []
    for text in ("id\nM1", "id\nM1", "id\nM2"):
        csv_path.write_text(text)
        landed_counts.append(command("land-files", "mapping", csv_path)["landed"])
    assert landed_counts == [1, 0, 1]


def test_dictionary_loads_from_path_and_share_publishes_views(spark, command, tmp_path):
    (csv_path := tmp_path / "dictionary.csv").write_text(
        'id\nM1,"two\nlines"\n,no id\nM2'
    )
    assert command("dictionary", csv_path) == {"mapping_list": 2}
    with passing_namespace(spark) as namespace:
        assert all(
            spark.table(view).isEmpty()
            for view in command("share", "--namespace", namespace)["views"]
        )


def test_saved_payloads_are_landed_loaded_and_queryable(command, tmp_path):
    payload_path = tmp_path / "saved.JSON"
    payload_path.write_text(
        make_station_payload(0, {"2024-03-09 07:00:00": 27.5})["body"]
    )
    os.utime(payload_path, (1710012600, 1710012600))
    command("land-files", "observations", payload_path)
    assert command("observations") == {"rows_submitted": 1}
    query = "SELECT tc, (SELECT string(max(fetched_at)) FROM observation_payloads) AS saved FROM weather_current"
    command("sql", query, "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").to_pylist() == [
        {"tc": 27.5, "saved": "2024-03-10 02:30:00"}
    ]

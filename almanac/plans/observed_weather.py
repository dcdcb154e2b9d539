"""Estimate the observed weather at each active forecast location from nearby stations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almanac.functions.numbers import has_valid_coordinates
from almanac.places.stations import get_observing_stations, parse_station_entries
from almanac.schemas import LOCAL_ZONE
from almanac.scratch import materialize, scratch_scope
from almanac.sources.store import Run
from almanac.tables import ESTIMATED_MEASURES, OBSERVED_WEATHER
from almanac.weather import neighbours, observations
from almanac.weather.locations import filter_active


@scratch_scope()
def load_observed_weather(
    run: Run,
    payloads: DataFrame,
    source_files: DataFrame,
    coordinates: DataFrame,
    sources: int = neighbours.NUM_SOURCE_STATIONS,
    screening: neighbours.Screening = neighbours.Screening(),
    zone: str = LOCAL_ZONE,
) -> dict:
    """Upsert one row per active location with valid coordinates for each time at which a known station reported.

    Each measure is estimated from the nearest ``sources`` stations whose reading passes ``screening``. Suspect
    readings and observations from stations without coordinates are saved as side outputs of the run.
    """
    deduplicated = observations.deduplicate_observations(
        observations.parse_payloads(payloads, zone)
    )
    with_positions = materialize(
        neighbours.add_station_positions(
            deduplicated, get_observing_stations(parse_station_entries(source_files))
        )
    )
    run.set_aside(
        "observations_without_position", with_positions.where("latitude IS NULL")
    )
    valid_observations = with_positions.where(has_valid_coordinates())

    readings = neighbours.unpivot_readings(
        valid_observations, dict.fromkeys([*ESTIMATED_MEASURES, *screening.limits])
    )
    screened = materialize(neighbours.screen_readings(readings, screening))
    run.set_aside("suspect_readings", screened.where("suspect"))

    locations = filter_active(coordinates).where(has_valid_coordinates())
    estimates = neighbours.estimate_weather(
        locations, valid_observations, screened.where("NOT suspect"), sources
    )
    report = {"rows_submitted": run.table(OBSERVED_WEATHER).upsert(estimates)}
    rejected_counts = {
        name: run.listing(name).count()
        for name in ("observations_without_position", "suspect_readings")
    }
    return run.complete("observed_weather", report | rejected_counts)

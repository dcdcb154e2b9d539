"""Load landed station payloads into the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almanac.schemas import LOCAL_ZONE, TableSpec
from almanac.scratch import materialize, scratch_scope
from almanac.session import run_concurrently
from almanac.sources.store import Run
from almanac.tables import OBSERVATIONS
from almanac.weather import observations as feed


@scratch_scope()
def load_observations(
    run: Run,
    payloads: DataFrame,
    *,
    target: TableSpec = OBSERVATIONS,
    zone: str = LOCAL_ZONE,
) -> dict:
    """Insert new observations, keeping the first to arrive for each key. Existing rows are never updated.

    Malformed payloads and observations without a parseable timestamp are saved as side outputs of the run.
    """
    parsed = materialize(feed.parse_payloads(payloads, zone))
    rows_submitted, _, _ = run_concurrently(
        run.spark,
        lambda: run.table(target).insert_ignore(
            feed.timed_observations(parsed), feed.ARRIVAL_ORDER
        ),
        lambda: run.set_aside("malformed_payloads", feed.malformed_payloads(parsed)),
        lambda: run.set_aside(
            "untimed_observations", feed.untimed_observations(parsed)
        ),
    )
    return run.complete("observation_load", {"rows_submitted": rows_submitted})

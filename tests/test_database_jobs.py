"""Tests for source database extracts and direct loads into the serving database."""

from dataclasses import replace

import pytest
from almanac.plans.warehouse_copy import copy_tables
from almanac.sources.warehouse import SourceTable
from tests.samples import collect_sorted

PRICES_SOURCE = SourceTable.parse("fact_daily_prices", dated=True)


def test_filter_on_landed_tables_supports_subqueries_and_braces(store, frame):
    tables = {
        "shops": frame("id string", [("{a}",), ("b",), ("c",), (None,)]),
        "open": frame("id string", [("b",)]),
    }
    shops_source = SourceTable(
        "shops",
        condition="id = '{a}' OR EXISTS (SELECT 1 FROM Open WHERE open.id = shops.id)",
    )
    assert copy_tables(store.run("extract"), tables, [shops_source]) == {"shops": 2}

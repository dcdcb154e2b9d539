import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

from almanac.operators.components import connected_components
from almanac.prices.products import find_alias_groups
from almanac.session import session_settings
from almanac.weather.duplicates import group_duplicate_locations
from tests.brute_force import squared_distance, find_connected_components
from tests.samples import NAN, collect_sorted


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, frame
):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    hub_edges = [(1999, leaf) for leaf in range(1000, 1200)]
    sparse_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    edges = chain_edges + hub_edges + sparse_edges + chain_edges[:9] + [(7000, 7000)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted(
            connected_components(frame("a int, b int", edges), links_per_task=80)
        )
    assert actual == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )


def test_group_duplicate_locations_matches_brute_force(frame):
    rng = random.Random(6)
    near_threshold_points = [
        (rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(350)
    ]
    clustered_points = [
        (13 + offset + rng.random() * 1e-4, 100 + rng.random() * 1e-4)
        for offset in (0, 1.09e-3, 2.2e-3) * 60
    ]
    points = dict(
        enumerate(
            [
                *near_threshold_points,
                *clustered_points,
                *[(5.0, 5.0)] * 30,
                (1.0, 0.0),
                (1.0, 0.001),
            ]
        )
    )
    pairs = combinations_with_replacement(points, 2)
    roots = find_connected_components(
        (a, b) for a, b in pairs if squared_distance(points[a], points[b]) <= 1e-6
    )
    group_sizes = Counter(roots.values())

    coordinates_df = frame(
        "coordinates",
        [(point_id, *point) for point_id, point in points.items()]
        + [(-1, NAN, 0.0), (-2,)],
    )
    assert collect_sorted(group_duplicate_locations(coordinates_df)) == sorted(
        (node, root, group_sizes[root]) for node, root in roots.items()
    )


def test_find_alias_groups_matches_trimmed_names_within_price_type(frame):
    products = [
        *[
            ("P3", "retail", "rice"),
            ("P2", "retail", " rice\t"),
            ("P2", "retail", "corn"),
            ("P9", "retail", "corn"),
        ],
        *[
            ("P1", "farm", "rice"),
            ("P4", "retail", "Rice"),
            ("P5", None, "salt"),
            ("P6", None, "salt"),
        ],
        *[("P7", "retail", " "), ("P8", "retail", ""), (None, "retail", "rice")],
    ]
    groups = collect_sorted(
        find_alias_groups(
            frame("product_id string, price_type string, product_name string", products)
        )
    )
    assert [row for row in groups if row[2] > 1] == [
        ("P2", "P2", 3),
        ("P3", "P2", 3),
        ("P9", "P2", 3),
    ]
    assert len(groups) == 9

"""Test nearest neighbours and connected components against brute-force results."""

from math import asin, cos, floor, radians, sin, sqrt
from random import Random

from hourlake.operators.components import find_component_roots
from hourlake.operators.neighbours import neighbouring_sites
from tests.builders import frame
from tests.compare import collect_sorted_rows


def great_circle_distance_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    sin_half_dlat = sin(radians(b[0] - a[0]) / 2)
    sin_half_dlon = sin(radians(b[1] - a[1]) / 2)
    half_chord = sqrt(
        sin_half_dlat**2 + cos(radians(a[0])) * cos(radians(b[0])) * sin_half_dlon**2
    )
    return floor(2 * 6_371_000 * asin(min(half_chord, 1)) + 0.5)


def test_neighbours_match_brute_force_in_clusters_at_poles_and_across_antimeridian(
    spark,
):
    rng = Random(1)
    points = [(48.0, 11.0)] * 20 + [(0.0, 0.0), (90.0, 0.0)]
    for stddev in (1e-5, 1e-3, 0.1, 1.0):
        points += [(rng.gauss(48, stddev), rng.gauss(11, stddev)) for _ in range(60)]
    points += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [(rng.gauss(0, 0.2), rng.choice([-179.95, 179.95])) for _ in range(30)]

    expected = []
    for site_id, point in enumerate(points):
        candidates = sorted(
            (great_circle_distance_metres(point, other), n)
            for n, other in enumerate(points)
            if n != site_id
        )
        expected += [
            (site_id, neighbour_id)
            for distance, neighbour_id in candidates[:5]
            if distance <= 25_000
        ]

    rows = [(site_id, *point) for site_id, point in enumerate(points)]
    sites_df = frame(spark, "site_id long, latitude double, longitude double", rows)
    assert collect_sorted_rows(
        neighbouring_sites(sites_df, k=5, radius=25_000)
    ) == sorted(expected)


def test_component_root_is_smallest_node_in_chains_stars_and_rings(spark, scratch):
    nodes = Random(1).sample(range(-100, 100), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    ring = nodes[190:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(star[0], leaf) for leaf in star[1:]]
    edges_df = frame(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )

    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(find_component_roots(edges_df, scratch)) == sorted(
        expected
    )

"""Validate connected components and radius search against brute-force implementations."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeflow.operators import proximity
from hazeflow.operators.components import with_connected_component
from hazeflow.operators.geography import compare_with_neighbours, find_polluted_regions
from tests.builders import make_df
from tests.compare import assert_same_rows

DAY = date(2024, 1, 1)
DAILY_SCHEMA = (
    "city string, utc_day date, mean_aqi double, latitude double, longitude double"
)
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches so each holds only a small part of the graph, as it would at scale."""
    spark.conf.set(ARROW_BATCH_ROWS, "100")
    yield
    spark.conf.unset(ARROW_BATCH_ROWS)


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_edge_case_coordinates() -> np.ndarray:
    """Generate an antimeridian cluster plus polar, duplicate, chained and scattered points."""
    rng = np.random.default_rng(5)
    cluster = rng.normal([20, 180], 0.12, (400, 2))
    cluster[:, 1] = (cluster[:, 1] + 180) % 360 - 180
    polar = rng.uniform([89.5, -180], [90, 180], (40, 2))
    chain = [(-30 + 0.22 * i, 60) for i in range(40)]
    scattered = rng.uniform([0, 0], [3, 3], (150, 2))
    return np.concatenate([cluster, polar, [(5, 5)] * 50, chain, scattered])


def adjacency_within_25_km(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    return (2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 25) & ~np.eye(
        len(coords), dtype=bool
    )


def make_daily_data(spark, coords):
    rows = [
        (f"c{i:04}", DAY, 101.0 + i, *lat_lon)
        for i, lat_lon in enumerate(coords.tolist())
    ]
    return rows, make_df(spark, rows, DAILY_SCHEMA)


@pytest.mark.usefixtures("small_batches")
def test_connected_components_of_path_star_and_sparse_graphs(spark):
    rng = random.Random(2)
    int_edges = [(i, i + 1) for i in range(600)] + [(700, 700), (701, 702), (702, 701)]
    int_edges += [(800, leaf) for leaf in range(801, 1200)]
    int_edges += [
        (rng.randrange(1200, 1500), rng.randrange(1200, 1500)) for _ in range(150)
    ]
    edges = [(str(a), str(b)) for a, b in int_edges] + [("", "701")]
    nodes = ["", *map(str, range(1500))]

    labelled_df = with_connected_component(
        make_df(spark, zip(nodes), "node string"),
        "node",
        make_df(spark, edges, "a string, b string"),
    )
    actual = labelled_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(members) for _, members in actual} == brute_force_components(
        nodes, edges
    )
    assert all(component in members for component, members in actual)


def test_neighbour_means_match_brute_force(spark):
    coords = make_edge_case_coordinates()
    rows, daily_df = make_daily_data(spark, coords)
    means = np.array([row[2] for row in rows])
    expected = [
        (*row[:3], int(mask.sum()), float(means[mask].mean()) if mask.any() else None)
        for row, mask in zip(rows, adjacency_within_25_km(coords))
    ]
    assert_same_rows(compare_with_neighbours(daily_df), expected)


def test_neighbour_means_avoid_catastrophic_cancellation(spark):
    daily_df = make_df(
        spark, [("A", DAY, 1e30, 5, 5), ("B", DAY, 40.5, 5, 5.1)], DAILY_SCHEMA
    )
    result_df = compare_with_neighbours(daily_df).select("city", "neighbour_mean")
    assert_same_rows(result_df, [("A", 40.5), ("B", 1e30)])


def test_regions_match_brute_force_components(spark):
    coords = make_edge_case_coordinates()
    rows, daily_df = make_daily_data(spark, coords)
    regions = brute_force_components(
        range(len(rows)), np.argwhere(adjacency_within_25_km(coords)).tolist()
    )
    expected = [
        (DAY, rows[member][0], rows[member][2], rows[min(region)][0], len(region))
        for region in regions
        for member in region
    ]
    assert_same_rows(find_polluted_regions(daily_df), expected)


def test_deep_subdivision_counts_each_site_within_radius_once(spark):
    coords = np.unique(make_edge_case_coordinates(), axis=0)
    _, daily_df = make_daily_data(spark, coords)
    position = proximity.to_point(F.col("latitude"), F.col("longitude"), radius_km=25)
    sites_df = daily_df.withColumns(
        {"point": position, "n": F.lit(1), "total": F.lit(0.0)}
    )
    counts_df = (
        proximity.aggregate_within_radius(sites_df, "utc_day", few_sites=4)
        .groupBy("point")
        .sum("n")
    )
    actual = counts_df.join(sites_df, "point").orderBy("city").toPandas()["sum(n)"]
    assert list(actual) == list(adjacency_within_25_km(coords).sum(axis=1) + 1)


def test_dense_cluster_is_aggregated_without_enumerating_pairs(spark):
    n_sites = 5_000
    position = proximity.to_point(
        40 + F.rand(1) / 20, 10 + F.rand(2) / 20, radius_km=25
    )
    sites_df = spark.range(n_sites).withColumns(
        {"layer": F.lit(0), "point": position, "n": F.lit(1), "total": F.lit(1.0)}
    )
    partial_sums_df = proximity.aggregate_within_radius(sites_df, "layer")
    n_pairs, n_rows = partial_sums_df.agg(F.sum("n"), F.count("*")).first()
    assert n_pairs == n_sites * n_sites
    assert n_rows <= 8 * n_sites

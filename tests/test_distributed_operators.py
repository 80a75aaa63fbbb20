"""Test operators that distribute a group across tasks against local reference computations."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ordermill.operators import kmeans
from ordermill.operators.components import connected_components
from ordermill.operators.ordered import OrderedRows, exact_quantiles, with_rank
from ordermill.operators.spatial import compute_proximity
from tests.support import assert_same_rows, rows

GROUPS = ["hot"] * 6 + [None, "b", "c"]


@pytest.fixture
def records():
    rng = random.Random(1)
    return [
        (rng.choice(GROUPS), step, rng.choice([None, 1, 2, 7])) for step in range(300)
    ]


def test_running_sums_and_lag_cross_partition_boundaries(spark, spread_out, records):
    df = spark.createDataFrame(records, "kind string, step int, amount int")
    ordered = OrderedRows.of(df, [desc("step")], ["kind"])
    assert ordered.sliced.filter("kind = 'hot'").select("_part").distinct().count() > 3

    expected = []
    for group in set(GROUPS):
        group_rows = [record for record in reversed(records) if record[0] == group]
        sums = list(accumulate(amount or 0 for _, _, amount in group_rows))
        lagged = [None, *[(amount,) for _, _, amount in group_rows]]
        expected += [
            (*row, prev, cumsum, sums[-1])
            for row, prev, cumsum in zip(group_rows, lagged, sums)
        ]
    result_df = (
        ordered.previous("earlier", "amount").running_sums(so_far="amount").rows()
    )
    result_df = result_df.select(
        "kind", "step", "amount", "earlier", "so_far", "so_far_total"
    )
    assert sorted(rows(result_df), key=lambda row: row[1]) == sorted(
        expected, key=lambda row: row[1]
    )


def test_ranks_have_no_gaps(spark, spread_out):
    ranked_df = with_rank(spark.range(100).repartition(3), "place", [desc("id")])
    assert_same_rows(ranked_df, [(n, 100 - n) for n in range(100)])


def test_weighted_quantiles_are_exact(spark, spread_out, records):
    weighted_rows = [(group, step**1.5, amount or 3) for group, step, amount in records]
    weighted_rows.append(("one", 4.0, 1))
    df = spark.createDataFrame(weighted_rows, "kind string, value double, copies int")
    quantiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    expected = []
    for group in {*GROUPS, "one"}:
        values = [
            value
            for k, value, weight in weighted_rows
            if k == group
            for _ in range(weight)
        ]
        expected.append(
            (group, *np.quantile(values, list(quantiles.values())).tolist())
        )
    assert_same_rows(
        exact_quantiles(df, ["kind"], "value", quantiles, col("copies")), expected
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, n) for n in range(1001, 1300)],
        (2000, 2001),
        (7, 7),
    ]
    labels_df = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        stats_df.drop("component"), [(0, 399, 400), (1000, 1299, 300), (2000, 2001, 2)]
    )


def haversine_km(start, end):
    lat1, lng1, lat2, lng2 = map(math.radians, (*start, *end))
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term))


def test_radius_counts_and_nearest_sites_match_brute_force(spark):
    rng = random.Random(3)

    def sample_near(lat, lng, spread, count):
        offsets = (
            (rng.uniform(-spread, 0), rng.uniform(-spread, spread))
            for _ in range(count)
        )
        return [
            (lat + d_lat, (lng + d_lng + 180) % 360 - 180) for d_lat, d_lng in offsets
        ]

    def sample_locations(count):
        dense = sample_near(-20, -50, 0.01, 4 * count)
        sparse = sample_near(-19, -50, 3, 4 * count)
        return (
            dense
            + sparse
            + sample_near(10, 180, 1, count)
            + sample_near(90, 0, 0.9, count)
        )

    sites = [(coords, rng.randint(1, 3)) for coords in sample_locations(60)]
    sites += sites[:5]
    points = list(
        enumerate([*sample_locations(10), sites[0][0], (20.0, 130.0), (-90.0, 0.0)])
    )
    location_ddl = "location struct<lat:double,lng:double>"
    result_df = compute_proximity(
        spark.createDataFrame(points, f"id int, {location_ddl}"),
        "id",
        spark.createDataFrame(sites, f"{location_ddl}, weight int"),
        100,
    )
    expected = [
        (
            point_id,
            sum(weight for site, weight in sites if haversine_km(point, site) <= 100),
            min(haversine_km(point, site) for site, _ in sites),
        )
        for point_id, point in points
    ]
    assert_same_rows(result_df, expected)


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_clusters(spark):
    points_df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    result = kmeans.fit_kmeans(
        points_df, ["x"], [(-1.0,), (1.0,), (1e9,)], iterations=1
    )
    assert result == ([(-0.5,), (1.0,), (1e9,)], [2, 1, 0])

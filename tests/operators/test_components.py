from random import Random

import pytest
from pyspark.sql import functions as F

from beatlake.operators.components import EDGES_PER_TASK, connected_components
from tests.support.graphs import find_connected_components
from tests.support.rows import make_df


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 120])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(300, node) for node in range(301, 500)]
    random_edges = [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(100)]
    edges = chain_edges + star_edges + random_edges
    edges_df = make_df(
        spark, "a bigint, b bigint", [*edges, (1, 0), (9999, 9999), (7, None)]
    )
    components_df = connected_components(edges_df, edges_per_task)
    actual = (
        components_df.groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(
        map(sorted, find_connected_components(edges))
    )

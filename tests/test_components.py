from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from meterlake.operators.components import connected_components
from tests.building import collect_tuples

EDGES_SCHEMA = "node bigint, other bigint"


@pytest.mark.parametrize("batch_rows", [1, 40, 10_000])
def test_components_are_independent_of_arrow_batch_size(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = Random(batch_rows)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**9), 10**9), 299)]
    chain = ids[:150]
    star = ids[150:300]
    singleton = ids[300]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star] * 2,
        (singleton, singleton),
    ]
    rng.shuffle(edges)

    members = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA).coalesce(2)
    )
    for node, component in collect_tuples(components_df, "node", "component"):
        members[component].append(node)
    assert sorted(members.values()) == sorted(
        [sorted(chain), sorted(star), [singleton]]
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], EDGES_SCHEMA)).isEmpty()

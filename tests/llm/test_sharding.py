"""Shard boundaries against the best of all ways to cut."""

import random
from itertools import combinations

import pytest

from stayline.llm.sharding import shard_cuts


def largest(sizes, cuts):
    edges = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_the_largest_shard_is_as_small_as_any_cut_allows(spark, seed):
    rng = random.Random(seed)
    shards, count = rng.randrange(2, 5), rng.randrange(10, 16)
    sizes = [rng.randrange(1, 100) for _ in range(count)]
    while max(sizes) * shards > sum(sizes):  # such a cell would get a shard of its own
        sizes[sizes.index(max(sizes))] //= 2
    cells = spark.createDataFrame([(7 * i, size) for i, size in enumerate(sizes)], "cell int, bytes long")
    found = shard_cuts(cells, shards).first()
    cuts = [cell // 7 for cell in found["cuts"]]
    assert found["large"] == [] and len(cuts) == shards - 1
    assert largest(sizes, cuts) == min(largest(sizes, tried) for tried in combinations(range(1, len(sizes)), shards - 1))


def test_a_dominant_cell_leaves_the_best_cut_of_the_rest(spark):
    cells = spark.createDataFrame(enumerate([5, 6, 900, 7, 4, 8, 5]), "cell int, bytes long")
    found = shard_cuts(cells, 4).first()
    assert found["large"] == [2] and largest([5, 6, 7, 4, 8, 5], [[0, 1, 3, 4, 5, 6].index(c) for c in found["cuts"]]) == 13

"""Source targets against sharing the excess out again and again."""

import random

import pytest

from stayline.llm.mixing import mix_sources


def plain_targets(sizes):
    """Targets by source: shares by weight, sources over three times their size capped, the excess reshared."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            return targets | shares
        targets |= {s: 3 * sizes[s] for s in over}
        free, left = free - over, left - sum(3 * sizes[s] for s in over)
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_each_source_meets_its_target(spark, seed):
    rng = random.Random(seed)
    names = rng.sample(["a", "B", "é", "z", "", "\U0001F600", "￮"], 5) + [None]
    scale = {name: rng.choice([1, 30, 900]) for name in names}
    drawn = [rng.choice(names) for _ in range(300)]
    rows = [(i, s, rng.randrange(0, 2 * scale[s]), "clash") for i, s in enumerate(drawn)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, lang string")
    found = mix_sources(sized).collect()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in set(drawn)}
    targets = plain_targets(sizes)
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert all(r["target"] == pytest.approx(target) for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 0.51
    again = {r["doc_id"]: r["taken"] for r in mix_sources(sized.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in found}

import itertools

from starsift.llm import union_find
from starsift.scratch import ScratchSpace
from tests.llm.corpus import component_roots
from tests.samples import frame


def test_converges_quickly_on_chains_stars_and_cycles(spark, rng, monkeypatch):
    shuffled_nodes = rng.sample(range(1000), 1000)
    edges = [
        *itertools.pairwise(shuffled_nodes),
        *itertools.pairwise(range(1000, 2000)),
    ]
    edges += [(2999, leaf) for leaf in range(2000, 2999)] + [
        (3000, 3000),
        (5, 7),
        (7, 5),
    ]
    step_calls, original_step = [], union_find._step
    monkeypatch.setattr(
        union_find, "_step", lambda df: step_calls.append(1) or original_step(df)
    )
    with ScratchSpace(spark, "test") as scratch:
        actual = union_find.find_roots(
            scratch, frame(spark, "a long, b long", edges)
        ).rows.collect()
    expected = enumerate(component_roots(3001, edges))
    assert sorted(actual) == [(node, root) for node, root in expected if node != root]
    assert len(step_calls) < 25


def test_incremental_edges_merge_entire_components(spark, rng):
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(240)]
    with ScratchSpace(spark, "test") as scratch:
        roots = union_find.find_roots(scratch, frame(spark, "a long, b long", []))
        for batch in (*itertools.batched(edges, 120), edges[:5]):
            roots = union_find.merge_components(
                scratch, roots, frame(spark, "a long, b long", batch)
            )
        actual = sorted(roots.rows.collect())
    assert actual == [
        (n, root) for n, root in enumerate(component_roots(300, edges)) if n != root
    ]

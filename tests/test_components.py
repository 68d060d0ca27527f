"""Connected groups from links."""

from gondola.operators import components


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    found = components.components(spark.createDataFrame(edges, "node long, root long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 400), 100)}
    assert len(found) == 361

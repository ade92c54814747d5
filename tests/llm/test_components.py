"""Links between the components of shared buckets."""

from hourglass.llm.components import link_in_blocks


def test_small_buckets_are_compared_together(spark):
    buckets, size = 600, 3
    mixed = spark.range(buckets * size).selectExpr(f"id div {size} as bucket", "id as node", "id as component")
    contents = mixed.select("node")
    calls = link_in_blocks(mixed, contents, lambda members, probes: [(int(members.node.min()), int(members.node.max()) + 1)])
    assert 0 < calls.count() <= 20


def test_links_between_components_are_found_in_small_and_large_buckets(spark):
    # Nodes that leave the same rest by 1000 are linked. Bucket 0 has most of them, the others four each.
    mixed = spark.range(1200).selectExpr("0L as bucket", "id as node", "id as component").unionByName(
        spark.range(400).selectExpr("1 + id % 100 as bucket", "2000 + id % 100 + 1000 * (id div 100) as node", "2000 + id % 100 + 1000 * (id div 100) as component"))

    def compare(members, probes):
        both = members[["node", "component"]].merge(probes[["node", "component"]], how="cross")
        both = both[(both.node_x % 1000 == both.node_y % 1000) & (both.component_x != both.component_y)]
        return list(zip(both.node_y.tolist(), both.node_x.tolist(), strict=True))

    found = {(r.a, r.b) for r in link_in_blocks(mixed, mixed.select("node").distinct(), compare).collect()}
    assert {(i, i + 1000) for i in range(200)} <= found
    assert {(2000 + i + 1000 * j, 2000 + i + 1000 * k) for i in range(100) for j in range(4) for k in range(j + 1, 4)} <= found
    assert all((b - a) % 1000 == 0 for a, b in found)

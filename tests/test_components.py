from twinseek.operators.components import connected_components


def test_long_chain_and_star(spark):
    n = 300
    chain = [1, *range(n, 1, -1)]
    edges = list(zip(chain, chain[1:])) + [(1000, 1000 + k) for k in range(1, 50)] + [(5, 5), (7, None)]
    found = connected_components(spark.createDataFrame(edges, "id_a bigint, id_b bigint")).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(1, n), (1000, 50)}
    assert len(found) == n + 50


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "id_a bigint, id_b bigint")).count() == 0

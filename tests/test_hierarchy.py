from tests.support.tables import collect_row_counts
from throng.operators import hierarchy
from throng.toolkit.frames import create_small_df


def edges(spark, parents):
    return create_small_df(spark, parents.items(), node_id="bigint", parent_id="bigint")


def test_resolves_long_chains_and_cycles_in_few_iterations(spark, monkeypatch):
    jump_calls, original_jump = [], hierarchy._jump
    monkeypatch.setattr(
        hierarchy, "_jump", lambda state: jump_calls.append(1) or original_jump(state)
    )
    chain = {0: None} | {node: node - 1 for node in range(1, 100)}
    orphans = {node: node - 1 for node in range(200, 250)}
    cycles = {node: 1000 + (node + 1) % 1000 for node in range(1000, 2000)} | {
        2000: 1500,
        2001: 2001,
        2002: 2001,
    }

    nodes_by_id = {
        row.node_id: row
        for row in hierarchy.resolve_paths(
            edges(spark, chain | orphans | cycles)
        ).collect()
    }
    assert all(nodes_by_id[node][1:] == ("ok", list(range(node + 1))) for node in chain)
    assert all(nodes_by_id[node][1:] == ("orphan", None) for node in orphans)
    assert all(nodes_by_id[node][1:] == ("cycle", None) for node in cycles)
    assert len(jump_calls) <= 8


def test_split_requires_each_child_and_direct_rows_to_satisfy_k(spark):
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3, 8: 1, 9: None}
    counts_by_home = {1: 3, 2: 1, 4: 3, 5: 3, 6: 4, 9: 2, 99: 5, None: 5}
    df = create_small_df(
        spark,
        [(home,) for home, count in counts_by_home.items() for _ in range(count)],
        home="bigint",
    )
    assert collect_row_counts(
        hierarchy.anonymize_column(df, "home", edges(spark, parents), k=3)
    ) == {
        (1, 1, 3): 3,
        (2, 2, 7): 1,
        (4, 2, 7): 3,
        (5, 2, 7): 3,
        (6, 6, 4): 4,
        (9, None, None): 2,
        (99, None, None): 5,
        (None, None, None): 5,
    }


def test_levels_are_relative_to_subtree_root(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 1}
    df = create_small_df(spark, [(home,) for home in (*parents, None)], home="bigint")
    ancestors_df = hierarchy.ancestors_at(
        df, "home", edges(spark, parents), level=1, top=2
    )
    assert dict(ancestors_df.collect()) == {
        1: None,
        2: 2,
        3: 3,
        4: 3,
        5: None,
        None: None,
    }

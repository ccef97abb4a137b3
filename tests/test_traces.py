import pytest
from hopweave.operators import traces
from hopweave.sources.tables import table_schema
from tests.graphs import assert_rows, make_df

VALID = {
    "1": (1,),
    "[ 007 ,0, 7]": (7, 0, 7),
    "1[2],3": (12, 3),
    "0" * 30 + "9223372036854775807": (2**63 - 1,),
    ",".join(["5"] * 50_000): (5,) * 50_000,
}
# Synthetic test data: each node list is intentionally malformed.
INVALID = [
    None,
    "",
    "[]",
    "1,",
    ",1",
    "1 2",
    "-1",
    "+1",
    "1.0",
    "1;2",
    "1,\t2",
    "1\n",
    "null",
    "٣",
    str(2**63),
]


@pytest.fixture(scope="module")
def walks(spark):
    rows = [
        (1, "diamond", "2,3,5,6,7"),
        (2, "diamond", "1,2,9,2,9"),
        (3, "tail in", "2,3,2"),
        (4, "tail in", "3,02"),
        (5, "diamond", "2"),
        (6, None, "1"),
        (7, "diamond", "x"),
    ]
    return make_df(spark, rows, table_schema("traced_paths"))


def test_audit_classifies_traces(walks, edges):
    unreadable_rows = [(trace_id, "unreadable", None, None) for trace_id in (6, 7)]
    open_rows = [(trace_id, "open", 0, None) for trace_id in (1, 4, 5)]
    expected = [
        (2, "broken", 3, 2),
        (3, "closed", 0, None),
        *open_rows,
        *unreadable_rows,
    ]
    assert_rows(traces.audit_traces(walks, edges), expected)


def test_extends_traces_by_one_hop(walks, edges):
    expected = [
        (1, "2,3,5,6,7,8", 5, True, True),
        (2, "1,2,9,2,9", 4, False, True),
        (3, "2,3,2,3", 3, True, False),
        (4, "3,2,3", 2, True, False),
        (5, "2,3", 1, True, False),
        (5, "2,4", 1, True, False),
    ]
    assert_rows(traces.extend_traces(walks, edges), expected)


def test_attach_boundary_requires_boundary_nodes_at_both_ends(walks, edges):
    assert_rows(traces.attach_boundary(walks, edges), [(1, 1, 8, "1,2,3,5,6,7,8", 6)])


def test_cycle_rotations_share_one_canonical_node_set(walks):
    assert_rows(
        traces.canonical_node_sets(walks).filter("expr = 'tail in'"),
        [("tail in", "2,3", 2, 2)],
    )

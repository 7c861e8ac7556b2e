import pytest

from curbcast.llm.sparse_join import sparse_left_join
from tests.llm.corpora import make_df, sort_rows

LEFT_ROWS = [
    (None, "none"),
    (-3, None),
    (5, "again"),
    *((number, f"row {number}") for number in range(300)),
]
RIGHT_ROWS = [
    (None, [0]),
    (-3, [1]),
    (5, [2]),
    (5, None),
    (999, [3]),
    *((number, []) for number in range(9, 300, 10)),
]


@pytest.mark.parametrize("slots", [1, 100, 1 << 26])
@pytest.mark.parametrize("partners", [RIGHT_ROWS, []], ids=["some", "none"])
def test_matches_standard_left_join_at_any_bitmap_load_factor(spark, slots, partners):
    left = make_df(spark, LEFT_ROWS, "id bigint, text string").select("id", "text")
    right = make_df(spark, partners, "id bigint, found array<int>").select(
        "id", "found"
    )
    joined = sparse_left_join(left, right, "id", slots)
    expected = left.join(right, "id", "left")
    assert joined.dtypes == expected.dtypes and sort_rows(joined) == sort_rows(expected)

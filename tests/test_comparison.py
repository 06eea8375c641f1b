"""Verify that the table comparison helper used by most other tests detects differences."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table

ROWS = {
    "id": [2**53 + 1, 2, 2],
    "status": ["done", None, None],
    "share": [0.5, 1.0, 1.0],
}


def test_ignores_row_order():
    assert_same_table(pa.table(ROWS), pa.table(ROWS).take([2, 0, 1]))


@pytest.mark.parametrize(
    "other",
    [
        pa.table(ROWS).take([0, 1]),
        pa.table(ROWS).take([1, 2]),
        pa.table(ROWS).select(["status", "id", "share"]),
        pa.table({**ROWS, "id": [2**53, 2, 2]}),
        pa.table({**ROWS, "status": ["done", "", None]}),
        pa.table({**ROWS, "share": [0.500001, 1.0, 1.0]}),
        pa.table({**ROWS, "share": pa.array(ROWS["share"], pa.float32())}),
    ],
)
def test_detects_row_value_and_schema_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(ROWS), other)

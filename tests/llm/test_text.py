"""Cutting batches into small parts."""

import pyarrow as pa

from cartwheel.llm.text import portions


def test_portions_are_small_and_keep_every_row_in_order():
    batches = [pa.RecordBatch.from_pydict({"id": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    parts = [p.column(0).to_pylist() for p in portions(iter(batches), 3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]

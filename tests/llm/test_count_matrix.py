"""Test the sparse count matrix against an equivalent dense matrix."""

import numpy as np
import pytest

from duebook.llm import count_matrix
from duebook.llm.count_matrix import CountMatrix


@pytest.mark.parametrize("panel_entries", [1, 100, 1 << 20])
@pytest.mark.parametrize("chosen", [range(40), [0, 3, 7, 8, 39], [7], []])
def test_sums_and_norms_match_dense_matrix(monkeypatch, panel_entries, chosen):
    monkeypatch.setattr(count_matrix, "_PANEL_ENTRIES", panel_entries)
    rng = np.random.default_rng(0)
    row_indices = np.array(chosen, np.int64)
    counts = rng.poisson(0.3, (40, 300))
    counts[[0, 7, 39]], counts[:, ::3], counts[3, 4] = 0, 0, 70_000
    matrix = CountMatrix(
        map(np.flatnonzero, counts), (row[row > 0] for row in counts), np.sqrt
    )
    assert matrix.columns.tolist() == np.flatnonzero(counts.any(axis=0)).tolist()

    dense = np.sqrt(counts[:, matrix.columns])
    column_weights = rng.normal(size=len(matrix.columns))
    row_weights = rng.normal(size=len(row_indices))
    assert matrix.row_norms(column_weights) == pytest.approx(
        np.linalg.norm(dense * column_weights, axis=1)
    )
    assert matrix.row_sums(row_indices, column_weights) == pytest.approx(
        dense[row_indices] @ column_weights
    )
    assert matrix.column_sums(row_indices, row_weights) == pytest.approx(
        row_weights @ dense[row_indices]
    )

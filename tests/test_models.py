"""Tests for the trained models, checked against NumPy on the same readings or by accuracy on held-out data."""

from __future__ import annotations
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansSummary

from tests.builders import at, cell, make_reading, collect_sorted_rows, table
from tidewright.models import modes, regimes
from tidewright.operators import clustering
from tidewright.schemas import OBSERVATION

HOURS = 600
SPLIT_HOUR = 450


def rows_to_pandas(rows: list[tuple]) -> pd.DataFrame:
    return (
        pd.DataFrame(rows, columns=OBSERVATION)
        .astype({"u": "f4", "v": "f4"})
        .astype({"u": "f8", "v": "f8"})
    )


def collect_as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_vector_error(pdf: pd.DataFrame, prefix: str) -> float:
    return np.hypot(pdf[f"{prefix}_u"] - pdf.u, pdf[f"{prefix}_v"] - pdf.v).mean(
        skipna=False
    )


def test_regime_count_is_capped_by_distinct_feature_vectors():
    rows = [
        make_reading("2km", 0, 0, col, u, 0)
        for col, u in enumerate([1, 0.5, 0.5, 0.5, 1])
    ]
    regimes_df = regimes.assign_regimes(table("observations", rows), min_readings=1)
    assert (
        collect_sorted_rows(regimes_df, "regime", "mean_u")
        == [(0, 0.5)] * 3 + [(1, 1.0)] * 2
    )


def test_clustering_raises_on_empty_cluster(monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ATTEMPTS", 1)
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    rows = [make_reading("2km", 0, 0, col, col, 0) for col in range(2)]
    with pytest.raises(RuntimeError, match="empty"):
        regimes.assign_regimes(table("observations", rows), min_readings=1)


def test_modes_match_direct_svd_with_fixed_size_basis(monkeypatch):
    basis_sizes = []
    original_absorb = modes._KrylovSolver.absorb

    def absorb_spy(solver, product: np.ndarray) -> None:
        original_absorb(solver, product)
        basis_sizes.append(solver.basis.shape[1])

    monkeypatch.setattr(modes._KrylovSolver, "absorb", absorb_spy)
    monkeypatch.setattr(modes, "ENTRIES_PER_JOB", 150 * 20)

    # Pure noise has no dominant mode, which is the worst case for an iterative solver.
    rng = np.random.default_rng(4)
    rows = [
        make_reading("2km", hour, row, col, *rng.normal(0.3, 0.1, 2))
        for hour, row, col in product(range(150), range(10), range(10))
        if rng.random() < (0.9 if row else 0.2)
    ]
    wide_pdf = (
        rows_to_pandas(rows)
        .query("lat > 37")
        .pivot(index="obs_time", columns=["lat", "lon"], values=["u", "v"])
        .sort_index(axis=1)
    )
    matrix = (wide_pdf - wide_pdf.mean()).fillna(0).to_numpy()
    variance_ratios = (
        np.linalg.svd(matrix, compute_uv=False)[:3] ** 2 / (matrix**2).sum()
    )

    mode_groups = (
        collect_as_pandas(modes.compute_leading_modes(table("observations", rows)))
        .sort_values(["lat", "lon"])
        .groupby("mode_no")
    )

    loadings = np.array(
        [np.concatenate([mode.loading_u, mode.loading_v]) for _, mode in mode_groups]
    )
    assert mode_groups.variance_share.first().to_numpy() == pytest.approx(
        variance_ratios, rel=1e-4
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    assert ((matrix @ loadings.T) ** 2).sum(axis=0) / (
        matrix**2
    ).sum() == pytest.approx(variance_ratios, rel=1e-4)
    assert len(basis_sizes) > 3 and set(basis_sizes[1:]) == {48}

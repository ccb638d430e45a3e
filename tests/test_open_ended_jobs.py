"""Invariant checks for jobs that have more than one valid output."""

import numpy as np
import pytest

from scopecast.plans import emitters, evaluation, peer_estimates, profiling, sector_mix
from scopecast.sources.versions import VersionedTable
from tests.brute_force import TARGETS, ReferenceRegression, to_log_scale
from tests.support import assert_same_rows, to_pandas


def test_balanced_folds_have_exact_sizes(data):
    result = data.run(evaluation.balanced_folds)
    ids = data.sql("FROM train_companies").entity_id
    assert sorted(result.entity_id) == sorted(ids)
    assert list(np.bincount(result.fold, minlength=5)) == [
        len(fold_ids) for fold_ids in np.array_split(np.asarray(ids), 5)
    ]


def test_stratified_split_samples_20_percent_of_each_stratum(data):
    result = data.run(evaluation.stratified_validation_split)
    expected = data.sector_sql(
        "SELECT *, count(*) OVER (PARTITION BY region_code, size_band) AS stratum_size FROM ("
        "SELECT entity_id, region_code, CASE WHEN revenue < 1e9 THEN 'small' WHEN revenue < 1e10 THEN 'medium' "
        "WHEN revenue >= 1e10 THEN 'large' ELSE 'unknown' END AS size_band FROM train)"
    )
    assert_same_rows(result.drop(columns="in_validation"), expected)
    for _, stratum in result.groupby(["region_code", "size_band"], dropna=False):
        assert stratum.in_validation.sum() == round(len(stratum) / 5)


def test_approximate_quantiles_are_within_rank_tolerance(data):
    result = data.run(profiling.approx_size_quantiles)
    train = data.sector_sql("FROM train").fillna({"region_code": "unknown"})
    groups = (
        train.melt("region_code", ["revenue", *TARGETS])
        .dropna()
        .groupby(["region_code", "variable"])
        .value
    )
    assert len(result) == 5 * groups.ngroups
    for row in result.itertuples():
        values = groups.get_group((row.region_code, row.column_name))
        target_rank = len(values) * row.percent_point / 100
        tolerance = 0.001 * len(values) + 1
        min_rank = (values < row.quantile_value).sum() + 1
        max_rank = (values <= row.quantile_value).sum()
        assert row.n_values == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approximate_coverage_is_within_tolerance(data):
    exact = data.sector_sql(
        "SELECT code_kind, code, count(*) AS n_rows, count(DISTINCT entity_id) AS n_companies FROM ("
        "SELECT 'sector' AS code_kind, code_2 AS code, entity_id FROM sectors "
        "UNION ALL SELECT 'activity', activity_code, entity_id FROM activities "
        "UNION ALL SELECT 'goal', sdg_id::VARCHAR, entity_id FROM goal_commitments"
        ") WHERE code IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL"
    )
    result = data.run(profiling.approx_child_coverage)
    assert_same_rows(
        result.drop(columns="approx_companies"), exact.drop(columns="n_companies")
    )
    joined = result.merge(exact)
    scaled_errors = (joined.approx_companies - joined.n_companies).abs() / np.maximum(
        0.05 * joined.n_companies, 2
    )
    assert (scaled_errors <= 1).mean() >= 0.95 and scaled_errors.max() <= 3


def test_clusters_are_a_fixed_point_of_k_means(data, tmp_path):
    vectors = data.weight_matrix(1)
    result = (
        data.run(sector_mix.sector_mix_clusters, tmp_path)
        .set_index("entity_id")
        .sort_index()
    )
    saved_centres = to_pandas(
        VersionedTable(data.spark, f"{tmp_path}/cluster_centres").read()
    )
    centres = saved_centres.pivot(
        index="cluster_id", columns="nace_level_1_code", values="weight"
    )[vectors.columns]
    squared_distances = np.square(vectors.to_numpy()[:, None] - centres.to_numpy()).sum(
        axis=2
    )

    assert list(result.index) == list(vectors.index)
    assert list(result.n_sectors) == list((vectors > 0).sum(axis=1))
    assert sorted(set(result.cluster_id)) == list(
        range(min(8, len(vectors.drop_duplicates())))
    )
    assert np.allclose(
        result.squared_distance, squared_distances.min(axis=1), rtol=0, atol=1e-12
    )
    assert np.allclose(
        result.squared_distance,
        squared_distances[range(len(result)), result.cluster_id],
        rtol=0,
        atol=1e-12,
    )
    assert (
        np.linalg.norm(
            vectors.groupby(result.cluster_id).mean() - centres, axis=1
        ).max()
        <= 0.01
    )
    assert (
        result.squared_distance.sum()
        <= 0.6 * np.square(vectors - vectors.mean()).to_numpy().sum()
    )


def test_principal_components_match_svd(data):
    vectors = data.weight_matrix(2)
    companies = data.companies[data.companies.entity_id.isin(vectors.index)]
    train = vectors.loc[companies.query("company_set == 'train'").entity_id]
    _, singular_values, components = np.linalg.svd(
        train - train.mean(), full_matrices=False
    )
    expected = []
    for index in np.flatnonzero(singular_values[:5] > 1e-9):
        component = components[index] * np.sign(
            components[index][np.abs(components[index]).argmax()]
        )
        scores = (vectors.loc[companies.entity_id] - train.mean()) @ component
        variance_ratio = singular_values[index] ** 2 / np.square(singular_values).sum()
        for company_set, entity_id, score in zip(
            companies.company_set, companies.entity_id, scores, strict=True
        ):
            expected.append((company_set, entity_id, index + 1, score, variance_ratio))
    assert_same_rows(data.run(sector_mix.sector_mix_components), expected)


def test_nonnegative_factors_satisfy_kkt_conditions(data):
    result = data.run(emitters.nonnegative_sector_factors)
    vectors = data.weight_matrix(2)
    for target in TARGETS:
        rows = data.companies[data.companies.entity_id.isin(vectors.index)].query(
            f"revenue > 0 and {target} >= 0"
        )
        x = vectors.loc[rows.entity_id].loc[:, lambda weights: weights.any()]
        terms = (
            result[result.target_name == target]
            .set_index("nace_level_2_code")
            .sort_index()
        )
        assert terms.n_companies.to_dict() == (x > 0).sum().to_dict()
        if len(rows):
            x = x.to_numpy()
            y = (rows[target] / rows.revenue).to_numpy()
            factors = terms.factor.to_numpy()
            residuals = y - x @ factors
            neg_gradient = (
                x.T @ residuals / np.linalg.norm(x, axis=0) / np.linalg.norm(y)
            )
            assert (
                factors.min() >= 0
                and neg_gradient.max() <= 1e-8
                and np.abs(neg_gradient[factors > 0]).max() <= 1e-8
            )
            assert terms.objective.to_numpy() == pytest.approx(
                residuals @ residuals / (y @ y), rel=1e-9
            )


def test_nearest_peers_match_brute_force_distances(data):
    result = data.run(peer_estimates.nearest_reporting_peers).sort_values(
        ["entity_id", "peer_no"]
    )
    donors = (
        to_log_scale(data.train)
        .dropna(subset=[*data.selected, *TARGETS])
        .set_index("entity_id")
    )
    queries = (
        to_log_scale(data.holdout).dropna(subset=data.selected).set_index("entity_id")
    )
    assert len(result) == len(queries) * min(10, len(donors))
    if len(donors):
        scaler = ReferenceRegression(donors, data.selected, TARGETS[0])
        scaled_donors = scaler.standardized(donors)
        reported_targets = data.train.set_index("entity_id")[TARGETS]
        assert (
            result[["peer_scope_1", "peer_scope_2"]].to_numpy()
            == reported_targets.loc[result.peer_id].to_numpy()
        ).all()
        for entity_id, peers in result.groupby("entity_id"):
            distances = np.linalg.norm(
                scaled_donors - scaler.standardized(queries.loc[[entity_id]]), axis=1
            )
            ranking = list(zip(peers.distance, peers.peer_id, strict=True))
            assert ranking == sorted(set(ranking)) and list(peers.peer_no) == list(
                range(1, len(peers) + 1)
            )
            assert np.allclose(
                peers.distance, np.sort(distances)[:10], rtol=0, atol=1e-9
            )
            assert np.allclose(
                peers.distance,
                distances[donors.index.get_indexer(peers.peer_id)],
                rtol=0,
                atol=1e-9,
            )

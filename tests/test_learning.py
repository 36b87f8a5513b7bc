"""Test the models against NumPy reference implementations and on held-out data."""

import numpy as np
import pandas as pd
import pytest

from cataloom.functions.attributes import CORE_ATTRS, CORE_COLUMNS
from cataloom.learning import (
    archetypes,
    components,
    imputation,
    plausibility,
    tag_prediction,
)
from cataloom.operators.entities import core_profiles
from cataloom.queries import modelling
from cataloom.sources.snapshots import Snapshot
from cataloom.sources.tables import read_catalogue
from tests.builders import make_profile_tables, make_record, table
from tests.support import settings, sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_core_values(data_dir) -> pd.DataFrame:
    """Return core attribute values indexed by entity id, computed without Spark."""
    attrs = pd.read_parquet(f"{data_dir}/entity_attr.parquet")
    wide = attrs.pivot(index="entity_id", columns="attr", values="value")[
        list(CORE_ATTRS)
    ]
    return wide.reindex(
        pd.read_parquet(f"{data_dir}/entity.parquet")["id"]
    ).sort_index()


def generate_correlated_profiles(rng, n_profiles):
    return (
        70 + rng.normal(0, 18, (n_profiles, 1)) + rng.normal(0, 5, (n_profiles, 6))
    ).round()


def best_k_means_cost(points, rng):
    costs = []
    for _ in range(30):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(30):
            sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    "query",
    [
        modelling.attribute_components,
        modelling.cluster_archetypes,
        modelling.flag_suspect_records,
        modelling.impute_missing_attrs,
        modelling.predict_first_tag,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_principal_components_reconstruct_covariance(spark, data_dir):
    result = modelling.attribute_components(spark, data_dir).toPandas()
    vectors = result.pivot(index="component", columns="attr", values="loading")[
        list(CORE_ATTRS)
    ]
    vectors = vectors.to_numpy()
    per_component = result.groupby("component").first()
    covariance = read_core_values(data_dir).dropna().cov().to_numpy()
    reconstructed = vectors.T @ np.diag(per_component["variance"]) @ vectors
    assert np.allclose(reconstructed, covariance, rtol=0, atol=1e-9 * covariance.max())
    assert np.allclose(vectors @ vectors.T, np.eye(6))
    assert (vectors.max(axis=1) >= -vectors.min(axis=1)).all()
    assert per_component["variance"].is_monotonic_decreasing
    assert per_component["variance_share"].sum() == pytest.approx(1)


@pytest.mark.usefixtures("spread_out")
def test_identical_profiles_have_no_principal_components(spark):
    catalogue = make_profile_tables(spark, [[3, 7, 2**40 + 1, 0, -1, 11]] * 77)
    assert components.compute_principal_components(*catalogue).collect() == []


def test_clustering_cost_is_close_to_reference_k_means(spark, data_dir):
    profiles = read_core_values(data_dir).dropna()
    result = (
        modelling.cluster_archetypes(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert set(result["cluster"]) == set(range(8))
    residuals = profiles - profiles.groupby(result["cluster"]).transform("mean")
    assert np.allclose(result["distance"], np.linalg.norm(residuals, axis=1))
    best_cost = best_k_means_cost(profiles.to_numpy(), np.random.default_rng(0))
    assert np.square(result["distance"]).sum() <= 1.05 * best_cost


def test_clustering_is_independent_of_partitioning(spark, medium_dir, spread_out):
    def run_clustering(n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            return sorted_rows(modelling.cluster_archetypes(spark, medium_dir))

    assert run_clustering(1) == run_clustering(13)


def test_clustering_iterates_until_convergence(spark, root):
    collinear_profiles = np.outer(np.arange(300) ** 2, np.eye(6)[0])
    catalogue = make_profile_tables(spark, collinear_profiles)
    result = archetypes.cluster_archetypes(
        *catalogue, root, n_runs=1, tolerance=0
    ).sort("id")
    centroids = (
        Snapshot.open(spark, root)
        .read(archetypes.ARCHETYPES)
        .toPandas()["hp"]
        .to_numpy()
    )
    expected_distances = np.abs(collinear_profiles[:, :1] - centroids).min(axis=1)
    assert np.allclose(result.toPandas()["distance"], expected_distances)


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_outliers_among_duplicate_profiles_form_singleton_clusters(
    spark, root, n_distinct
):
    outliers = [[100**power, 0, 0, 0, 0, 0] for power in range(n_distinct - 1)]
    catalogue = make_profile_tables(spark, [[0] * 6] * 5000 + outliers)
    result = archetypes.cluster_archetypes(*catalogue, root).toPandas()
    assert result["cluster"].nunique() == n_distinct
    assert not result["distance"].any()
    published = Snapshot.open(spark, root).read(archetypes.ARCHETYPES)
    expected = [(0, 5000), *((profile[0], 1) for profile in outliers)]
    assert sorted_rows(published.select("hp", "n_entities")) == expected


def test_imputation_matches_least_squares_fit(spark, data_dir, root):
    values = read_core_values(data_dir)
    complete = values.dropna()
    result = imputation.impute_missing_attrs(
        *read_catalogue(spark, data_dir), root
    ).toPandas()
    for attr in CORE_ATTRS:
        rows = result[result["attr"] == attr].set_index("id").sort_index()
        features = values.drop(columns=attr).dropna()
        scaled = (
            ((features - complete.mean()) / complete.std())
            .drop(columns=attr)
            .assign(one=1)
        )
        expected = (
            scaled @ np.linalg.lstsq(scaled.loc[complete.index], complete[attr])[0]
        )
        assert list(rows.index) == list(features.index)
        # The precision of a sum of doubles is limited by the ULP of its largest term.
        tolerance = np.spacing(complete[attr].abs().max())
        assert np.allclose(rows["estimate"], expected, rtol=1e-9, atol=tolerance)
        assert np.array_equal(
            rows["actual"], values.loc[features.index, attr], equal_nan=True
        )

    snapshot = Snapshot.open(spark, root)
    assert (
        snapshot.read(imputation.IMPUTED).count() == result["actual"].isna().sum() > 0
    )
    assert snapshot.read(imputation.MODELS).count() == 6


def test_saved_regressions_apply_to_new_entities(spark, root):
    collinear_profiles = [[n, 2 * n + 1, n, 5, n, n] for n in range(20)]
    imputation.impute_missing_attrs(
        *make_profile_tables(spark, collinear_profiles), root
    )
    models = Snapshot.open(spark, root).read(imputation.MODELS).collect()
    new_profile = core_profiles(
        *make_profile_tables(spark, [[100, 0, 100, 5, 100, 100]])
    )
    estimates = imputation.estimate_attrs(new_profile, models).where("attr = 'attack'")
    assert estimates.first().estimate == pytest.approx(201)


def test_imputation_falls_back_to_row_mean_without_complete_profiles(spark, root):
    result = imputation.impute_missing_attrs(
        *make_profile_tables(spark, [[None, 1, 2, 3, 4, 5]]), root
    )
    assert result.collect() == [(0, "hp", None, pytest.approx(3))]


def test_tag_prediction_outperforms_baselines_on_test_set(spark, medium_dir, root):
    catalogue = read_catalogue(spark, medium_dir)
    result = (
        tag_prediction.predict_first_tag(*catalogue, root).toPandas().set_index("id")
    )
    profiles = read_core_values(medium_dir).dropna()
    train = result[result["split"] == "train"]
    test = result[result["split"] == "test"]
    assert sorted(result.index) == list(profiles.index)
    assert ((result["split"] == "unlabelled") == result["actual"].isna()).all()
    assert set(result["predicted"]) <= set(train["actual"])
    assert 0.15 < len(test) / (len(train) + len(test)) < 0.25

    centroids = profiles.loc[train.index].groupby(train["actual"]).mean()
    sq_distances = np.square(
        profiles.loc[test.index].to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    accuracy = (test["predicted"] == test["actual"]).mean()
    assert (
        accuracy
        > (test["actual"] == centroids.index[sq_distances.argmin(axis=1)]).mean()
    )
    assert accuracy > (test["actual"] == train["actual"].mode()[0]).mean()

    snapshot = Snapshot.open(spark, root)
    assert snapshot.properties == {
        "n_test": len(test),
        "test_accuracy": pytest.approx(accuracy),
    }
    saved_model = snapshot.read(tag_prediction.MODEL)
    rescored = tag_prediction.predict_tags(core_profiles(*catalogue), saved_model)
    assert (
        dict(rescored.select("id", "predicted").collect())
        == result["predicted"].to_dict()
    )


def test_tag_prediction_handles_outliers_and_multi_block_model(
    spark, root, monkeypatch
):
    monkeypatch.setattr(tag_prediction, "_TAGS_PER_BLOCK", 2)
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 6, 1500)
    profiles = rng.normal(50, 5, (1500, 6)) + 60 * np.eye(6)[labels]
    profiles[:3] = 2**40
    catalogue = make_profile_tables(
        spark, profiles, [f" /{CORE_COLUMNS[n]}/x" for n in labels]
    )
    tag_prediction.predict_first_tag(*catalogue, root)
    assert Snapshot.open(spark, root).properties["test_accuracy"] > 0.98


def test_tag_prediction_is_null_without_labelled_entities(spark, root):
    result = tag_prediction.predict_first_tag(
        *make_profile_tables(spark, [[1] * 6], ["/"]), root
    )
    assert result.collect() == [(0, None, "unlabelled", None)]


def test_flags_implausible_records_and_accepts_typical_new_records(spark, root):
    rng = np.random.default_rng(0)
    stored_profiles = generate_correlated_profiles(rng, 2000)
    stored_profiles[0] = 2**40

    def to_attrs(profile):
        return dict(zip(CORE_ATTRS, map(int, profile), strict=True))

    # The corrupted values are synthetic test data.
    cases = [
        *(
            (5000, to_attrs(profile), None)
            for profile in generate_correlated_profiles(rng, 500)
        ),
        *(
            (5000, to_attrs(10 * profile), "out_of_range")
            for profile in stored_profiles[1:40] + 10
        ),
        (5000, to_attrs([120, 20, 120, 20, 120, 20]), "unlikely_profile"),
        (5000, {"HP": 70}, "unknown_attr"),
        (5000, {"hp": 70, "attack": None}, None),
        (5000, {}, None),
        (1, {}, "no_attrs"),
    ]
    records = [
        make_record(record_id, 1, id_, **attrs)
        for record_id, (id_, attrs, _) in enumerate(cases)
    ]
    result = plausibility.flag_suspect_records(
        table(spark, "load_records", records * 2),
        *make_profile_tables(spark, stored_profiles),
        root,
    )
    assert sorted_rows(result.select("record_id", "suspect", "reason")) == [
        (record_id, reason is not None, reason)
        for record_id, (_, _, reason) in enumerate(cases)
    ]


@pytest.mark.parametrize("n_stored", [3, 29, 30, 1000])
def test_flags_same_records_regardless_of_catalogue_size(spark, root, n_stored):
    entity, attrs = make_profile_tables(
        spark, generate_correlated_profiles(np.random.default_rng(1), n_stored)
    )
    typical = dict.fromkeys(CORE_ATTRS, 70)
    # The corrupted values and names are synthetic test data.
    rare_attrs = table(
        spark, "entity_attr", [(0, "luck", 60), (0, "HP", 70)][: 1 + (n_stored > 3)]
    )
    cases = [
        (1, typical, None),
        (1, typical | {"luck": 90}, None),
        (1, typical | {"luck": 10**6}, "out_of_range"),
        *((1, typical | {"hp": hp}, "out_of_range") for hp in (10**12, 700, -20)),
        (1, {"hp": 70}, "lost_attr"),
        (
            5000,
            typical | {"hp": None, "HP": 70},
            "rare_spelling" if n_stored > 3 else "unknown_attr",
        ),
    ]
    records = [
        make_record(record_id, 1, id_, **values)
        for record_id, (id_, values, _) in enumerate(cases)
    ]
    result = plausibility.flag_suspect_records(
        table(spark, "load_records", records), entity, attrs.union(rare_attrs), root
    )
    expected = {record_id: reason for record_id, (_, _, reason) in enumerate(cases)}
    assert dict(result.select("record_id", "reason").collect()) == expected


def test_partial_profile_is_scored_on_observed_values(spark, root):
    catalogue = make_profile_tables(
        spark, generate_correlated_profiles(np.random.default_rng(2), 1000)
    )
    records = [
        make_record(0, 1, 5000, hp=120, speed=115),
        make_record(1, 1, 5000, hp=120, speed=25),
    ]
    result = plausibility.flag_suspect_records(
        table(spark, "load_records", records), *catalogue, root
    )
    assert result.where("suspect")["record_id", "reason"].collect() == [
        (1, "unlikely_profile")
    ]


def test_flag_suspect_records_returns_one_row_per_record(spark, data_dir):
    result = modelling.flag_suspect_records(spark, data_dir).toPandas()
    records = pd.read_parquet(f"{data_dir}/load_records.parquet")
    assert sorted(result["record_id"]) == sorted(set(records["record_id"]))

"""Test the error bounds of sketch-based estimates against exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit

from cataloom.operators.entities import per_single_tag
from cataloom.plans import estimates
from cataloom.queries import modelling
from cataloom.queries.sql import prepend_definitions
from cataloom.sources.tables import read_table
from tests.support import run_sql, sorted_rows

DATA_DIR_FIXTURES = ["medium_dir", "odd_dir", "empty_dir"]


def check_quantiles(result_df, attrs_df):
    values_by_attr = attrs_df.dropna().toPandas().groupby("attr")["value"].agg(sorted)
    rows = result_df.collect()
    assert (
        len({(row.attr, row.pct) for row in rows})
        == len(rows)
        == 6 * len(values_by_attr)
    )
    for attr, pct, n, value in rows:
        lower_rank, upper_rank = (
            np.searchsorted(values_by_attr[attr], value, side)
            for side in ("left", "right")
        )
        assert n == len(values_by_attr[attr])
        assert lower_rank < upper_rank
        assert lower_rank / n - 0.005 <= pct / 100 <= upper_rank / n + 0.005


def check_standings(result_df):
    pdf = result_df.toPandas().sort_values(["tag", "total"])
    totals_by_tag = pdf.groupby("tag")["total"]
    exact_share = (
        totals_by_tag.rank(method="min", ascending=False) - 1
    ) / totals_by_tag.transform("size")
    assert ((pdf["share_above"] - exact_share).abs() <= 0.01).all()
    assert pdf["share_above"].between(0, 1).all()
    assert (pdf.groupby(["tag", "total"])["share_above"].nunique() == 1).all()
    assert not (pdf.groupby("tag")["share_above"].diff() > 0).any()


def check_hot_urls(result_df, responses_df):
    exact_counts = Counter(responses_df.select("url").toArrow()["url"].to_pylist())
    n_rows = exact_counts.total()
    estimated_counts = dict(result_df.collect())
    assert {url for url, n in exact_counts.items() if n >= 0.005 * n_rows} <= set(
        estimated_counts
    )
    for url, estimate in estimated_counts.items():
        assert exact_counts[url] >= 0.0025 * n_rows
        assert abs(estimate - exact_counts[url]) <= 0.001 * n_rows


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_entity_counts_per_tag_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    tagged_df = per_single_tag(read_table(spark, data_dir, "load_records"))
    exact_df = (
        tagged_df.rollup("tag", "load_id")
        .agg(count_distinct("id"))
        .where("tag IS NOT NULL")
    )
    result_df = modelling.approx_entities_per_tag(spark, data_dir)
    for estimate, expected in zip(
        sorted_rows(result_df), sorted_rows(exact_df), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2] == pytest.approx(expected[2], rel=0.05)


def test_sketches_merge_across_any_subset_of_loads(spark, root):
    records_df = spark.range(600_000).selectExpr(
        "id % 200000 AS id", "id DIV 150000 AS load_id"
    )
    sketches_df = estimates.sketch_entities_per_tag(
        records_df.withColumn("tags", lit("x")), root
    )
    for load_ids, n_entities in {
        (0,): 150_000,
        (0, 1): 200_000,
        (1, 2, 3): 200_000,
    }.items():
        estimate_df = estimates.estimate_entities(
            sketches_df.where(col("load_id").isin(*load_ids))
        )
        assert estimate_df.first().n_entities == pytest.approx(n_entities, rel=0.05)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_attribute_quantiles_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    attrs_df = read_table(spark, data_dir, "entity_attr")
    check_quantiles(modelling.approx_attribute_quantiles(spark, data_dir), attrs_df)


def test_quantiles_handle_many_values_exceeding_double_precision(spark):
    attrs_df = spark.range(200_000).selectExpr("'a' AS attr", "xxhash64(id) AS value")
    check_quantiles(estimates.approx_attribute_quantiles(attrs_df), attrs_df)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_percentile_ranks_per_tag_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = modelling.approx_standing_in_tag(spark, data_dir)
    check_standings(result_df)
    totals_sql = prepend_definitions(
        "-- uses: scored, entity_tags\n"
        "SELECT tag, id, total FROM scored JOIN entity_tags USING (id) WHERE total IS NOT NULL"
    )
    assert sorted_rows(result_df.drop("share_above")) == sorted_rows(
        run_sql(totals_sql, data_dir)
    )


def test_percentile_ranks_when_tag_size_exceeds_sketch_capacity(spark):
    entity_df = spark.range(100_000).selectExpr("id", "'x/' || id % 900 AS tags")
    attrs_df = entity_df.selectExpr(
        "id AS entity_id", "if(id % 3 = 0, 0, xxhash64(id)) AS value"
    )
    check_standings(estimates.approx_standing_in_tag(entity_df, attrs_df))


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_hot_url_counts_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    responses_df = read_table(spark, data_dir, "responses")
    check_hot_urls(modelling.approx_hot_urls(spark, data_dir), responses_df)


def test_hot_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = """CASE WHEN id % 200 = 0 THEN 'just hot' WHEN id % 401 = 0 THEN 'just cold'
                  WHEN id < 2100 THEN 'one burst' WHEN id % 3 = 0 THEN 'probe'
                  ELSE string(id) END"""
    responses_df = spark.range(400_000, numPartitions=3).selectExpr(
        f"{url_expr} AS url"
    )
    check_hot_urls(estimates.approx_hot_urls(responses_df), responses_df)

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from cataloom.llm import queries
from cataloom.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from cataloom.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import settings, sorted_rows

LEAVES = [
    ("books", "de", "a", 10),
    ("books", "en", "a", 20),
    ("books", "en", "b", 500),
    ("web", "en", "c", 9000),
    ("web", None, "c", 9000),
    ("web", "en", "spam", 9000),
]


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(40, [10, 5, 5, 10, 10], id="by weight alone"),
        pytest.param(400, [10, 20, 170, 100, 100], id="siblings make up a shortage"),
        pytest.param(
            2000, [10, 20, 500, 735, 735], id="then the siblings of ancestors"
        ),
        pytest.param(10**9, [10, 20, 500, 9000, 9000], id="the whole tree runs short"),
    ],
)
def test_allocates_token_budgets_hierarchically(spark, tokens, expected):
    leaves = create_small_df(
        spark, LEAVES, "domain string, lang string, source string, tokens bigint"
    )
    result = allocate_leaf_budgets(
        leaves, MixtureConfig(weights={"source": {"spam": 0}}, tokens=tokens)
    )
    budgets = {row[:4]: row.budget for row in result.collect()}
    assert budgets == dict(zip(LEAVES[:-1], expected, strict=True))


def test_selects_shortest_seeded_prefix_that_fills_each_leaf_budget(spark, spread_out):
    rng = random.Random(0)
    token_counts = {doc_id: rng.randint(1, 30) for doc_id in range(600)}
    rows = [
        make_document(n, "w " * token_counts[n], source="rare" if n < 40 else "hot")
        for n in token_counts
    ]
    docs = make_documents_df(spark, rows)
    config = MixtureConfig(
        weights={"source": {"hot": 2}}, tokens=4501, max_epochs=3, seed=5
    )

    expected = []
    for source, budget in (("hot", 3001), ("rare", 1500)):
        candidates = docs.filter(col("source") == source).selectExpr(
            "doc_id", "explode(array(0L, 1L, 2L)) AS epoch"
        )
        for row in candidates.sort(
            "epoch", expr("xxhash64(5, epoch, string(doc_id))")
        ).collect():
            if budget > 0:
                expected.append(row)
            budget -= token_counts[row.doc_id]
    assert {row.epoch for row in expected} == {0, 1, 2}
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        result = mix_sources(docs.repartition(3), config).select("doc_id", "epoch")
        assert sorted_rows(result) == sorted_rows(expected)


def test_mixture_query_matches_domain_weights_without_python_udfs(spark, medium_dir):
    manifest = queries.source_mixture(spark, medium_dir)
    tokens = Counter()
    for row in manifest.collect():
        tokens[row.domain] += row.n_tokens
    shares = {domain: 10 * n / tokens.total() for domain, n in tokens.items()}
    assert shares == pytest.approx(queries.MIXTURE.weights["domain"], rel=0.15)
    assert "Python" not in manifest._jdf.queryExecution().executedPlan().toString()


def test_selects_edge_case_rows_when_budget_is_sufficient(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result = mix_sources(
        docs, MixtureConfig(domains={"online": ["web"]}, share=5, max_epochs=2)
    )
    nonempty_leaf_rows = (
        docs.filter("doc_id IS DISTINCT FROM 5").drop("domain", "epoch").collect()
    )
    assert sorted_rows(result.drop("domain", "epoch")) == sorted_rows(
        nonempty_leaf_rows * 2
    )
    assert set(result.select("source", "domain").collect()) == {
        ("web", "online"),
        (None, "other"),
    }


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(make_documents_df(spark, []), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"weights": {"lang": {"en": -1}}},
        {"weights": {"language": {}}},
        {"max_epochs": 0},
        {"domains": {"a": ["x"], "b": ["x"]}},
    ],
)
def test_rejects_invalid_mixture_config(change):
    with pytest.raises(ValueError):
        replace(MixtureConfig(), **change)

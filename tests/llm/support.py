"""Small synthetic test corpora and brute-force reference implementations."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cataloom.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "node",
        "place",
        "weight",
        "offset",
        "slice",
        "label",
        "block",
        "vector",
    ),
    *(
        "score",
        "lang_pred",
        "token_ids",
        "decoded",
        "fingerprint",
        "component_id",
        "shard",
    ),
    *("slot", "secrets", "domain", "epoch", "doc", "part", "rank", "_age", "a.b"),
)

_ENGLISH = "the house and the river of this small town were there with all that we have".split()
_GERMAN = "das haus und der fluss dieser kleinen stadt waren dort mit allem was wir haben".split()


def random_text(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(
        random.Random(seed).choices(_GERMAN if lang == "de" else _ENGLISH, k=n_words)
    )


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(1, random_text("en", 60, 1)),
    make_document(1, random_text("en", 60, 1)),
    make_document(2, random_text("en", 60, 1).upper(), None, None),
    make_document(3, random_text("de", 80, 2), "de"),
    make_document(4, None),
    make_document(5, "", None),
    make_document(6, " \t\n12 ... ", source=None),
    make_document(7, random_text("de", 200_000, 3) + " " + "ha" * 50_000, "de"),
    make_document(None, random_text("en", 40, 4)),
    make_document(-8, "Él dijo 中文 😀 <|endoftext|>\0 it's"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

"""Compact digests of operator outputs, for comparing results across runs or systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cataloom.llm import chat, secret_scan


def token_digests() -> list[Column]:
    """Return `n_tokens` and SHA-256 digests of the comma-joined `token_ids` and of `decoded`."""
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def secret_digests() -> list[Column]:
    """Summarize `secrets`: counts per fixed pattern, SHA-256 of those spans, all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        as_text = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(as_text, ",")

    kinds = [rule.kind for rule in secret_scan.RULES]
    return [
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    ]


def chat_digests(
    formatted: DataFrame, template: chat.Template = chat.INSTRUCT
) -> DataFrame:
    """Return digests of each formatted conversation's parsed turns and loss-contributing text.

    Each turn is serialized as its role, a newline, its text and another newline.
    """
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_turns(col("text"), template),
            "learned": chat.learned_text(col("segments"), template),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "n_violations",
        "valid",
    )

"""Explicit schemas for the tables and source JSON documents. Schema inference is not used."""

from dataclasses import dataclass

ENTITY = "entity"
ENTITY_ATTR = "entity_attr"

TABLE_SCHEMAS = {
    ENTITY: "id bigint, name string, tags string",
    ENTITY_ATTR: "entity_id bigint, attr string, value bigint",
    "api_sites": "site_id bigint, base_url string",
    "fetch_queue": "request_id bigint, url string, requested_at timestamp",
    "responses": (
        "response_id bigint, url string, kind string, fetched_at timestamp, "
        "status int, body string, error string, elapsed_ms int"
    ),
    "load_runs": "load_id bigint, mode string, started_at timestamp",
    "load_records": (
        "record_id bigint, load_id bigint, received_at timestamp, id bigint, name string, "
        "tags string, attrs array<struct<attr: string, value: bigint>>"
    ),
    "attr_deletes": "entity_id bigint, attr string",
}

# Document kinds in crawl order: each kind links to the next.
KINDS = ("index", "collection", "member", "detail")


@dataclass(frozen=True)
class SourceLayout:
    """Source-specific paths and field names for APIs that share the same catalogue structure.

    Attributes:
        index_path: path appended to a site's base URL to build its index URL.
        members_field: field containing the member links in a collection document.
        detail_field: field containing the detail link in each variety of a member document.
    """

    index_path: str = "/generation"
    members_field: str = "species"
    detail_field: str = "entity"

    def fields(self, kind: str) -> dict[str, str]:
        """Return the name and DDL type of each top-level field read from a `kind` document."""
        link = "struct<url: string>"
        return {
            "index": {
                "next": "string",
                "results": "array<struct<name: string, url: string>>",
            },
            "collection": {self.members_field: f"array<{link}>"},
            "member": {
                "parent": link,
                "varieties": f"array<struct<is_default: boolean, `{self.detail_field}`: {link}>>",
            },
            "detail": {
                "id": "bigint",
                "name": "string",
                "types": "array<struct<type: struct<name: string>>>",
                "stats": "array<struct<base_stat: bigint, stat: struct<name: string>>>",
            },
        }[kind]

    def schema(self, *kinds: str) -> str:
        """Return a DDL struct type combining the fields of the given document kinds."""
        fields = [
            f"`{name}`: {ddl}"
            for kind in kinds
            for name, ddl in self.fields(kind).items()
        ]
        return f"struct<{', '.join(fields)}>"


# Decoded documents always use this layout's field names, regardless of the source layout.
DEFAULT_LAYOUT = SourceLayout()

"""Column expressions for a record's attributes, stored as a map from name to value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    arrays_zip,
    coalesce,
    create_map,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from cataloom.functions.general import array_sum, let

# The attributes that every complete entity has, and their column names.
CORE_ATTRS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
CORE_COLUMNS = tuple(attr.replace("-", "_") for attr in CORE_ATTRS)

# By default, an entity is dominant if one of these attributes has its highest value.
FOCUS_ATTRS = ("hp", "defense")


def build_attr_map(names: Column, values: Column) -> Column:
    """Build an attribute map from parallel arrays of names and values.

    Entries are deduplicated by name, keeping the last, before null names and values are dropped.
    A later null therefore removes an earlier value. Null arrays produce an empty map.
    """
    distinct_names = array_except(names, array(lit(None).cast("string")))
    min_value = get(sort_array(values), 0)
    is_clean = (size(distinct_names) == size(names)) & min_value.isNotNull()
    cleaned_map = map_filter(
        map_from_entries(_last_entry_per_name(names, values)),
        lambda _, value: value.isNotNull(),
    )
    return coalesce(
        when(is_clean, map_from_arrays(names, values)).otherwise(cleaned_map),
        create_map().cast("map<string, bigint>"),
    )


def attr_total(attrs: Column) -> Column:
    """Return the sum of the attribute values, or null for an empty map."""
    return array_sum(map_values(attrs))


def focus_value(
    attr: Column, value: Column, focus: Sequence[str] = FOCUS_ATTRS
) -> Column:
    """Return `value` for a focus attribute and 0 for any other attribute."""
    return when(attr.isin(list(focus)), value).otherwise(0)


def is_dominant(max_value: Column, max_focus_value: Column) -> Column:
    """Return whether the maximum value exists and equals the maximum `focus_value`. Never null.

    Ties count as dominant. Because `focus_value` maps non-focus attributes to 0, a maximum of 0 is
    always dominant, and a negative maximum never is if a non-focus attribute is present.
    """
    return coalesce(max_value == max_focus_value, lit(False))


def has_dominant_focus(attrs: Column, focus: Sequence[str] = FOCUS_ATTRS) -> Column:
    """Apply `is_dominant` to a record's attribute map."""
    focus_map = transform_values(
        attrs, lambda attr, value: focus_value(attr, value, focus)
    )
    return is_dominant(array_max(map_values(attrs)), array_max(map_values(focus_map)))


def _last_entry_per_name(names: Column, values: Column) -> Column:
    """Return the last `(name, value)` per non-null name, using a sort to scale to long arrays."""
    indexed_entries = transform(
        arrays_zip(names.alias("name"), values.alias("value")),
        lambda entry, position: struct(
            entry["name"].alias("name"), position.alias("position"), entry.alias("pair")
        ),
    )

    def keep_last_per_name(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: entry["name"].isNotNull()
            & ~entry["name"].eqNullSafe(get(sorted_entries, index + 1)["name"]),
        )

    return let(sort_array(indexed_entries), keep_last_per_name)["pair"]

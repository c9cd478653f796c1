"""Column expressions for OAI-PMH set membership and hierarchy.

Set names are matched exactly. Null arrays and null elements never match. Hierarchy levels are
colon-separated: `type:book:rare` is a descendant of both `type:book` and `type`.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_list(names: Iterable[str]) -> Column:
    """Build an array literal of set names."""
    return F.lit(list(names)).cast("array<string>")


def contained_in(sets: Column, listed: Column) -> Column:
    """Check whether `sets` is a subset of `listed`. An empty array counts as a subset."""
    return listed.isNotNull() & F.forall(
        sets, lambda name: F.coalesce(F.array_contains(listed, name), F.lit(False))
    )


def contains_all(sets: Column, listed: Column) -> Column:
    """Check whether `sets` contains every element of `listed`."""
    return contained_in(listed, sets)


def overlaps(sets: Column, listed: Column) -> Column:
    """Check whether `sets` contains at least one element of `listed`."""
    return F.arrays_overlap(sets, listed)


def in_set_hierarchy(sets: Column, name: str) -> Column:
    """Check whether `sets` contains `name` or a descendant, matching how repositories filter."""
    return F.exists(
        sets, lambda setspec: (setspec == name) | setspec.startswith(name + ":")
    )


def with_ancestors(sets: Column) -> Column:
    """Return a record's sets and all their ancestors, deduplicated.

    Exploding this array allows hierarchical set membership to be tested with an equi-join.
    """

    def expand_hierarchy(name: Column) -> Column:
        colon = F.lit(":")
        depth = F.octet_length(name) - F.octet_length(F.replace(name, colon)) + 1
        return F.transform(
            F.array_repeat(name, depth),
            lambda setspec, i: F.call_function(
                "substring_index", setspec, colon, i + 1
            ),
        )

    return F.array_distinct(
        F.flatten(F.transform(F.array_compact(sets), expand_hierarchy))
    )

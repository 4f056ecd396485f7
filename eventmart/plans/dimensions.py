"""Look up the dimension members that a load references and assign surrogate keys to new ones.

Facts are joined to these members only, rather than the full dimension, which keeps small loads cheap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.model import ACTIONS, USERS, Dimension
from eventmart.operators import keys, star
from eventmart.plans import key_cursors
from eventmart.session import run_concurrently
from eventmart.sources.scratch import materialize_apart
from eventmart.sources.warehouse import Folder, Load


@dataclass(frozen=True)
class ReferencedMembers:
    """Dimension members referenced by events: existing (``known``) and new (``unseen``, with newly assigned keys)."""

    dimension: Dimension
    known: DataFrame
    unseen: DataFrame
    unseen_count: int

    def stored(self, load: Load, new_folders: list[Folder]) -> DataFrame:
        """Return the union of the existing members and the new members already written to ``new_folders``."""
        table = self.dimension.table
        return self.known.select(*table.columns).union(
            load.read_folders(table, new_folders)
        )


def find_referenced_members(
    load: Load,
    events: DataFrame,
    dimensions: tuple[Dimension, ...] = (USERS, ACTIONS),
    earliest: tuple[str, ...] = (),
) -> list[ReferencedMembers]:
    """Look up the events' members in each dimension, with the per-member minimum of each ``earliest`` column."""
    business_keys = [dimension.business_key for dimension in dimensions]
    member_keys = star.lookup_member_keys(
        events,
        {dimension: load.read(dimension.table) for dimension in dimensions},
        earliest,
    )
    count_exprs = {
        business_key: F.count_if((F.col("dimension") == business_key) & F.isnull("key"))
        for business_key in business_keys
    }
    materialize_members = partial(
        materialize_apart,
        member_keys,
        "members",
        "dimension",
        business_keys,
        **count_exprs,
    )
    (members_per_dimension, new_counts), _ = run_concurrently(
        load.spark, materialize_members, partial(key_cursors.remember_highest, load)
    )

    referenced = []
    for dimension, business_key, members in zip(
        dimensions, business_keys, members_per_dimension
    ):
        key = dimension.key
        members = members.withColumnsRenamed({"name": business_key, "key": key})
        new_members = keys.assign_surrogate_keys(
            members.filter(F.isnull(key)), business_key, key, load.cursors[key]
        )
        referenced.append(
            ReferencedMembers(
                dimension,
                members.filter(F.isnotnull(key)),
                new_members,
                new_counts[business_key],
            )
        )
    return referenced

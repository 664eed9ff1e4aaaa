"""Skew-aware join of group-level results to member rows, where one group may contain much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from duecourse.operators.rows import join_totals
from duecourse.storage.scratch import materialize

# A group is hot if it has more than 1 / MAX_HOT_GROUPS of all members, so there are always fewer hot groups than this.
MAX_HOT_GROUPS = 4096


def skew_join_groups(
    members: DataFrame, groups: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Join ``members`` to ``groups``, which has one narrow row per ``key`` with its member count in ``size_col``.

    Hot groups are broadcast, so only the members of other groups are shuffled. Adaptive query execution (AQE) is not
    enough here: it detects skew by compressed size, and duplicates compress to almost nothing. Both inputs are read
    more than once.
    """
    is_hot = col(size_col) > members.count() // MAX_HOT_GROUPS
    hot_groups = broadcast(
        materialize(groups.filter(is_hot).repartition(1), "hot-groups")
    )
    non_skewed_rows = join_totals(
        members.join(hot_groups, key, "left_anti"), groups.filter(~is_hot), key
    )
    return members.join(hot_groups, key).unionByName(non_skewed_rows)

"""A join that very frequent keys don't pile up in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No more keys than this can each match more than the same fraction of all rows, so a table of them stays small.
BUSIEST = 10_000


def join_frequent(rows: DataFrame, found: DataFrame, key: str, matches: str, how: str = "inner") -> DataFrame:
    """Join `rows` with `found` by `key`, unique in `found`, whose column `matches` counts the rows of each key.

    Keys with very many rows go to the rows by broadcast; only the others are
    shuffled. `how` is inner or left. The result has the columns of `rows` and
    those of `found` but `matches`. Both sides are read twice, so save them first.
    """
    total = found.agg(F.sum(matches)).first()[0] or 0
    busy = F.col(matches) > max(1_000, total // BUSIEST)
    frequent, others = F.broadcast(found.where(busy).drop(matches)), found.where(~busy).drop(matches)
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(others, key, how))

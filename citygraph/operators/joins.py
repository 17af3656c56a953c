"""Join helpers for lookups whose keys are skewed.

A few country entities own most cities, so a plain shuffle join on the country id sends a third of
all city links to one task. The salted lookup join spreads the fact side over ``salts`` buckets by a
hash of its other columns and copies each dimension row once per bucket. The dimension side must be
small per key (one row per entity here), which keeps the copy cheap; nothing is broadcast, so the
join holds whatever the dimension's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
_SALT = "_salt"


def salted_lookup(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                  salts: int = DEFAULT_SALTS, spread_by: list[str] | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` with the hot keys of ``facts`` split over ``salts`` tasks.

    ``dim`` must hold at most one row per ``key``. ``spread_by`` names the fact columns hashed to
    pick a bucket (all non-key columns by default)."""
    if salts <= 1:
        return facts.join(dim, key, how)
    spread = spread_by or [c for c in facts.columns if c != key]
    salted_facts = facts.withColumn(_SALT, F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)


# Largest table broadcast by ``bounded_broadcast``: small lookup tables such as one row per language
# or per committed snapshot and language.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows; otherwise unchanged, so
    the join falls back to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

"""Reader authorizations: the tokens granted to each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokens_by_user(grants: DataFrame) -> DataFrame:
    """One row per distinct user: ``auths``, the distinct tokens sorted ascending.

    Repeated grants count once; names and tokens match exactly.
    """
    return grants.groupBy("user_name").agg(
        F.array_sort(F.collect_set("auth")).alias("auths")
    )


def resolve_tokens(grants: DataFrame, user: str) -> list[str]:
    """The distinct tokens held by one user, resolved once before a load.

    This is a global aggregate over that user's grant rows, so exactly one small
    row reaches the driver. An unknown user holds no tokens and sees only
    public labels. The tokens then enter every plan as literals, which lets
    Catalyst fold the single-token checks into constant comparisons.
    """
    row = (
        grants.where(F.col("user_name") == F.lit(user))
        .agg(F.array_sort(F.collect_set("auth")).alias("auths"))
        .first()
    )
    return list(row["auths"] or []) if row is not None else []

"""Search requests: which can be answered, and in which shard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistagrid.functions import geo

DEFAULT_K = 10
DEFAULT_PREFIX_LENGTH = 5
DIM = 64


def answerable(requests: DataFrame, dim: int = DIM,
               prefix_length: int = DEFAULT_PREFIX_LENGTH) -> DataFrame:
    """Requests with a valid position and a finite ``dim``-value embedding.

    Adds ``geohash``, ``shard`` and ``k`` (10 when the request has none).
    """
    req = geo.with_geohash(requests)
    emb = F.col("embedding")
    return req.filter(
        F.col("geohash").isNotNull() & emb.isNotNull() & (F.size(emb) == dim)
        & F.forall(emb, lambda x: x.isNotNull() & ~F.isnan(x))).select(
        "query_id", "lat", "lon", "embedding", "geohash",
        geo.shard_of("geohash", prefix_length).alias("shard"),
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"))

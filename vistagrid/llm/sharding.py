"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns; each claims the first slot in its order that is
still free (Eisenbud et al., "Maglev", NSDI 2016). Shards so hold equally many
slots within one, and adding or removing a shard moves few documents besides
those that must move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime far above the number of shards.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot."""
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1))
    owners, tries, claimed = [-1] * slots, [0] * len(shards), 0
    while claimed < slots:
        for shard, (first, step) in enumerate(orders):
            if claimed == slots:
                break
            while owners[slot := (first + tries[shard] * step) % slots] >= 0:
                tries[shard] += 1
            owners[slot] = shard
            claimed += 1
    return owners


def assign_to_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``shard``, replacing a column of that name.

    The id decides, so all rows with one id share a shard; documents without an
    id are placed by their text. The table is broadcast: it has ``slots`` rows
    whatever the number of documents, which are not shuffled.
    """
    owners = ",".join(shards[i] for i in lookup_table(shards, slots))
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_shard"))
    key = F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    rows = docs.drop("shard").withColumn("_at", F.pmod(key, F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), F.col("_at") == F.col("_slot")).drop("_at", "_slot").withColumnRenamed(
        "_shard", "shard")

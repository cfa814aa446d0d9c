"""Find benchmark questions in training text, also with other numbers or names.

Both sides are reduced to templates: numbers, units after a number, and
capitalised words within a sentence become typed placeholders; all other words
stay, in lower case. Documents and questions with a common template share the
hashes of its windows, which an equality join finds. A window that would be
little but placeholders keeps its words instead. Windows with names are also
compared with the names as plain words, so that a copy is found whatever its
case. A question shorter than a
window is one window of its own length.

What the placeholders stand for is compared afterwards. In a copy with changed
parameters every value of the question is replaced by one and the same value
throughout, so windows that replace a value differently do not count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from vistagrid.llm.hashing import as_bytes, running_hash, span_hash, window_hashes
from vistagrid.session import cut_lineage

#: Words per window, and the least number of them that are no placeholders in a template.
WIDTH = 8
LEAST_WORDS = 4
#: Part of a question's words that must be found.
COVERAGE = 0.5
#: Largest number of question windows that is broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Bits of a hash by which windows that no question has are left out before the join.
FILTER_BITS = 24

#: Units of measurement that become placeholders after a number.
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    kilometre kilometres g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
    l ml liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days
    week weeks month months year years dollar dollars cent cents euro euros percent degree degrees kmh mph
""".split()

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_WORD = _DIGIT | _UPPER
_WORD[97:123] = True
_WORD[128:] = True
_POINT = np.isin(np.arange(256), list(b".,"))
_STOP = np.isin(np.arange(256), list(b".!?:\n"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)
_FILTER = np.uint64((1 << FILTER_BITS) - 1)


def _plain_hashes(words: list[str]) -> np.ndarray:
    data = as_bytes(" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return np.sort(span_hash(running_hash(data), ends - [len(w) for w in words], ends))


_UNIT_HASHES = _plain_hashes(UNITS)


def _lowered(data: np.ndarray) -> np.ndarray:
    """The bytes of a text in lower case, at the same places."""
    if (data >= 128).any():
        lower = as_bytes(data.tobytes().decode("utf-8", "replace").lower())
        if len(lower) == len(data):
            return lower
    return _LOWER[data]


def template(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Template symbol of every word, and the value behind each placeholder (0 for plain words)."""
    data = as_bytes(text)
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _WORD[data]
    if len(data) > 2:
        digit = _DIGIT[data]
        word[2:-2] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    values = span_hash(running_hash(_lowered(data)), starts, ends)
    if not len(starts):
        return values, values
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    first = np.ones(len(starts), dtype=bool)
    first[1:] = stops[starts[1:]] > stops[ends[:-1]]
    number = _DIGIT[data[starts]]
    unit = np.zeros(len(starts), dtype=bool)
    after = np.flatnonzero(number[:-1]) + 1
    at = np.searchsorted(_UNIT_HASHES, values[after]).clip(max=len(_UNIT_HASHES) - 1)
    unit[after] = _UNIT_HASHES[at] == values[after]
    name = _UPPER[data[starts]] & ~first & ~unit
    symbols = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    return symbols, np.where(number | unit | name, values, np.uint64(0))


def _windows(widths: list[int] | None, wanted: np.ndarray | None):
    """Arrow function: hash, position, width and placeholder values of each text's windows.

    Without ``widths``, windows are as wide as the text, up to ``WIDTH``. Only
    hashes that may be among ``wanted`` are returned, if given.
    """
    def readings(symbols, slots, width):
        """Hashes of all windows, where to use them, and the values behind their placeholders."""
        def counted(flags):
            total = np.concatenate(([0], np.cumsum(flags)))
            return total[width:] - total[:-width]
        name = symbols == _NAME
        words = np.where(slots != 0, slots, symbols)
        if name.any():
            yield window_hashes(symbols, width), (counted(name) > 0) & (counted(slots == 0) >= LEAST_WORDS), slots
            symbols, slots = np.where(name, words, symbols), np.where(name, np.uint64(0), slots)
        # From here on, only digits and lower-case words decide, which every copy has in common.
        typed = counted(slots == 0) >= LEAST_WORDS
        yield window_hashes(symbols, width), typed, slots
        if not typed.all():
            yield window_hashes(words, width), ~typed, np.zeros_like(slots)

    def of(text, seen):
        symbols, slots = template(text)
        found = []
        for width in widths or [min(WIDTH, len(symbols))]:
            if not 0 < width <= len(symbols):
                continue
            for hashes, use, values in readings(symbols, slots, width):
                if seen is not None:
                    use = use & seen[hashes & _FILTER]
                at = np.flatnonzero(use)
                if len(at):
                    found.append((hashes[at], at, width, values))
        return found

    def run(batches):
        seen = None
        if wanted is not None:
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[wanted & _FILTER] = True
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [(i, *f) for i, t in enumerate(part.column(1)) for f in of(t.as_py(), seen)]
                if not found:
                    continue
                sizes = [len(at) for _, _, at, _, _ in found]
                values, lengths = [], []
                for _, _, at, width, slots in found:
                    rows = slots[at[:, None] + np.arange(width)]
                    filled = rows.any(axis=1)
                    values.append(rows[filled].ravel())
                    lengths.append(filled * width)
                offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat([f[0] for f in found], sizes))),
                     pa.array(np.concatenate([f[1] for f in found]).view(np.int64)),
                     pa.array(np.concatenate([f[2] for f in found]).astype(np.int32)),
                     pa.array(np.repeat([f[3] for f in found], sizes).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64)))],
                    names=["id", "hash", "at", "width", "slots"])
    return run


def _template_windows(table: DataFrame, id_col: str, text_col: str, widths: list[int] | None = None,
                      wanted: np.ndarray | None = None) -> DataFrame:
    rows = table.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_windows(widths, wanted), StructType([
        StructField("id", rows.schema["id"].dataType), StructField("hash", LongType()),
        StructField("at", IntegerType()), StructField("width", IntegerType()),
        StructField("slots", ArrayType(LongType()))]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       coverage: float = COVERAGE) -> DataFrame:
    """Documents that contain benchmark questions.

    Returns a row per document and question: ``id_col``, ``item_col``,
    ``coverage`` (part of the question's words found in the document, at least
    ``coverage``) and ``exact`` (true if all numbers, units and names found are
    those of the question). Case does not matter. Questions of fewer than eight words must be found whole.
    Null texts and texts without words match nothing. Repeated rows count as one document or question. Other
    columns are ignored.
    """
    asked = cut_lineage(_template_windows(benchmark, item_col, item_text_col).select(
        F.col("id").alias("item"), "hash", F.col("at").alias("item_at"), "width", F.col("slots").alias("item_slots")).distinct())
    lengths = asked.groupBy("item").agg(F.max(F.col("item_at") + F.col("width")).alias("n_words"))
    widths = [r["width"] for r in asked.select("width").distinct().collect()]
    wanted = None
    if asked.count() <= BROADCAST_WINDOWS:
        wanted = np.asarray(asked.select("hash").distinct().toArrow().column("hash")).view(np.uint64)
        asked = F.broadcast(asked)
    hits = cut_lineage(_template_windows(docs, id_col, text_col, widths or [WIDTH], wanted).drop("width").join(
        asked, "hash").select(
        "id", "item", "item_at", "width", (F.col("at") - F.col("item_at")).alias("shift"), "slots", "item_slots").distinct())

    # One occurrence of a question in a document keeps its distance, up to inserted words.
    values = hits.filter(F.size("slots") > 0).select(
        "id", "item", "shift", "item_at", F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).filter(
        "s.item_slots <> 0")
    usual = values.groupBy("id", "item", "shift", "s.item_slots", "s.slots").agg(F.count("*").alias("n")).groupBy(
        "id", "item", "shift", "item_slots").agg(F.max(F.struct("n", "slots"))["slots"].alias("usual"))
    odd = values.select("id", "item", "shift", "item_at", "s.item_slots", "s.slots").join(
        usual, ["id", "item", "shift", "item_slots"]).groupBy("id", "item", "shift", "item_at").agg(
        F.bool_or(F.col("slots") != F.col("usual")).alias("odd"),
        F.bool_or(F.col("slots") != F.col("item_slots")).alias("changed"))
    kept = hits.join(odd, ["id", "item", "shift", "item_at"], "left").filter("odd is null or not odd")
    words = kept.select("id", "item", F.coalesce("changed", F.lit(False)).alias("changed"),
                        F.explode(F.sequence(F.col("item_at"), F.col("item_at") + F.col("width") - 1)).alias("word"))
    found = words.groupBy("id", "item").agg(F.count_distinct("word").alias("n"), F.bool_or("changed").alias("changed"))
    return found.join(lengths, "item").withColumn("coverage", F.col("n") / F.col("n_words")).filter(
        F.col("coverage") >= coverage).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", (~F.col("changed")).alias("exact"))

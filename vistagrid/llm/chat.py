r"""Format conversations for training and read them back.

A template states how a turn is marked, which turn may follow which, and which
roles are learned. A finite-state machine walks through each conversation's
turns, checks their order, and emits text segments, each with a flag that says
whether the loss covers it.

Texts must not be able to imitate the marks. The characters that marks begin
with are written as escape sequences inside texts (``\`` as ``\\``, ``#`` as
``\h``, ``<`` as ``\l``), so marks only occur where the template puts them, and
reading reverses this exactly.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, roles under the loss, and the roles that may follow each role."""

    before: str = "### {role}: "
    after: str = " </turn>\n"
    learned: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


_ESCAPES = {"\\": "\\\\", "#": "\\h", "<": "\\l", ":": "\\c"}
_PLAIN = {v: k for k, v in _ESCAPES.items()}


def escape(text: str, marks: str = "\\#<") -> str:
    """Write the characters that marks are made of as escape sequences."""
    for mark in marks:
        text = text.replace(mark, _ESCAPES[mark])
    return text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\[\\hlc]", lambda m: _PLAIN[m[0]], text) if "\\" in text else text


_SEGMENTS = ArrayType(StructType([StructField("text", StringType()), StructField("loss", BooleanType())]))


def _sorted_turns(turns: DataFrame, *order: str) -> DataFrame:
    """Whole conversations per partition, turn after turn; they stream through a task."""
    return turns.repartition("conv").sortWithinPartitions("conv", *order)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn as text segments with loss flags.

    Returns one row per input row: ``conv_col``, ``position`` (from 0),
    ``segments`` (array of ``text`` and ``loss``) and ``in_order`` (false from
    the first turn on that the template does not allow; such turns are formatted
    all the same). A conversation's turns go by ``turn_col``, null first; turns
    with the same number by role and text. Null texts and roles count as empty.
    Rows with a null id form one conversation. Other columns are ignored.
    """
    def run(batches):
        conv, position, state, valid = object(), 0, None, True
        for batch in batches:
            out = {"conv": batch.column(0), "position": [], "segments": [], "in_order": []}
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if key != conv:
                    conv, position, state, valid = key, 0, None, True
                valid = valid and role in template.follows.get(state, ())
                before, after = template.before.format(role=escape(role, "\\#<:")), template.after
                out["position"].append(position)
                out["segments"].append([{"text": before, "loss": False},
                                        {"text": escape(text), "loss": role in template.learned},
                                        {"text": after, "loss": False}])
                out["in_order"].append(valid)
                position, state = position + 1, role
            yield pa.RecordBatch.from_arrays([
                out["conv"], pa.array(out["position"], pa.int64()),
                pa.array(out["segments"], pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
                pa.array(out["in_order"], pa.bool_())], names=list(out))

    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return _sorted_turns(rows, "turn", "role", "text").mapInArrow(run, StructType([
        StructField("conv", rows.schema["conv"].dataType), StructField("position", LongType()),
        StructField("segments", _SEGMENTS), StructField("in_order", BooleanType())])).withColumnRenamed(
        "conv", conv_col)


def read_turns(segments: list[dict], template: ChatTemplate) -> list[tuple[str, str]]:
    """Role and text of the turns in formatted segments, told by the marks alone."""
    opening, closing = (re.escape(p) for p in template.before.split("{role}"))
    pattern = re.compile(f"{opening}([^#<:]*){closing}([^#<]*){re.escape(template.after)}")
    written, at, turns = "".join(s["text"] for s in segments), 0, []
    while at < len(written):
        found = pattern.match(written, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def digest_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate(),
                         conv_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and summarise each.

    Returns one row per conversation: ``conv_col``, ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss, unescaped),
    ``formatted_chars`` and ``in_order``. Turns stream through the digests, so
    long conversations need no more memory.
    """
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(batches):
        conv, state = None, None

        def row():
            n, turns, chars, loss, size, valid = state
            return [conv, n, turns.hexdigest(), chars, loss.hexdigest(), size, valid]
        for batch in batches:
            done = []
            for key, segments, valid in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if state is None or key != conv:
                    if state:
                        done.append(row())
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                for role, text in read_turns(segments, template):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                under_loss = unescape("".join(s["text"] for s in segments if s["loss"]))
                state[2] += len(under_loss)
                state[3].update(under_loss.encode())
                state[4] += sum(len(s["text"]) for s in segments)
                state[5] = state[5] and valid
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema=shape)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], schema=shape)

    rows = formatted.select(F.col(conv_col).alias("conv"), "position", "segments", "in_order")
    result = StructType([StructField("conv", rows.schema["conv"].dataType), StructField("n_turns", LongType()),
                         StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()),
                         StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType()),
                         StructField("in_order", BooleanType())])
    from pyspark.sql.pandas.types import to_arrow_schema
    shape = to_arrow_schema(result)
    return _sorted_turns(rows, "position").mapInArrow(run, result).withColumnRenamed("conv", conv_col)

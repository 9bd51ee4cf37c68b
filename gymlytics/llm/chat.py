"""Chat formatting: records of many layouts become turns, turns become one marked text.

A record is JSON. The names of all its nested fields are hashed, and the hash selects a
declared mapping that says where roles and texts stand. Turns are then written as

    ### role: text </turn>

with a backslash before every backslash and control string inside roles and texts, so the
result can be read back exactly. The loss mask covers the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where turns stand in a record: a list of (role, text), for every element of `each` if given.

    A role starting with "=" is fixed; other entries are field paths.
    """

    fields: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    each: str = ""


LAYOUTS = (
    Layout(("role", "text"), (("role", "text"),)),
    Layout(("role", "content"), (("role", "content"),)),
    Layout(("from", "value"), (("from", "value"),)),
    Layout(("message.role", "message.content"), (("message.role", "message.content"),)),
    Layout(("prompt", "completion"), (("=user", "prompt"), ("=assistant", "completion"))),
    Layout(("prompt", "response"), (("=user", "prompt"), ("=assistant", "response"))),
    Layout(("instruction", "output"), (("=user", "instruction"), ("=assistant", "output"))),
    Layout(("instruction", "input", "output"), (("=system", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    Layout(("messages[].role", "messages[].content"), (("role", "content"),), "messages"),
    Layout(("conversations[].from", "conversations[].value"), (("from", "value"),), "conversations"),
)
# Role names of layouts with "from" fields.
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all nested fields that hold no further fields."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(layout.fields): layout for layout in LAYOUTS}


def _at(record, path: str) -> str:
    for name in path.split("."):
        record = record[name]
    return "" if record is None else record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)


def turns_of(text: str | None) -> list[tuple[str, str]]:
    """(role, text) of each turn; a record of no known layout is one turn of role "unmapped"."""
    try:
        record = json.loads(text or "{}")
    except ValueError:
        return [("unmapped", text)]
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if layout is None:
        return [("unmapped", text)] if text else []
    named = (lambda r: ROLES.get(r, r)) if "from" in layout.turns[0][0] else (lambda r: r)
    return [(role[1:] if role[0] == "=" else named(_at(part, role)), _at(part, place))
            for part in (record[layout.each] if layout.each else [record]) for role, place in layout.turns]


def canonical_turns(records: DataFrame, conversation: str = "conv_id", order: str = "turn", record: str = "record") -> DataFrame:
    """conv_id, turn, part, role, text: the turns of all records, whatever their layout.

    A record may hold one turn or a whole conversation. Null texts and roles count as empty, a
    null record has no turns, and repeated records give repeated turns. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(c, t, i, *turn) for c, t, r in zip(*(x.to_pylist() for x in batch.columns)) for i, turn in enumerate(turns_of(r))]
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["conv_id", "turn", "part", "role", "text"])

    return (records.select(F.col(conversation).cast("long"), F.col(order).cast("long"), F.col(record))
            .mapInArrow(run, "conv_id long, turn long, part long, role string, text string"))


def _escaped(text: str) -> Column:
    return F.regexp_replace(text, r"(\\|###|</turn>|:)", r"\\$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """turns with `formatted`, and loss_start and loss_end in it (equal where nothing is learned).

    A conversation's formatted text is that of its turns in order of turn and part. Turns stay
    rows of their own, so a conversation of any length fits.
    """
    head = F.concat(F.lit("### "), _escaped("role"), F.lit(": "))
    learned = F.col("role") == "assistant"
    start = F.length("_head")
    return (turns.withColumns({"_head": head, "_body": _escaped("text")})
            .withColumns({"formatted": F.concat("_head", "_body", F.lit(" </turn>\n")), "loss_start": start,
                          "loss_end": start + F.when(learned, F.length("_body")).otherwise(0)}).drop("_head", "_body"))


TURN = re.compile(r"### ((?:[^\\:]+|\\.)*): ((?:[^\\<]+|\\.|<(?!/turn>))*) </turn>\n", re.S)


def plain(text: str) -> str:
    """A role or text without its escapes."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations come one after the other, each in order; only sums and hashes are kept."""
    current, state = object(), None
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row() -> dict:
        n, turns, loss_chars, loss, chars = state
        return dict(zip(names, (current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))

    schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                done += [row()] if state else []
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for turn in TURN.finditer(formatted):
                state[0] += 1
                state[1].update(f"{plain(turn[1])}\n{plain(turn[2])}\n".encode())
            learned = plain(formatted[start:end])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist([row()] if state else [], schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation the figures of its formatted text: turns, characters and hashes."""
    order = ["conv_id", "turn", "part", "formatted"]
    return (formatted.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long"))

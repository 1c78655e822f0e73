"""Formatting of chat records with different layouts as one training text.

The layout of a JSON record is told by its fingerprint, a digest of those of its
nested field paths that a mapping uses, which selects a mapping to turns. The text marks each turn with
control strings; where a turn itself holds one, a backslash is put into it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field paths of known layouts, [] for list items and [0] for an empty list, and how they become turns:
# either (list, role field, text field, names of roles) or pairs of a role and its field.
# A record with the fields of several layouts has the first of them.
LAYOUTS = [
    (("messages[].content", "messages[].role"), ("messages", "role", "content", {})),
    (("conversations[].from", "conversations[].value"), ("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    (("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    (("completion", "prompt"), (("user", "prompt"), ("assistant", "completion"))),
    (("input", "instruction", "output"), (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    (("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    (("messages[0]",), ("messages", "role", "content", {})),
    (("conversations[0]",), ("conversations", "from", "value", {})),
]
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
CONTROL = re.compile(r"([\[<])(\\*)(?=/?(?:INST\]|s>|TURN[ \]]))")
ESCAPED = re.compile(r"([\[<])\\(\\*)(?=/?(?:INST\]|s>|TURN[ \]]))")
TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|\[TURN (\d+)\](.*?)\[/TURN\]", re.S)


def paths(value: object, at: str = "") -> Iterator[str]:
    """Paths of all plain values in a record; an empty object counts as one, and so does an empty list, marked [0]."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            yield from paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from paths(inner, at + "[]")
    else:
        yield f"{at}[0]" if value == [] else at


def fingerprint(found: Iterable[str]) -> str:
    return sha256("\n".join(sorted(set(found))).encode()).hexdigest()


USED = sorted({path for fields, _ in LAYOUTS for path in fields})
MAPPINGS = {fingerprint(some): mapping for n in range(len(USED) + 1) for some in combinations(USED, n)
            for fields, mapping in reversed(LAYOUTS) if set(fields) <= set(some)}


def turns(record: object) -> list[tuple[str, str]] | None:
    """Role and text of each turn, or None if the layout is unknown or a role or text has parts of its own."""
    mapping = MAPPINGS.get(fingerprint(set(USED).intersection(paths(record))))
    if mapping is None:
        return None
    if isinstance(mapping[0], tuple):
        found, names = [(role, record[field]) for role, field in mapping], {}
    else:
        items, role, text, names = mapping
        if not all(isinstance(x, dict) for x in record[items]):
            return None
        found = [(x.get(role), x.get(text)) for x in record[items]]
    if any(x and isinstance(x, (dict, list)) for turn in found for x in turn):
        return None
    found = [(str(role or ""), str(text or "")) for role, text in found]
    return [(names.get(role, role), text) for role, text in found]


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def formatted(found: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the spans of it that count for the loss: what assistants say."""
    parts, spans, at = [], [], 0
    for role, text in found:
        begin, end = MARKS.get(role, (f"[TURN {len(escape(role))}]{escape(role)}", "[/TURN]"))
        text = escape(text)
        if role == "assistant":
            spans.append((at + len(begin), at + len(begin) + len(text)))
        parts += begin, text, end
        at += len(begin) + len(text) + len(end)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from a training text."""
    found = []
    for turn in TURN.finditer(text):
        user, assistant, size, other = turn.groups()
        if size is not None:
            found.append((unescape(other[:int(size)]), unescape(other[int(size):])))
        else:
            found.append(("user", unescape(user)) if user is not None else ("assistant", unescape(assistant)))
    return found


SPAN = T.StructType().add("begin", "long").add("end", "long")


@F.arrow_udf(T.StructType().add("text", "string").add("loss", T.ArrayType(SPAN)))
def format_chat(records: pa.Array) -> pa.Array:
    """Training text and loss spans (code points) of JSON chat records.

    Null where a record is null, is not JSON or has a layout that no mapping
    knows. Null texts and roles count as empty.
    """
    found = []
    for record in records.to_pylist():
        try:
            own = turns(json.loads(record or "null"))
        except ValueError:
            own = None
        if own is None:
            found.append(None)
        else:
            text, spans = formatted(own)
            found.append({"text": text, "loss": [{"begin": a, "end": b} for a, b in spans]})
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    return pa.array(found, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))


@F.arrow_udf(T.StructType().add("n_turns", "long").add("turns_sha256", "string").add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long"))
def _read_back(chats: pa.Array) -> pa.Array:
    rows = []
    for chat in chats.to_pylist():
        text = chat["text"]
        own = read_turns(text)
        loss = "".join(unescape(text[x["begin"]:x["end"]]) for x in chat["loss"])
        every = "".join(f"{role}\n{said}\n" for role, said in own)
        rows.append((len(own), sha256(every.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                      ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_records(conversations: DataFrame) -> DataFrame:
    """One JSON record with a list of messages per conversation, from rows by turn; equal turns go by role, then text."""
    text = lambda name: F.coalesce(name, F.lit(""))
    said = F.sort_array(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("content"))))
    messages = F.transform(said, lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    return conversations.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of turns and loss texts, read back from the formatted conversations."""
    chats = conversation_records(conversations).select("conv_id", format_chat("record").alias("chat"))
    return chats.select("conv_id", _read_back("chat").alias("found")).select("conv_id", "found.*")

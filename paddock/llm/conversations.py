"""Chat conversations as training sequences that share their common beginnings.

Conversations with the same initial turns form a prefix tree. Its turns are written depth first,
each once, as token ids with position ids that continue the parent turn's, and with the
intervals of earlier tokens (the ancestors') that a turn may attend to besides its own. Sorting
conversations by the fingerprints of their turns puts those with a common beginning next to each
other, so trees are built in one pass over range-partitioned rows; a beginning that very many
conversations share is simply written once in each of several trees.

Template: ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new line. In texts and
roles, ``<|`` gets a backslash in between (and ``<\\|`` another one), so that no text can pass for
a mark, and reading back takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LINE_IN_ROLE = "<|line|>"
TURN_END = "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

RANGE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
TREE = pa.schema([
    ("ids", pa.list_(pa.int32())),
    ("position_ids", pa.list_(pa.int32())),
    ("loss", pa.list_(RANGE)),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", pa.list_(RANGE))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
])
TREE_COLUMNS = (
    "ids array<int>, position_ids array<int>, loss array<struct<start:int,end:int>>, "
    "turns array<struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:long,last_turn:int>>"
)


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


class _Tree:
    """A prefix tree under construction; ``path`` holds the turns of the latest conversation."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.loss: list[tuple[int, int]] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.path.append((turn, self._write(*turn)))
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def _write(self, role: str, text: str) -> int:
        start, position, ancestors = len(self.ids), 0, []
        if self.path:
            parent = self.turns[self.path[-1][1]]
            position = self.positions[parent["end"] - 1] + 1
            ancestors = [*parent["ancestors"], {"start": parent["start"], "end": parent["end"]}]
            if len(ancestors) > 1 and ancestors[-2]["end"] == parent["start"]:
                ancestors[-2:] = [{"start": ancestors[-2]["start"], "end": parent["end"]}]
        head = f"<|im_start|>{escaped(role)}".replace("\n", LINE_IN_ROLE) + "\n"
        for part, learned in ((head, False), (escaped(text), role == "assistant"), (TURN_END, False)):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            if learned and ids:
                self.loss.append({"start": len(self.ids), "end": len(self.ids) + len(ids)})
            self.ids += ids
        self.positions += range(position, position + len(self.ids) - start)
        self.turns.append({"start": start, "end": len(self.ids), "ancestors": ancestors})
        return len(self.turns) - 1

    def row(self) -> dict:
        return {"ids": self.ids, "position_ids": self.positions, "loss": self.loss, "turns": self.turns,
                "conversations": self.conversations}


def conversation_trees(
    conversations: DataFrame, tokenizer_file: str, max_tokens: int = 65_536, max_conversations: int = 4096
) -> DataFrame:
    """One row per tree: ``ids``, ``position_ids``, ``loss`` (the token ranges of assistant
    texts), ``turns`` (token range and ancestors' ranges) and ``conversations`` (conv_id and
    index of the last turn).

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn. Turns go by ``turn``,
    NULL first, ties by role and text; repeated rows are turns of their own; a NULL role or text
    is empty. Another tree is begun once one has ``max_tokens`` tokens or ``max_conversations``,
    so a tree is that large at most, or as long as one conversation more.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tree = _tokenizer(tokenizer_file), None
        for batch in batches:
            for conv_id, rows in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
                turns = [(row["role"], row["text"]) for row in rows.as_py()]
                if tree and (tree.path[0][0] != turns[0] or len(tree.ids) >= max_tokens
                             or len(tree.conversations) >= max_conversations):
                    yield pa.RecordBatch.from_pylist([tree.row()], TREE)
                    tree = None
                tree = tree or _Tree(tokenizer)
                tree.add(conv_id.as_py(), turns)
        if tree:
            yield pa.RecordBatch.from_pylist([tree.row()], TREE)

    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ))).alias("turns")
    )
    path = F.array_join(F.transform("turns", lambda t: F.hex(F.xxhash64(t["role"], t["text"]))), " ")
    return (
        whole.withColumn("path", path)
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns")
        .mapInArrow(build, TREE_COLUMNS)
    )


def read_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """The conversations in ``trees``, read back from their tokens: ``conv_id``, ``formatted``
    (the text with its marks), ``turns`` (role and text) and ``learned`` (assistant texts)."""
    return trees.mapInArrow(
        _read(tokenizer_file),
        "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>",
    )


def _read(tokenizer_file: str) -> Callable:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("learned", pa.list_(pa.string())),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for i in range(len(batch)):
                tree = batch.slice(i, 1).to_pylist()[0]
                for conversation in tree["conversations"]:
                    yield pa.RecordBatch.from_pylist([_conversation(tree, conversation, tokenizer)], schema)
    return read


def _conversation(tree: dict, conversation: dict, tokenizer: Tokenizer) -> dict:
    last = tree["turns"][conversation["last_turn"]]
    seen = [(r["start"], r["end"]) for r in [*last["ancestors"], last]]
    formatted = tokenizer.decode([t for a, b in seen for t in tree["ids"][a:b]], skip_special_tokens=False)
    learned = [
        unescaped(tokenizer.decode(tree["ids"][r["start"]:r["end"]], skip_special_tokens=False))
        for r in tree["loss"] if any(a <= r["start"] and r["end"] <= b for a, b in seen)
    ]
    turns = [
        {"role": unescaped(role.replace(LINE_IN_ROLE, "\n")), "text": unescaped(text)}
        for role, text in TURN.findall(formatted)
    ]
    return {"conv_id": conversation["conv_id"], "formatted": formatted, "turns": turns, "learned": learned}


def conversation_digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """What training would see of each conversation, read back from the trees: its turns, the
    text under the loss mask (as lengths and digests) and its length with all marks."""
    found = read_conversations(conversation_trees(conversations, tokenizer_file), tokenizer_file)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

r"""Injection-safe chat formatting, validated by round-trip parsing.

The grammar, where a control token is any ``<|name|>``::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>\n"

Roles and texts must not contain control tokens. A control token in the input is escaped as
``<\|name|>``, one that already looks escaped gets another backslash, and a line break in a role is
encoded as ``<|nl|>``. Each turn is first rendered unescaped, then escaped progressively until it
parses back to the original, so ordinary text is never modified.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.batches import BATCH_BYTES, Batches, map_batches
from tillbook.llm.documents import split_by_bloom_filter, text_or_empty

START = "<|im_start|>"
END = "<|im_end|>\n"
LINE_BREAK = "<|nl|>"
TURNS_PER_CHUNK = 1024

_CONTROL_TOKEN = re.compile(r"<(?=\|\w+\|>)")
_CONTROL_OR_ESCAPED_TOKEN = re.compile(r"<(?=\\*\|\w+\|>)")
_ESCAPED_TOKEN = re.compile(r"<\\(?=\\*\|\w+\|>)")
_AUDIT_BYTES = 256

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "stretch": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class GrammarError(ValueError):
    """Raised when a text is not a sequence of well-formed turns."""


def format_conversations(
    turns: DataFrame,
    *,
    trained_role: str = "assistant",
    turns_per_stretch: int = TURNS_PER_CHUNK,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``stretch``, ``part``, the ``formatted`` text and its ``loss_spans``: the
    ``start`` and ``end`` offsets, in code points, of each ``trained_role`` text. A typical
    conversation produces one row. A very large one is distributed across tasks in chunks of turn
    numbers (``stretch``), and a chunk is split at a turn boundary once it reaches ``part_chars``.
    Concatenate the rows in ``stretch`` and ``part`` order to reassemble it.

    A null role or text is treated as empty. Null turn numbers sort last, ties are ordered by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. A
    long turn is never split, other columns are ignored, and empty input returns no rows.
    """

    def iter_parts(sorted_rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
        chunks = groupby(sorted_rows, itemgetter("conv_id", "stretch"))
        for (conv_id, chunk_index), rows in chunks:
            source_turns = (Turn(row["role"], row["text"]) for row in rows)
            sized_turns = (
                (turn, len(START + turn.role + END) + len(turn.text))
                for turn in source_turns
            )
            for part_index, part_turns in enumerate(
                _batch_by_size(sized_turns, part_chars)
            ):
                formatted, spans = render(part_turns, trained_role)
                row = conv_id, chunk_index, part_index, formatted, spans
                yield dict(zip(_PARTS_SCHEMA.names, row)), len(formatted)

    chunk_index = _chunk_index(turns_per_stretch).alias("stretch")
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    sorted_df = (
        turns.select(F.col("conv_id").cast("long"), chunk_index, "turn", *text_cols)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )
    return _map_rows(sorted_df, "text", iter_parts, _PARTS_SCHEMA)


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and checksums to compare formatted conversations with their source or a copy.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each parsed role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans;
    and ``formatted_chars``. A digest must be computed sequentially, so a conversation's parts are
    streamed through a single task, which holds only the running digests.
    """
    sorted_df = parts.select(_PARTS_SCHEMA.names).repartition("conv_id")
    sorted_df = sorted_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("stretch"), "part"
    )
    return _map_rows(sorted_df, "formatted", _iter_audits, _AUDIT_SCHEMA)


def format_and_audit(turns: DataFrame) -> DataFrame:
    """Format and audit conversations without storing the intermediate parts.

    A single-chunk conversation is already complete and sorted within its task, so it skips the
    second shuffle.
    """
    overflow_turns = turns.where(~_chunk_index(TURNS_PER_CHUNK).eqNullSafe(0))
    multi_chunk, single_chunk = map(
        format_conversations, split_by_bloom_filter(turns, overflow_turns, "conv_id")
    )
    return audit_conversations(multi_chunk).union(
        _map_rows(single_chunk, "formatted", _iter_audits, _AUDIT_SCHEMA)
    )


def render(turns: list[Turn], trained_role: str) -> tuple[str, list[tuple[int, int]]]:
    """Return text that parses back to exactly ``turns``, and the ``trained_role`` loss spans."""
    rendered, spans, length = [], [], 0
    for turn in turns:
        escaped = _escape_turn(turn)
        rendered.append(_add_turn_markers(escaped))
        length += len(rendered[-1])
        if turn.role == trained_role:
            spans.append((length - len(END) - len(escaped.text), length - len(END)))
    formatted = "".join(rendered)
    if parse(formatted) != turns:
        raise GrammarError("turns that read back one by one do not read back together")
    return formatted, spans


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text into turns, left to right without backtracking."""
    turns, offset = [], 0
    while offset < len(formatted):
        role_end = formatted.find("\n", offset)
        if not formatted.startswith(START, offset) or role_end < 0:
            raise GrammarError(f"no turn starts at {offset}")
        role = formatted[offset + len(START) : role_end].replace(LINE_BREAK, "\n")
        control = _CONTROL_TOKEN.search(formatted, role_end)
        if (
            _CONTROL_TOKEN.search(role)
            or not control
            or not formatted.startswith(END, control.start())
        ):
            raise GrammarError(
                f"the turn at {offset} does not end at its first control string"
            )
        turns.append(
            Turn(unescape(role), unescape(formatted[role_end + 1 : control.start()]))
        )
        offset = control.start() + len(END)
    return turns


def unescape(escaped: str) -> str:
    """Reverse control token escaping to recover the original text."""
    return _ESCAPED_TOKEN.sub("<", escaped)


def _chunk_index(turns_per_stretch: int) -> Column:
    return F.call_function("div", F.col("turn"), F.lit(turns_per_stretch))


def _iter_audits(parts: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """Yield an audit row and its estimated size per conversation. ``parts`` must be sorted."""
    for conv_id, rows in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for formatted, spans in map(itemgetter("formatted", "loss_spans"), rows):
            parsed = parse(formatted)
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed)
            loss_chars += len(loss_text)
            n_chars += len(formatted)
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )
        yield dict(zip(_AUDIT_SCHEMA.names, row)), _AUDIT_BYTES


def _escape_turn(turn: Turn) -> Turn:
    """Return the minimally escaped form of a turn that round-trips through the parser."""
    for candidate in _iter_escape_candidates(turn):
        try:
            if parse(_add_turn_markers(candidate)) == [turn]:
                return candidate
        except GrammarError:
            continue
    raise GrammarError("no escaping makes a turn read back")


def _iter_escape_candidates(turn: Turn) -> Iterator[Turn]:
    yield turn
    for pattern in _CONTROL_TOKEN, _CONTROL_OR_ESCAPED_TOKEN:
        role, text = (pattern.sub(r"<\\", field) for field in turn)
        yield Turn(role.replace("\n", LINE_BREAK), text)


def _add_turn_markers(turn: Turn) -> str:
    return f"{START}{turn.role}\n{turn.text}{END}"


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _map_rows(
    df: DataFrame, text_column: str, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``func``, which maps rows to ``(row, size)`` pairs, with bounded batches in and out."""

    def process_batches(batches: Batches) -> Batches:
        sized_rows = func(row for batch in batches for row in batch.to_pylist())
        for output_rows in _batch_by_size(sized_rows, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return map_batches(df, text_column, process_batches, from_arrow_schema(schema))

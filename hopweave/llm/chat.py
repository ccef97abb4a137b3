"""Format conversations as training text with a loss mask, using columnar byte operations."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopweave.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    list_array,
    concat_ranges,
    slices_by_size,
    string_array,
    utf8_view,
)
from hopweave.llm.tables import broadcast_if_small

# A turn is laid out as five segments: turn_start, role, text_start, text, turn_end.
SEGMENTS_PER_TURN = 5
TEXT_SEGMENT = 3

_SECTION_KEY = ["conv_id", "whole", "section"]
_TURN_BYTES = "bigint(nvl(octet_length(role), 0)) + nvl(octet_length(text), 0)"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers, other reserved control strings, and the roles included in the loss.

    A control string inside a role or text is escaped with a backslash after its first character. One that already
    has backslashes there gets another, which makes escaping reversible and leaves all other text unchanged.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        if {control[0] for control in controls} & set(
            "".join(control[1:] for control in controls)
        ):
            raise ValueError(
                "No control string may hold the first character of one further on."
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("No control string may begin with another.")

    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _openings(self) -> str:
        """Return a regex, valid in Java and Python, for the first character of a control string, escaped or not."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self._controls()
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text. Nulls are treated as empty strings."""
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._openings(), r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(rf"({self._openings()})\\", r"\1", text) if "\\" in text else text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original ``(role, text)`` of each turn in a formatted conversation."""
        for turn in formatted.split(self.turn_start)[1:]:
            role, text = turn.removesuffix(self.turn_end).split(self.text_start)
            yield self.unescape(role), self.unescape(text)


def _scatter(segments: pa.Array, output: np.ndarray, starts: np.ndarray) -> None:
    """Copy segments into ``output`` at ``starts``. Works in slices, as the index takes eight bytes per byte copied."""
    data, offsets = utf8_view(segments)
    for pos in range(0, len(data), SLICE_BYTES):
        clipped = np.clip(offsets, pos, pos + SLICE_BYTES)
        output[concat_ranges(starts + (clipped - offsets)[:-1], np.diff(clipped))] = (
            data[pos : pos + SLICE_BYTES]
        )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render lists of escaped turns into one buffer and compute their loss spans."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = turns.field("role")
    texts = turns.field("text")
    markers = (template.turn_start, template.text_start, template.turn_end)
    turn_start, text_start, turn_end = (
        pa.repeat(marker, len(turns)) for marker in markers
    )
    segments = [turn_start, roles, text_start, texts, turn_end]

    n_bytes = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(n_bytes.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        _scatter(segment, output, byte_offsets[i:-1:SEGMENTS_PER_TURN])

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    loss_turns = np.flatnonzero(
        pc.is_in(roles, pa.array(template.loss_roles, roles.type))
    )
    conv_starts = np.repeat(
        char_offsets[SEGMENTS_PER_TURN * turn_offsets[:-1]], np.diff(turn_offsets)
    )[loss_turns]
    text_idx = SEGMENTS_PER_TURN * loss_turns + TEXT_SEGMENT
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[text_idx] - conv_starts,
            char_offsets[text_idx + 1] - conv_starts,
        ],
        ["start", "end"],
    )
    formatted = string_array(buffer, byte_offsets[SEGMENTS_PER_TURN * turn_offsets])
    loss_spans = list_array(spans, np.searchsorted(loss_turns, turn_offsets))
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])


def _assign_sections(
    turns: DataFrame, turns_per_row: int, bytes_per_row: int
) -> DataFrame:
    """Add a ``whole`` flag for conversations that fit in one row, and a ``section`` number that splits the rest."""
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.expr("count(*) AS n_turns"), F.expr(f"sum({_TURN_BYTES}) AS n_bytes")
    )
    oversized = sizes.filter(f"n_turns > {turns_per_row} OR n_bytes >= {bytes_per_row}")
    span = f"least({turns_per_row}, {bytes_per_row} * n_turns DIV (n_bytes + 1) + 1) AS span"
    joined = turns.join(
        broadcast_if_small(oversized.selectExpr("long_id", span)),
        F.expr("conv_id <=> long_id"),
        "left",
    )
    return joined.selectExpr(
        *turns.columns,
        "span IS NULL AS whole",
        "if(whole, 0, turn DIV span) AS section",
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
    bytes_per_row: int = 8 << 20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` as ``(conv_id, whole, section, part, text, loss_spans)``.

    ``loss_spans`` are the ``[start, end)`` code point ranges of the texts from the template's ``loss_roles``.

    A conversation with at most ``turns_per_row`` turns and fewer than ``bytes_per_row`` bytes of roles and texts
    becomes one row, flagged ``whole``, regardless of turn numbering. A longer one is partitioned across tasks into
    sections by turn number, and each section is split into parts of at most ``turns_per_row`` turns and
    ``bytes_per_row`` bytes plus one turn. Concatenating the parts by ``section`` (nulls last) and ``part``
    reconstructs the conversation; no turn is dropped or truncated.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Empty input
    produces empty output. Other columns are ignored, regardless of name.
    """

    @F.arrow_udf("text string, loss_spans array<struct<start: bigint, end: bigint>>")
    def render_udf(conversations: pa.Array) -> pa.Array:
        text_offsets = lengths_to_offsets(
            pc.binary_length(conversations.flatten().field("text")).to_numpy()
        )
        sizes = np.diff(
            text_offsets[lengths_to_offsets(conversations.value_lengths().to_numpy())]
        )
        return pa.concat_arrays(
            [
                _render_conversations(chunk, template)
                for chunk in slices_by_size(conversations, sizes)
            ]
        )

    sectioned = _assign_sections(
        turns.select("conv_id", "turn", "role", "text"), turns_per_row, bytes_per_row
    )
    turn_window = Window.partitionBy(*_SECTION_KEY).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    preceding_bytes = F.sum(F.expr(_TURN_BYTES)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    window_columns = {
        "place": F.row_number().over(turn_window) - 1,
        "before": preceding_bytes,
    }
    numbered = sectioned.fillna("", ["role", "text"]).withColumns(window_columns)
    escaped = F.struct(
        "place",
        *(template.escape(F.col(name)).alias(name) for name in ("role", "text")),
    )
    part = F.expr(
        f"place DIV {turns_per_row} + nvl(before, 0) DIV {bytes_per_row} AS part"
    )
    parts = numbered.groupBy(*_SECTION_KEY, part).agg(
        F.sort_array(F.collect_list(escaped)).alias("turns")
    )
    return parts.withColumn("formatted", render_udf("turns")).select(
        *_SECTION_KEY, "part", "formatted.*"
    )

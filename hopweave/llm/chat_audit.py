"""Checksums of formatted conversations, computed from their text and loss masks, for validation against the source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hopweave.llm.chat import ChatTemplate

AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
ROWS_PER_BATCH = 4096


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one ``AUDIT_SCHEMA`` row per conversation in the output of :func:`hopweave.llm.chat.format_chats`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Single-row conversations need no shuffle. SHA-256 is sequential,
    so the parts of a longer one are streamed through one task in order, without all being held in memory.
    """

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _audit_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, AUDIT_SCHEMA)

    multipart = formatted.where("NOT whole").repartition("conv_id")
    sorted_parts = multipart.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    schema = from_arrow_schema(AUDIT_SCHEMA)
    return sorted_parts.mapInArrow(audit_partition, schema).union(
        formatted.where("whole").mapInArrow(audit_partition, schema)
    )

"""Format conversations for training with a compiled chat template, and audit the formatted output."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from orbitscreen.llm import templates
from orbitscreen.llm.batches import CHUNK_BYTES, iter_text_chunks
from orbitscreen.runtime import get_target_parallelism

TURNS_PER_PART = 256

_PARTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_READ_BACK = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PARTS_OR_DIGESTS = _PARTS.append(pa.field("digests", pa.struct(_READ_BACK)))


class ChatTemplate:
    """A chat template with one top-level loop over ``messages``, each of which has a ``role`` and ``content``.

    The prefix, loop body and suffix are compiled separately, so any range of turns can be rendered independently.
    The ``escape`` filter inserts a backslash after the first character of each of the ``control_strings`` and
    doubles existing backslashes. ``constants``, such as special tokens, are constant-folded into the template.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, Any] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise templates.TemplateError(
                "A control string needs two characters, and may have no backslash"
            )
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in control_strings
        )
        escape_pattern = re.compile("|".join([r"\\", *control_patterns]))
        filters = {
            **templates.FILTERS,
            "escape": lambda text: escape_pattern.sub(r"\g<0>\\", text),
        }

        self._constants = dict(constants or {})
        tree = templates.fold(templates.parse(source, filters), self._constants)
        loop_indices = [
            i
            for i, node in enumerate(tree)
            if node[0] == "for" and node[2] == ("variable", "messages")
        ]
        if len(loop_indices) != 1 or templates.count_references(tree, "messages") != 1:
            raise templates.TemplateError(
                "A chat template must use 'messages' once, in an outermost loop"
            )
        prefix, (_, self._message_name, _, body), suffix = (
            tree[: loop_indices[0]],
            tree[loop_indices[0]],
            tree[loop_indices[0] + 1 :],
        )
        self._before, self._turn, self._after = map(
            templates.generate, (prefix, body, suffix)
        )

    def render_turn(
        self,
        role: str,
        content: str,
        index: int,
        turn_count: int,
        output: templates.Output,
    ) -> None:
        """Render the turn at zero-based ``index``. The first turn includes the prefix, and the last the suffix."""
        scope = dict(self._constants)
        self._before(scope, output if index == 0 else templates.Output())
        message = {"role": role, "content": content}
        loop = templates.make_loop_context(index, turn_count)
        self._turn({**scope, self._message_name: message, "loop": loop}, output)
        if loop["last"]:
            self._after(scope, output)


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


TAGGED_TURNS = ChatTemplate(
    r"""
    {%- for message in messages -%}
        {{ '<' + tag + '>' }}{{ message.role | escape }}<text>
        {%- if message.role in trained_roles -%}
            {% generation %}{{ message.content | escape }}{% endgeneration %}
        {%- else -%}
            {{ message.content | escape }}
        {%- endif -%}
        {{ '</' + tag + '>\n' }}
    {%- endfor -%}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
    constants={"tag": "turn", "trained_roles": ["assistant"]},
)
_TAGGED_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = TAGGED_TURNS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with the ``loss_spans`` to train on.

    A typical conversation produces one row with ``is_whole`` set. A long one is rendered across multiple tasks and
    split at turn boundaries into multiple rows. Read these in order of ``part``, the index of each row's first turn.
    Spans are code point offsets within their row.

    Null turn numbers sort last, and ties are ordered by role and text. Duplicate rows are all rendered. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form a single conversation.
    """
    bucketed_df = turns_df.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        "CAST(turn AS BIGINT) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"CAST(turn AS BIGINT) DIV {TURNS_PER_PART} AS stretch",
    )
    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(conv_window.orderBy(asc_nulls_last("stretch")))
    bucket_counts = bucketed_df.groupBy("conv_id", "stretch").count()
    headers_df = bucket_counts.withColumns(
        {
            "index": running_count - col("count"),
            "turn_count": F.sum("count").over(conv_window),
        }
    )
    # Each bucket of turns (``stretch``) starts with a header row that holds its offset within the conversation.
    partitioned_df = bucketed_df.unionByName(
        headers_df.drop("count").withColumn("text", lit("")), allowMissingColumns=True
    )
    partitioned_df = partitioned_df.repartition(
        get_target_parallelism(turns_df.sparkSession), "conv_id", "stretch"
    ).sortWithinPartitions(
        "conv_id", "stretch", isnull("index"), asc_nulls_last("turn"), "role", "text"
    )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, _), bucket_rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "stretch")
        ):
            header = next(bucket_rows)
            output = templates.Output()
            part_start = header["index"]
            for index, row in enumerate(bucket_rows, header["index"]):
                if output.length >= CHUNK_BYTES:
                    yield conv_id, part_start, False, "".join(
                        output.parts
                    ), output.spans
                    output, part_start = templates.Output(), index
                template.render_turn(
                    row["role"], row["text"], index, header["turn_count"], output
                )
            yield conv_id, part_start, index + 1 - part_start == header[
                "turn_count"
            ], "".join(output.parts), output.spans

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for part in render_parts(batches):
            buffer.append(part)
            if (buffer_size := buffer_size + len(part[3]) + 1) >= CHUNK_BYTES:
                yield _parts_to_batch(buffer)
                buffer, buffer_size = [], 0
        yield _parts_to_batch(buffer)

    return partitioned_df.mapInArrow(render_partition, from_arrow_schema(_PARTS))


def compute_audit_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute audit digests for conversations formatted with ``TAGGED_TURNS``, using only the formatted output.

    Return, per conversation: ``n_turns``; ``turns_sha256`` over every role and text, each followed by a line feed;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text within the loss spans; and ``formatted_chars``.

    Single-row conversations are hashed map-side, so only the text of long ones is shuffled. SHA-256 digests cannot be
    merged from partial results, so one task streams each long conversation, holding one batch in memory at a time.
    """

    def hash_single_row_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = chunk.to_pylist()
            for row in filter(itemgetter("is_whole"), rows):
                row.update(
                    digests=_compute_conversation_digests(row["conv_id"], [row]),
                    text="",
                    loss_spans=[],
                )
            yield pa.RecordBatch.from_pylist(rows, _PARTS_OR_DIGESTS)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, is_whole), rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "is_whole")
        ):
            yield from (
                map(itemgetter("digests"), rows)
                if is_whole
                else [_compute_conversation_digests(conv_id, rows)]
            )

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, _READ_BACK)
            for rows in batched(iter_digests(batches), 10_000)
        )

    prehashed_df = formatted_df.select(_PARTS.names).mapInArrow(
        hash_single_row_conversations, from_arrow_schema(_PARTS_OR_DIGESTS)
    )
    partitioned_df = prehashed_df.repartition(
        get_target_parallelism(formatted_df.sparkSession), "conv_id"
    )
    return partitioned_df.sortWithinPartitions("conv_id", "part").mapInArrow(
        iter_digest_batches, from_arrow_schema(_READ_BACK)
    )


def _compute_conversation_digests(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        for role, content in _TAGGED_TURN.findall(part["text"]):
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            turn_count += 1
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_READ_BACK.names, values))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())


def _parts_to_batch(parts: Sequence[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(parts, pa.struct(_PARTS)))

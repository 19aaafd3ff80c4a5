"""Format and parse chat transcripts with a loss mask, using only native Spark expressions.

Consecutive turns by the same role form a block: ``<|im_start|>role``, a newline, the texts joined by ``<|im_sep|>``,
``<|im_end|>`` and a newline. Roles and texts are escaped by inserting a backslash after every ``<`` that is followed by
``|`` or a backslash. This prevents marker injection and makes parsing lossless.

Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and text, and
duplicate rows are kept as separate turns. Rows with a null conversation id form one conversation. Texts are never
truncated. Other columns are ignored, and empty input produces no transcripts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marketloom.functions.expressions import literal, literal_array
from marketloom.operators.joins import lookup_join
from marketloom.operators.ranking import add_range_partitioned_totals
from marketloom.runtime import measure

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_NEWLINE_SQL = literal("\n")
_TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "<\\n"))

_ROLE_BLOCKS_SQL = """aggregate(turns, CAST(array() AS array<struct<role: string, texts: array<string>>>), (blocks, turn) -> IF(
    try_element_at(blocks, -1).role = turn.role,
    concat(slice(blocks, 1, size(blocks) - 1),
           array(named_struct('role', turn.role, 'texts', concat(element_at(blocks, -1).texts, array(turn.text))))),
    concat(blocks, array(named_struct('role', turn.role, 'texts', array(turn.text))))))"""

_LOSS_SPANS_SQL = """aggregate(fragments,
    named_struct('position', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),
    (so_far, it) -> named_struct(
        'position', so_far.position + length(it.before) + length(it.text) + length(it.after),
        'spans', IF(NOT it.is_learned, so_far.spans, concat(so_far.spans,
            array(named_struct('start', so_far.position + length(it.before), 'length', length(it.text)))))),
    so_far -> so_far.spans)"""


def format_chats(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), part_turns: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``. The spans hold the zero-based ``start`` and the
    ``length``, in code points, of each text from one of the ``loss_roles``. Conversations longer than ``part_turns``
    turns are split into consecutive parts, each a complete transcript, so that no task collects an unbounded group.
    All other conversations have a single part, numbered 0.
    """
    normalized_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sorted_turns = "sort_array(collect_list(struct(unnumbered, turn, role, text)))"
    role = _apply_replacements("it.role", _ROLE_ESCAPES)
    text = _apply_replacements("it.text", _TEXT_ESCAPES)
    fragments = f"""flatten(transform({_ROLE_BLOCKS_SQL}, block -> transform(block.texts, (text, i) -> named_struct(
        'before', IF(i = 0, concat({literal(START)}, block.role, {_NEWLINE_SQL}), ''),
        'text', text,
        'after', IF(i + 1 < size(block.texts), {literal(SEPARATOR)}, {literal(END)}),
        'is_learned', array_contains({literal_array(loss_roles)}, {_unescape("block.role")})))))"""
    return (
        _assign_parts(normalized_df, part_turns)
        .groupBy("conversation", "part")
        .agg(
            expr(
                f"transform({sorted_turns}, it -> named_struct('role', {role}, 'text', {text})) AS turns"
            )
        )
        .selectExpr(
            "conversation.conv_id AS conv_id", "part", f"{fragments} AS fragments"
        )
        .selectExpr(
            "conv_id",
            "part",
            "array_join(transform(fragments, it -> concat(it.before, it.text, it.after)), '') AS formatted",
            f"{_LOSS_SPANS_SQL} AS loss_spans",
        )
    )


def parse_turns(formatted_col: str = "formatted") -> Column:
    """Parse a transcript column back into the original ``role`` and ``text`` of each turn."""
    blocks = f"filter(split({formatted_col}, {literal(re.escape(END))}), block -> block != '')"
    role = f"substr(substring_index(block, {_NEWLINE_SQL}, 1), {len(START) + 1})"
    texts = f"split(substr(block, instr(block, {_NEWLINE_SQL}) + 1), {literal(re.escape(SEPARATOR))})"
    turn = f"named_struct('role', {_unescape(role)}, 'text', {_unescape('text')})"
    return expr(
        f"flatten(transform({blocks}, block -> transform({texts}, text -> {turn})))"
    )


def extract_loss_texts(
    formatted_col: str = "formatted", spans_col: str = "loss_spans"
) -> Column:
    """Return the unescaped texts covered by a transcript's loss mask, in order."""
    return expr(
        f"transform({spans_col}, it -> {_unescape(f'substr({formatted_col}, it.start + 1, it.length)')})"
    )


def _assign_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add the ``part`` column. Only long conversations need row numbers, which are computed by range partitioning."""
    long_conversations = measure(
        df.groupBy("conversation").count().filter(f"count > {part_turns}")
    )
    if long_conversations.rows == 0:
        return df.selectExpr("*", "0L AS part")
    short_df = lookup_join(
        df, long_conversations, ["conversation"], "left_anti"
    ).selectExpr("*", "0L AS part")
    long_df = lookup_join(
        df, long_conversations, ["conversation"], "left_semi"
    ).selectExpr("*", "monotonically_increasing_id() AS copy")
    numbered_df = add_range_partitioned_totals(
        measure(long_df), ["conversation"], long_df.columns[1:], place="1"
    )
    return short_df.union(
        numbered_df.selectExpr(*df.columns, f"(place - 1) div {part_turns}")
    )


def _apply_replacements(sql: str, replacements: Sequence[tuple[str, str]]) -> str:
    for old, new in replacements:
        sql = f"replace({sql}, {literal(old)}, {literal(new)})"
    return sql


def _unescape(sql: str) -> str:
    return _apply_replacements(sql, (("<\\n", "\n"), ("<\\", "<")))

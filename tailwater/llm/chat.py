"""Apply a chat template to conversations for fine-tuning, using only native Spark expressions.

A conversation is rendered as a sequence of blocks, one per run of turns with the same role::

    <|im_start|>user<|im_sep|>Hello<|im_next|>Anyone there?<|im_end|>

Every special token starts with ``<|``. Roles and texts are escaped by adding a backslash wherever
``<`` and ``|`` are separated by zero or more backslashes. This prevents text from injecting a turn
and is fully reversible.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs

START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
NEXT_TURN = "<|im_next|>"
END = "<|im_end|>\n"
MAX_TURN = (1 << 63) - 1


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` as training text with a loss mask.

    Returns ``conv_id``, ``first_turn``, ``is_whole``, ``text`` and ``loss_spans``. The spans give
    the 0-based ``start`` and the ``length``, in code points, of each text from ``loss_roles``.

    Each output row holds at most ``turns_per_part`` turns, from a range of that many turn numbers,
    so very long conversations are distributed across tasks. Concatenating the parts in
    ``first_turn`` order gives the same text regardless of part size. ``is_whole`` is true when the
    conversation has only one part.

    Null roles and texts are treated as empty strings, and null turn numbers sort last. Ties are
    broken by role, then text. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped.
    """
    parts_df = _split_into_parts(turns_df, turns_per_part).withColumn(
        "blocks", _merge_runs(F.col("turns"))
    )
    rendered_df = parts_df.withColumn(
        "pieces", _render_turns(F.col("blocks"), loss_roles)
    )
    body = F.array_join(
        F.transform("pieces", lambda turn: F.concat(turn.lead, turn.text)), ""
    )
    return rendered_df.select(
        "conv_id",
        "first_turn",
        "is_whole",
        F.concat(body, F.when(F.col("runs_on"), "").otherwise(END)).alias("text"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted text into ``conv_id``, ``turns``, ``loss_text`` and ``formatted_chars``.

    Intended for validating output. Unlike formatting, it aggregates each conversation into one row.
    """
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring("text", span.start + 1, span.length)),
    )
    parts_df = formatted_df.withColumn("loss_text", F.array_join(loss_texts, ""))
    reassembled_df = (
        parts_df.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *aliased_exprs(
                parts="sort_array(collect_list(struct(first_turn, text, loss_text)))"
            )
        )
        .select(
            "conv_id",
            *aliased_exprs(
                text="array_join(parts.text, '')",
                loss_text="array_join(parts.loss_text, '')",
            ),
        )
    )
    conversations_df = (
        parts_df.where("is_whole")
        .select(reassembled_df.columns)
        .unionByName(reassembled_df)
    )
    return conversations_df.select(
        "conv_id",
        _parse_turns(F.col("text")).alias("turns"),
        "loss_text",
        F.length("text").cast("long").alias("formatted_chars"),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split_into_parts(turns_df: DataFrame, size: int) -> DataFrame:
    """Split conversations into parts of at most ``size`` sorted, escaped ``turns``.

    ``runs_in`` and ``runs_on`` flag a same-role run that continues from the previous part or into
    the next one, respectively.
    """
    df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {MAX_TURN}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    df = df.withColumn("stretch", F.expr(f"turn DIV {size}"))
    window = "OVER (PARTITION BY conv_id, stretch, is_whole ORDER BY turn, role, text)"
    indexed_df = df.join(
        _summarise_turn_ranges(df, size), ["conv_id", "stretch"]
    ).selectExpr(
        "*",
        f"row_number() {window} - 1 AS place",
        f"coalesce(lag(role) {window}, role_before) <=> role AS runs_in",
        f"coalesce(lead(role) {window}, role_after) <=> role AS runs_on",
    )
    turn = F.struct(
        "place", *(escape(F.col(name)).alias(name) for name in ("role", "text"))
    )
    return indexed_df.groupBy(
        "conv_id", "stretch", "is_whole", F.expr(f"place DIV {size}")
    ).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        *aliased_exprs(
            first_turn="min(turns_before + place)",
            runs_in="min_by(runs_in, place)",
            runs_on="max_by(runs_on, place)",
        ),
    )


def _summarise_turn_ranges(df: DataFrame, size: int) -> DataFrame:
    """Compute each turn range's row count, offset and adjacent roles without reading ``text``."""
    window = "OVER (PARTITION BY conv_id ORDER BY stretch)"
    ranges_df = df.groupBy("conv_id", "stretch").agg(
        *aliased_exprs(
            n="count(*)",
            opening="min(struct(turn, role))",
            closing="max(struct(turn, role))",
        )
    )
    return ranges_df.selectExpr(
        "conv_id",
        "stretch",
        "n",
        f"sum(n) {window} - n AS turns_before",
        f"lag(closing.role) {window} AS role_before",
        f"lead(opening.role) {window} AS role_after",
    ).withColumn(
        "is_whole", F.expr(f"n <= {size} AND coalesce(role_before, role_after) IS NULL")
    )


def _merge_runs(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block.texts, turn.text)
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return F.when(last_block.role == turn.role, merged).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _render_turns(blocks: Column, loss_roles: Collection[str]) -> Column:
    """Render each turn as its special-token prefix (``lead``), ``text`` and ``is_loss`` flag."""

    def render_block(block: Column, block_idx: Column) -> Column:
        header = F.concat(F.lit(START), block.role, F.lit(ROLE_END))
        prefix = (
            F.when(block_idx > 0, F.concat(F.lit(END), header))
            .when(F.col("runs_in"), NEXT_TURN)
            .otherwise(header)
        )
        return F.transform(
            block.texts,
            lambda text, turn_idx: F.struct(
                F.when(turn_idx == 0, prefix).otherwise(NEXT_TURN).alias("lead"),
                text.alias("text"),
                block.role.isin(*loss_roles).alias("is_loss"),
            ),
        )

    return F.flatten(F.transform(blocks, render_block))


def _loss_spans(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.lead)
        length = F.length(turn.text)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.is_loss, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    initial_state = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(rendered_turns, initial_state, add_turn, lambda acc: acc.spans)


def _parse_turns(text: Column) -> Column:
    def split(value: Column, delimiter: str) -> Column:
        return F.split(value, rf"\Q{delimiter}\E")

    def parse_block(block: Column) -> Column:
        return F.transform(
            split(block[1], NEXT_TURN),
            lambda content: F.struct(
                unescape(block[0]).alias("role"), unescape(content).alias("text")
            ),
        )

    blocks = F.array_remove(split(F.replace(text, F.lit(START)), END), "")
    return F.flatten(
        F.transform(F.transform(blocks, lambda raw: split(raw, ROLE_END)), parse_block)
    )

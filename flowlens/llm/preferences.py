"""Formats chosen/rejected conversation pairs for preference training, using only Spark SQL.

The common prefix of turns is rendered once, as the prompt. The rest of each conversation becomes its completion, with
a loss mask that marks the characters to train on: the assistant's text and its end-of-turn token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from flowlens.functions.rows import unique_column_name
from flowlens.llm.batches import column
from flowlens.operators.side_tables import SideTable
from flowlens.sources.tables import materialize

SIDES = ("chosen", "rejected")

_MASK_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The format for rendering turns; ChatML by default. Texts are not escaped, so strip these markers from them first.

    Attributes:
        trained_roles: The roles whose turns are included in the loss mask.
        missing_role: The replacement for a null role. A null text becomes an empty string.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Renders an array of turns as a single string."""
        rendered_turns = transform(
            turns,
            lambda turn: concat(
                self._head(turn), self._body(turn), lit(self.after_turn)
            ),
        )
        return array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Returns the spans of the rendered text to train on, as zero-based code point offsets, ``end`` exclusive."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_mask = array_append(
                acc.mask, struct(start.alias("start"), end.alias("end"))
            )
            mask = when(turn.role.isin(*self.trained_roles), extended_mask).otherwise(
                acc.mask
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), mask.alias("mask")
            )

        initial_state = struct(
            lit(0).alias("length"), array().cast(_MASK_TYPE).alias("mask")
        )
        return aggregate(turns, initial_state, add_turn).mask

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.end_of_turn))

    def complete(self, turn: Column) -> Column:
        """Returns the ``role`` and ``text`` of a turn, with nulls replaced by defaults."""
        role = coalesce(turn.role, lit(self.missing_role))
        text = coalesce(turn.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))


def format_pairs(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    side_cols: Sequence[str] = SIDES,
) -> DataFrame:
    """Formats rows that hold both conversations as arrays of ``role`` and ``text`` structs, without a shuffle.

    Adds these columns, replacing any with the same name:

    - ``prompt_turns``, ``prompt``: the turn count and rendered text of the longest common prefix.
    - ``chosen_completion``, ``rejected_completion``: the rendered text of the remaining turns.
    - ``chosen_mask``, ``rejected_mask``: see ``ChatTemplate.mask``.
    - ``trainable``: whether both masks are non-empty.

    A null conversation has no turns. Identical conversations go entirely into the prompt and are not trainable. Texts
    are never truncated, duplicate rows are formatted identically, and empty input produces an empty result.
    """
    return _format_sides(
        pairs, template, [column(name) for name in side_cols], may_share=lit(True)
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    pair_col: str = "conv_id",
    turns_per_part: int = 512,
) -> DataFrame:
    """Formats pairs that are given as one row per turn: the pair's id, ``side``, ``turn``, ``role`` and ``text``.

    The result has the id, ``part`` and the columns of ``format_pairs``. A typical pair is a single row, part 0. To
    avoid collecting a very long conversation in one task, longer pairs are split into parts of ``turns_per_part``
    turns. Concatenating a pair's parts in order gives its full prompt and completions.

    Turns are ordered by number, nulls first, and then by role and text; gaps and ties in the numbers are allowed.
    Rows are deduplicated, and rows with a null id or a side that is not in ``SIDES`` are dropped. Other columns are
    ignored, and empty input produces an empty result.
    """
    df = turns.select(
        column(pair_col).alias("pair"),
        "side",
        struct("turn", "role", "text").alias("turn"),
    )
    df = df.filter(col("pair").isNotNull() & col("side").isin(*SIDES))
    sides = [col(side) for side in SIDES]

    max_side_length = greatest(*(count_if(col("side") == side) for side in SIDES))
    turn_counts = df.groupBy("pair").agg(max_side_length.alias("turns"))
    long_pairs = SideTable.store(
        turn_counts.filter(col("turns") > turns_per_part).select("pair"), "long-pairs"
    )
    short_pairs = _collect_turns(
        long_pairs.attach_to(df, ["pair"], "left_anti").selectExpr("*", "0L AS part")
    )
    parts = short_pairs.withColumn("may_share", lit(True))
    if not long_pairs.rows.isEmpty():
        long_pair_turns = long_pairs.attach_to(df, ["pair"], "left_semi")
        parts = parts.unionByName(
            _split_long_pairs(long_pair_turns, template, turns_per_part)
        )
    formatted = _format_sides(parts, template, sides, col("may_share"))
    return formatted.drop("may_share", *SIDES).withColumnRenamed("pair", pair_col)


def _split_long_pairs(
    df: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Splits long pairs by turn rank. A part ``may_share`` a prompt if both sides match in all earlier parts."""
    distinct_turns = SideTable.store(
        df.distinct().withColumn("conversation", struct("pair", "side")), "long-turns"
    )
    ranked = distinct_turns.with_running_total("conversation", [col("turn")], lit(1))
    parts = materialize(
        _collect_turns(
            ranked.selectExpr("*", f"weight_before div {turns_per_part} AS part")
        ),
        "parts",
    )

    chosen, rejected = (_complete_turns(template, col(side)) for side in SIDES)
    first_mismatches = SideTable.store(
        parts.filter(chosen != rejected)
        .groupBy("pair")
        .agg(F.min("part").alias("fork")),
        "forks",
    )
    joined = first_mismatches.attach_to(parts, ["pair"], "left")
    return joined.selectExpr(
        *parts.columns, "fork IS NULL OR part <= fork AS may_share"
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    turn_arrays = (
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    )
    return df.groupBy("pair", "part").agg(*turn_arrays)


def _complete_turns(template: ChatTemplate, turns: Column) -> Column:
    return coalesce(transform(turns, template.complete), array())


def _format_sides(
    df: DataFrame, template: ChatTemplate, sides: Sequence[Column], may_share: Column
) -> DataFrame:
    temp_cols = [unique_column_name(f"_{side}", df) for side in SIDES]
    df = df.withColumns(
        {
            name: _complete_turns(template, side)
            for name, side in zip(temp_cols, sides, strict=True)
        }
    )
    # The shorter side is padded with nulls, which never match a turn. False is a sentinel for when all turns match.
    turn_matches = array_append(
        zip_with(*temp_cols, lambda chosen, rejected: chosen.eqNullSafe(rejected)),
        False,
    )
    prefix_length = (
        when(may_share, array_position(turn_matches, False) - 1)
        .otherwise(0)
        .cast("int")
    )
    df = df.withColumn("prompt_turns", prefix_length)

    output_cols = {
        "prompt": template.render(F.slice(temp_cols[0], 1, col("prompt_turns")))
    }
    for side, name in zip(SIDES, temp_cols):
        completion_turns = F.slice(name, col("prompt_turns") + 1, size(name))
        output_cols |= {
            f"{side}_completion": template.render(completion_turns),
            f"{side}_mask": template.mask(completion_turns),
        }
    trainable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return (
        df.withColumns(output_cols).withColumn("trainable", trainable).drop(*temp_cols)
    )

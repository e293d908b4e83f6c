"""Format chosen and rejected conversation pairs for preference training, using Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.operators.sequences import (
    last_preceding,
    sum_preceding,
    with_window_columns,
)

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.

    The loss mask covers the text and ``closing`` of turns in ``trained_roles``. Defaults to ChatML.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(self._head(turn), self._body(turn), F.lit(self.after_turn))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as ``start``/``stop`` spans in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._head(turn))
            stop = start + F.length(self._body(turn))
            span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
            trained_span = F.filter(
                span, lambda _: turn["role"].isin(list(self.trained_roles))
            )
            spans = F.concat(acc["spans"], trained_span)
            return F.struct(
                (stop + len(self.after_turn)).alias("end"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
        initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 512
) -> DataFrame:
    """Render each pair's common prefix as the prompt, and the remaining turns as masked completions.

    ``turns`` has the columns ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``, ``role`` and
    ``text``. The prompt is the longest prefix of turns that match on role and text. The result has
    ``pair_id``, ``segment``, ``prompt``, ``chosen``, ``rejected``, a loss mask for each completion,
    and the number of turns in each of the three texts.

    A row holds at most ``segment_turns`` turns per side, which bounds the row size for long
    conversations. Longer pairs span several rows, numbered from 0 by ``segment``; concatenating
    them in that order gives the full texts. Mask offsets are relative to the text in the same row.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are removed,
    and a null role or text is treated as empty. Rows without a pair id or valid side are dropped.
    Identical conversations have empty completions, and a one-sided pair has an empty prompt.
    """
    valid_turns = turns.filter(
        F.col("pair_id").isNotNull() & F.col("side").isin(*_SIDES)
    ).selectExpr(
        "pair_id",
        "side",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    segments = _group_into_segments(
        _deduplicate_and_number_turns(valid_turns), segment_turns
    )
    return _render_segments(_with_prompt_length(segments), template)


def _deduplicate_and_number_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add ``place``, the position of each turn within its side.

    Duplicates are detected as adjacent rows in each pair's sort order, so all steps share one shuffle.
    """
    order_by = [F.asc_nulls_last("turn"), "role", "text", "side"]
    dedup_key = F.struct("turn", "role", "text", "side")
    with_previous = with_window_columns(
        turns, ["pair_id"], order_by, {"before": last_preceding(dedup_key)}
    )
    deduplicated = with_previous.filter(~dedup_key.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    running_counts = {
        side: sum_preceding((F.col("side") == side).cast("int")) for side in _SIDES
    }
    with_counts = with_window_columns(
        deduplicated, ["pair_id"], order_by, running_counts, sized_by=turns
    )
    return with_counts.withColumn(
        "place", F.expr("IF(side = 'chosen', chosen, rejected)")
    )


def _group_into_segments(numbered_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Collect each segment's turns into the ordered arrays ``chosen`` and ``rejected``."""

    def collect_turns(side: str) -> Column:
        turn = F.struct("place", F.struct("role", "text").alias("said"))
        return F.sort_array(F.collect_list(F.when(F.col("side") == side, turn)))[
            "said"
        ].alias(side)

    segment = F.expr(f"place div {segment_turns} AS segment")
    return numbered_turns.groupBy("pair_id", segment).agg(*map(collect_turns, _SIDES))


def _with_prompt_length(segments: DataFrame) -> DataFrame:
    """Add ``common``, the number of turns in the segment that precede the pair's first mismatch."""
    turn_matches = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    compared = segments.withColumn("differs_at", F.array_position(turn_matches, False))
    divergence_points = (
        compared.groupBy("pair_id")
        .agg(
            F.expr("min(segment) FILTER (WHERE differs_at > 0) AS fork"),
            F.max("segment"),
        )
        .toDF("pair_id", "fork", "last")
        .filter("fork < last")
    )
    prompt_length_sql = (
        "CASE WHEN segment > fork THEN 0 WHEN differs_at > 0 THEN int(differs_at) - 1"
        " ELSE size(chosen) END"
    )
    return compared.join(divergence_points, "pair_id", "left").withColumn(
        "common", F.expr(prompt_length_sql)
    )


def _render_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    prompt_length = F.col("common")
    completions = {
        side: F.slice(side, prompt_length + 1, F.size(side)) for side in _SIDES
    }
    parts = {"prompt": F.slice("chosen", 1, prompt_length), **completions}
    return segments.select(
        "pair_id",
        "segment",
        *(template.render(turns).alias(name) for name, turns in parts.items()),
        *(
            template.mask(turns).alias(f"{name}_mask")
            for name, turns in completions.items()
        ),
        *(F.size(turns).alias(f"n_{name}_turns") for name, turns in parts.items()),
    )

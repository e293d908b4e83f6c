"""Batch jobs over the full comment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liveboard.comments import deny_list, digests, lines
from liveboard.comments.incremental import DigestTable
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import output_folder
from liveboard.sources.snapshots import SnapshotStore, publish_table
from liveboard.sources.tables import read_table


def publishable_comments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the comment lines that are safe to publish outside the dispatch center.

    System lines, empty lines and lines that match a deny rule are dropped entirely. The remaining
    lines are returned unchanged, including duplicates.
    """
    lines_df = read_table(spark, source_dir, "comment_lines")
    return lines.allowed_lines(lines_df, settings).select("eid", *lines.LINE_COLUMNS)


def publishable_entries(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return publishable comment lines, dropping every entry that contains a blocked line.

    The deny list often matches only the header of a record lookup, so line-level filtering would
    publish its body. An entry is the set of lines with the same event, timestamp and group number.
    """
    lines_df = read_table(spark, source_dir, "comment_lines")
    return deny_list.filter_fully_allowed_entries(lines_df, settings).select(
        "eid", *lines.LINE_COLUMNS
    )


def ordered_comment_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's publishable lines, numbered in reading order and not truncated.

    Lines are sorted by timestamp, entry and position in the entry, nulls last. ``start_at`` is the
    line's offset in the event's full text, which determines whether it fits in the digest.
    """
    return lines.add_line_positions(
        read_table(spark, source_dir, "comment_lines"), settings
    )


def event_digests(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each event's digest, with truncation statistics.

    ``line_count`` and ``full_length`` describe the untruncated text. ``lines_cut`` counts the lines
    that are fully or partially truncated. Events without a call are included.
    """
    allowed_df = lines.filter_event_lines(
        read_table(spark, source_dir, "comment_lines"), settings
    )
    return digests.build_digests_with_stats(allowed_df, ["eid"], settings)


def digest_pages(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each event's full comment text into pages that fit the consumer's field length.

    Pages are split at a fixed length, even mid-word. The first page equals the event's digest, and
    concatenating the pages in order reproduces the full text.
    """
    return digests.paginate_comments(
        read_table(spark, source_dir, "comment_lines"), settings
    )


def incremental_digests(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the stored event digests from the change feed.

    Only the first run reads the comment history, to bootstrap the table. Late-arriving lines are
    inserted in reading order, and records that were already processed are skipped.
    ``change_type`` is ``inserted``, ``updated`` or ``kept`` for each digest.
    """
    table = DigestTable(SnapshotStore(output_folder(spark, target)), settings)
    if not table.exists():
        table.create(read_table(spark, source_dir, "comment_lines"))
    return table.apply(read_table(spark, source_dir, "change_feed"))


def deduplicate_comment_lines(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated comment history, so that redelivered lines do not repeat in digests.

    Lines are duplicates if they match exactly on every column but arrival time. Each is kept once,
    with its earliest arrival time and number of ``copies``. No content filtering is applied.
    """
    deduplicated_df = lines.deduplicate_lines(
        read_table(spark, source_dir, "comment_lines")
    )
    return publish_table("distinct_lines", deduplicated_df, target)


def deny_rule_hits(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count what each deny rule blocks, and what would be published without it.

    Returns one row per rule, including rules that never match. A rule with ``lines_only`` equal to
    0 blocks nothing that the other rules do not also block.
    """
    return deny_list.count_rule_hits(
        read_table(spark, source_dir, "comment_lines"), settings.deny_rules
    )


def deny_rule_change_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events whose published text would change under the proposed deny rules.

    Compares ``settings.deny_rules`` with ``settings.proposed_deny_rules`` and counts the lines that
    would be newly allowed or blocked. ``digest_changes`` is false when truncation hides the
    difference.
    """
    lines_df = read_table(spark, source_dir, "comment_lines")
    return deny_list.compute_rule_change_impact(
        lines_df, settings.proposed_deny_rules, settings
    )


def partly_blocked_entries(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find entries, such as record lookups, that the line filter only partially blocks.

    Each row has the entry's blocked and allowed line counts and all of the text that gets
    published, for supervisor review.
    """
    return deny_list.find_partially_blocked_entries(
        read_table(spark, source_dir, "comment_lines"), settings
    )


def board_leak_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dispatcher-only text in the comments of an already published board.

    Comments are matched as a single line. Returns one row per board row and matching rule, with
    the position and text of the first match. Use ``scrub_board_comments`` to fix these rows.
    """
    return deny_list.find_leaks(
        read_table(spark, source_dir, "board"), settings.deny_rules
    )


def frequent_comment_forms(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    share: float = 0.005,
) -> DataFrame:
    """Find the most frequent boilerplate that passes the deny list and ends up in digests.

    A form is a line template: lowercased, with each number replaced by ``#``. Templates that cover
    at least ``share`` of the allowed lines are returned as candidates for new rules.
    """
    return deny_list.find_frequent_templates(
        read_table(spark, source_dir, "comment_lines"), share, settings
    )


def review_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible stratified sample of blocked and allowed texts for supervisor review.

    Texts are stratified by the first rule that blocks them, or as ``allowed``, and ``size`` are
    sampled per stratum. Distinct texts are equally likely regardless of frequency.
    ``stratum_texts`` is the stratum size, for weighting the review results.
    """
    lines_df = read_table(spark, source_dir, "comment_lines")
    return deny_list.sample_by_rule(lines_df, settings.deny_rules, size, seed)

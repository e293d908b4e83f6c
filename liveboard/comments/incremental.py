"""Event digest table, updated incrementally from the change feed without rescanning the history.

Each digest stores its leading lines and their sort keys alongside its text. A new line, even a
late-arriving one, can only displace lines from a digest, so a merge needs only the leading lines.
Only files covering the key ranges of events with new lines are read and rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import build_digest_text, collect_leading_lines
from liveboard.comments.lines import LINE_COLUMNS, filter_event_lines
from liveboard.history.feed import consume_new_records
from liveboard.operators.filters import filter_code
from liveboard.operators.joins import semi_join, disable_broadcast, union_all
from liveboard.operators.mutations import INSERTED, KEPT, UPDATED, upsert
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.ranged import RangedTable
from liveboard.sources.scratch import Materializer, keeping
from liveboard.sources.snapshots import SnapshotStore, format_numeric_label

_DIGESTS_TABLE = RangedTable(
    "digests",
    "eid bigint, comments string, line_count bigint, "
    "opening array<struct<cdts: string, lin_grp: int, lin_ord: int, comm: string>>",
    key="eid",
)


@dataclass(frozen=True)
class DigestTable:
    """Versioned digest table. Each snapshot after the first also tracks consumed feed records."""

    store: SnapshotStore
    settings: Settings = DEFAULTS

    def exists(self) -> bool:
        return self.store.latest() is not None

    def create(self, lines_df: DataFrame) -> None:
        """Write the initial digest snapshot from the comment history."""
        allowed_df = filter_event_lines(lines_df, self.settings)
        digests_df = self._digests(allowed_df, in_key_order=True, line_count=F.lit(1))
        with self.store.publishing(format_numeric_label(0)) as snapshot:
            _DIGESTS_TABLE.write(digests_df, snapshot, in_key_order=True)

    def apply(self, feed_df: DataFrame) -> DataFrame:
        """Merge unprocessed lines from the feed and return all digests with their change type."""
        prev_snapshot = self.store.latest()
        version = int(prev_snapshot.label) + 1
        incoming_df = filter_event_lines(
            filter_code(feed_df, "kind", "comment"), self.settings
        )
        incoming_df = incoming_df.select("seq", "arrived_at", "eid", *LINE_COLUMNS)
        with keeping(feed_df.sparkSession) as materializer, self.store.publishing(
            format_numeric_label(version)
        ) as snapshot:
            new_lines_df = consume_new_records(
                incoming_df,
                prev_snapshot if version > 1 else None,
                snapshot,
                materializer,
            )
            affected_part = _DIGESTS_TABLE.part_near(new_lines_df, prev_snapshot)
            rewritten_df = affected_part.replace(
                self._merged(affected_part.rows, new_lines_df, materializer), snapshot
            )
        unchanged_df = affected_part.others.withColumn("change_type", F.lit(KEPT))
        return rewritten_df.unionByName(unchanged_df).select(
            "eid", "comments", "line_count", "change_type"
        )

    def _digests(
        self, allowed_df: DataFrame, in_key_order: bool = False, **totals: Column
    ) -> DataFrame:
        line_struct = F.struct(*LINE_COLUMNS)
        leading_lines_df = collect_leading_lines(
            allowed_df, ["eid"], self.settings, line_struct, in_key_order, **totals
        )
        return leading_lines_df.withColumn(
            "comments", build_digest_text("opening.comm", self.settings)
        )

    def _merged(
        self,
        existing_df: DataFrame,
        new_lines_df: DataFrame,
        materializer: Materializer,
    ) -> DataFrame:
        existing_lines_df = semi_join(existing_df, new_lines_df, ["eid"]).select(
            "eid", F.inline("opening")
        )
        is_new = F.col("seq").isNotNull().cast("int")
        updates_df = self._digests(
            union_all([existing_lines_df, new_lines_df]), added=is_new
        )
        # Materialize the source because the upsert reads it twice: for updates and for inserts.
        updates_df = disable_broadcast(materializer(updates_df))
        target_df = existing_df.withColumns(
            {"before": F.col("comments"), "added": F.lit(0).cast("long")}
        )
        change_type = (
            F.when(F.col("before").isNull(), INSERTED)
            .when(F.col("before") != F.col("comments"), UPDATED)
            .otherwise(KEPT)
        )
        return upsert(target_df, updates_df, ["eid"], check_keys=False).select(
            "eid",
            "comments",
            (F.coalesce("line_count", F.lit(0)) + F.col("added")).alias("line_count"),
            "opening",
            change_type.alias("change_type"),
        )

from datetime import datetime, timedelta

from liveboard.plans.feed import get_visible_versions
from liveboard.sources.tables import read_table
from tests.support import to_multiset, write_tables

NOON = datetime(2024, 1, 1, 12)
EVERY = timedelta(minutes=2)
INSTANT = timedelta(microseconds=1)


def test_version_is_visible_only_if_latest_at_some_tick(spark, tmp_path):
    first_tick = NOON + EVERY
    second_tick = NOON + 2 * EVERY
    arrivals = [
        ("agency", "A", NOON - timedelta(days=1)),
        ("agency", "A", first_tick),
        ("agency", "A", first_tick),
        ("agency", "A", first_tick + INSTANT),
        ("agency", "A", second_tick + INSTANT),
        ("agency", "B", NOON),
        ("location", "A", NOON + INSTANT),
        ("location", "B", second_tick),
        ("unit", "A", second_tick),
    ]
    records = [
        {
            "seq": seq,
            "kind": kind,
            "eid": 1,
            "num_1": call_number,
            "arrived_at": arrived_at,
        }
        for seq, (kind, call_number, arrived_at) in enumerate(arrivals)
    ]
    feed_df = read_table(
        spark, write_tables(tmp_path, {"change_feed": records * 2}), "change_feed"
    )

    def collect_visible_versions(end_time):
        return to_multiset(
            get_visible_versions(feed_df, NOON, end_time, EVERY), "seq", "replaced_at"
        )

    expected = [
        (2, first_tick + INSTANT),
        (3, None),
        (5, None),
        (6, second_tick),
        (7, None),
    ]
    assert collect_visible_versions(second_tick) == dict.fromkeys(expected, 1)
    assert collect_visible_versions(NOON) == {(0, None): 1, (5, None): 1}

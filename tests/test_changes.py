"""Changes between two snapshots: per key against plain sets, and applied to the first snapshot."""

from __future__ import annotations

import collections

import pytest

from helpers import rows_of
from shelfline.plans import changes
from shelfline.sources.tables import SourceTables


@pytest.mark.parametrize("tables,days", [("sf0.001", ("2026-03-01", "2026-10-05")), ("odd", (None, "2026-12-31"))])
def test_changes_turn_one_snapshot_into_the_other(spark, data_dir, scratch, tables, days):
    src = SourceTables(spark, f"{data_dir}/{tables}")
    first, second = (changes.snapshots_of(src, day) for day in days)
    got = rows_of(changes.snapshot_changes(first, second, f"{scratch}/there"))
    assert len(got) == len(set(got)) > 0
    expected = set()
    for name, keys in changes.KEYS.items():
        held = []
        for rows in (first[name], second[name]):
            by_key = collections.defaultdict(set)
            for row in rows.collect():
                by_key[tuple(row[key] for key in keys)].add(row)
            held.append(by_key)
        for key in held[0].keys() | held[1].keys():
            if held[0].get(key) != held[1].get(key):
                kind = "added" if key not in held[0] else "removed" if key not in held[1] else "changed"
                expected.add((name, *(key + (None,))[:2], kind))
        stored = spark.read.parquet(f"{scratch}/there/{name}")
        assert set(changes.with_changes(first[name], stored).collect()) == set(second[name].collect())
    assert set(got) == expected
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = rows_of(changes.snapshot_changes(second, first, f"{scratch}/back"))
    assert set(back) == {(*row[:3], swap[row[3]]) for row in got}
    assert changes.snapshot_changes(second, second, f"{scratch}/same").count() == 0

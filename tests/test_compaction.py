"""The compacted landing zone against sets of lines compared in plain Python."""

import pytest

from dockstats.plans import compaction, landing
from dockstats.sources.store import Store, read_results
from dockstats.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_history_quarantine_and_copies_add_up(spark, scratch, sf):
    lines = read_table(spark, data_root(sf), "landed_lines")
    files, arrived = {}, {}
    for r in (rows := lines.collect()):
        files.setdefault(r["file_name"], set()).add((r["line_no"], r["contract"], r["line"]))
        arrived[r["file_name"]] = min(r["arrived_at"], arrived.get(r["file_name"], r["arrived_at"]))
    first = {}
    for name in sorted(files, key=lambda f: (arrived[f], f)):
        first.setdefault(frozenset(files[name]), name)
    copies = {name: first[frozenset(held)] for name, held in files.items() if first[frozenset(held)] != name}

    store = Store(scratch)
    for _ in range(2):
        compaction.compact_lines(lines, store)
        assert {r["file_name"]: r["copy_of"] for r in read_results(spark, store, "copies").collect()} == copies
        history = compaction.read_history(spark, store)
        bad = read_results(spark, store, "quarantine")
        dropped = sum(r["file_name"] in copies for r in rows)
        assert history.count() + bad.count() + dropped == len(rows)
        wrong = {(r["file_name"], r["line_no"]) for r in landing.invalid_landed_lines(spark, data_root(sf)).collect()}
        typed = landing.read_landed_snapshots(spark, data_root(sf))
        expected = [r for r in typed.collect() if r["file_name"] not in copies and (r["file_name"], r["line_no"]) not in wrong]
        assert sorted(map(repr, history.select(typed.columns).collect())) == sorted(map(repr, expected))
    assert {f"{r['day']:%Y%m%d}" == r["collection_timestamp"][:8] for r in history.collect()} == {True}

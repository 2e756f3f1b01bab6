"""Blocks of shop views in any order, with replays."""

import random

from pathlight.streaming.visits import VisitTracker, abandoned, merge_block

SECOND = 1_000_000
GAP = 1800 * SECOND


def _blocks(views):
    found = {}
    for at, log_id, url in views:
        found[at // GAP] = merge_block(found.get(at // GAP), [(at, log_id, url)])
    return found


def test_visits_do_not_depend_on_the_order_of_views():
    rng = random.Random(4)
    times = sorted(rng.sample(range(100_000), 60))
    views = [(t * SECOND, i, f"u{i % 3}") for i, t in enumerate(times)]
    expected = {}
    for at, _, url in views:
        start = max(expected, default=None)
        if start is None or at - expected[start][0] > GAP:
            start, n = at, 0
        else:
            n = expected[start][1]
        expected[start] = (at, n + 1, url)
    for _ in range(5):
        again = rng.sample(views + views[::3], len(views) + len(views[::3]))
        assert abandoned(_blocks(again), set()) == expected


def test_purchases_cancel_visits_up_to_one_gap_later():
    blocks = _blocks([(0, 1, "b"), (GAP, 2, "d"), (GAP, 3, "c")])
    assert abandoned(blocks, set()) == {0: (GAP, 3, "c")}
    assert abandoned(blocks, {2 * GAP}) == abandoned(blocks, {0}) == {}
    assert abandoned(blocks, {2 * GAP + 1, -1}) == {0: (GAP, 3, "c")}


class _CountedMap(dict):
    """A map state in memory that counts its calls."""

    calls = 0

    def _count(self, value):
        self.calls += 1
        return value

    def keys(self):
        return self._count(iter(list(super().keys())))

    def containsKey(self, key):
        return self._count(key in self)

    def getValue(self, key):
        return self._count(self[key])

    def updateValue(self, key, value):
        self[key] = self._count(value)


def test_a_batch_reads_and_writes_each_block_once():
    tracker = VisitTracker()
    tracker.views, tracker.purchases = _CountedMap(), _CountedMap()
    views = [{"at": 3 * i * GAP, "log_id": i, "url": "u"} for i in range(50)]
    sale = {"at": 3 * GAP + 1, "log_id": None, "url": None}
    first = [r for r in tracker.handleInputRows(("a",), iter(views), None) if r["visit_start"] is not None]
    assert [r["visit_start"] for r in first] == [v["at"] for v in views]
    again = [r for r in tracker.handleInputRows(("a",), iter([*views, sale]), None) if r["visit_start"] is not None]
    assert [(r["visit_start"], r["visit_end"]) for r in again] == [(3 * GAP, None)]
    assert tracker.views.calls <= 3 * len(views) + 4 and tracker.purchases.calls <= 5

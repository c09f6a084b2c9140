"""Daily reading counts, maintained incrementally to avoid rescanning the history."""

from collections import Counter

from fleetgen.operators.completeness import collect_day_counts
from fleetgen.sources.editions import SnapshotStore
from fleetgen.sources.history import History


def refresh_day_counts(history: History, root: str) -> dict[str, int]:
    """Update and return reading counts by yyyy-MM-dd day, scanning only new or changed data."""
    store = SnapshotStore(history.spark, root)
    version = history.version
    snapshot = store.current()
    state = snapshot.manifest if snapshot else {"history_version": 0, "counts": {}}
    if state["history_version"] == version:
        return state["counts"]
    stale_months, changed_rows = history.changes_since(state["history_version"])
    counts = Counter(
        {day: n for day, n in state["counts"].items() if day[:7] not in stale_months}
    )
    counts.update(collect_day_counts(changed_rows))
    store.publish(store.draft(), {"history_version": version, "counts": counts})
    return counts

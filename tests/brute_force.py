"""Brute-force reference implementation of the merge rules, applied one load at a time."""

from showledger.schemas import LISTING_COLUMNS, TRACKED_COLUMNS


def merge_sequentially(history, loads):
    """Merge (load_ts, listings) pairs using the standard rule. Return the history and the rejected load timestamps."""
    rejected_timestamps = []
    for load_ts, listings in loads:
        close_counts = [
            sum(_should_close_version(source, row) for source in listings)
            for row in history
        ]
        if max(close_counts, default=0) > 1:
            rejected_timestamps.append(load_ts)
            continue
        current_ids = {row["id"] for row in history if row["is_current"]} - {None}
        history = [
            _close_version(row, load_ts) if n else row
            for row, n in zip(history, close_counts)
        ]
        history += [
            _open_version(source, load_ts)
            for source in listings
            if source["id"] not in current_ids
        ]
    return history, rejected_timestamps


def merge_versioned_sequentially(history, loads):
    """Merge (load_ts, listings) pairs using the versioned rule and return the resulting history."""
    for load_ts, listings in loads:
        for event_id, source in {
            row["id"]: row for row in listings if row["id"] is not None
        }.items():
            match_mask = [
                row["is_current"] and row["id"] == event_id for row in history
            ]
            if not any(match_mask) or any(
                match and _differs(source, row)
                for row, match in zip(history, match_mask)
            ):
                history = [
                    _close_version(row, load_ts) if match else row
                    for row, match in zip(history, match_mask)
                ]
                history.append(_open_version(source, load_ts))
    return history


def has_conflicting_values(left, right):
    return any(
        None not in (left[name], right[name]) and left[name] != right[name]
        for name in TRACKED_COLUMNS
    )


def _should_close_version(source, row):
    return (
        row["is_current"]
        and row["id"] is not None
        and source["id"] == row["id"]
        and has_conflicting_values(source, row)
    )


def _differs(left, right):
    return any(
        left[name] != right[name] and repr(left[name]) != repr(right[name])
        for name in TRACKED_COLUMNS
    )


def _open_version(source, load_ts):
    validity = {
        "effective_start_date": load_ts,
        "effective_end_date": None,
        "is_current": True,
    }
    return {**{name: source[name] for name in LISTING_COLUMNS}, **validity}


def _close_version(row, load_ts):
    return {**row, "effective_end_date": load_ts, "is_current": False}

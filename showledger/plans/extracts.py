"""Track which pages went into each drop file, so that every page is loaded exactly once, even if it arrives late."""

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.functions.dates import utc_now
from showledger.plans.loading import select_load_rows, remove_superseded_rows
from showledger.sources.drops import drop_name
from showledger.sources.landing import LandingFolder
from showledger.sources.page_files import IS_MISNAMED
from showledger.sources.pages import flatten_pages
from showledger.storage.history import HistoryTable, Load, LoadReport
from showledger.storage.store import Store

log = logging.getLogger(__name__)


class ExtractRegistry:
    """Registry of the extracts created from ``pages``, persisted in ``store``.

    An extract is a set of pages from one fetch run, represented as a ``Load`` with its drop file's name and landing
    time, the run time, and a checksum in ``serial`` (the XOR of its page id hashes). The ``pages`` table lists those
    ids. They are compared individually only when a run's checksum differs from that of its loaded extracts combined.
    """

    def __init__(self, pages: DataFrame, store: Store):
        self._pages = pages
        self._store = store

    def whole_runs(self) -> list[Load]:
        """Return one full extract per run, oldest first, named after the run's hour."""
        return _collect_extracts(self._pages)

    def unloaded(self, history: HistoryTable) -> tuple[list[Load], DataFrame]:
        """Return one extract per run with pages not yet loaded into ``history``, oldest first, and those pages.

        Each extract gets its own drop file. Additional files for an hour are numbered, e.g. 2024032209H_events.2.csv.
        """
        loaded = self._loaded(history)
        checksums = defaultdict(int)
        for extract in loaded:
            checksums[extract.loaded_at] ^= extract.serial
        extracts = [
            run
            for run in self.whole_runs()
            if run.serial != checksums.get(run.loaded_at)
        ]
        pages = select_load_rows(self._pages, extracts, "run_at").drop("load")
        if loaded_serials := [
            load.serial
            for load in loaded
            if load.loaded_at in {run.loaded_at for run in extracts}
        ]:
            pages = pages.join(
                self._store.read("pages").filter(F.col("extract").isin(loaded_serials)),
                "page_id",
                "anti",
            )
            extracts = _collect_extracts(pages)
        used_names = {report.name for report in history.reports().values()}
        named_extracts = []
        for extract in extracts:
            if extract.loaded_at in checksums:
                log.warning("pages of the run of %s came late", extract.loaded_at)
            candidate_names = (
                (
                    extract.name.replace(".csv", f".{suffix}.csv")
                    if suffix > 1
                    else extract.name
                )
                for suffix in count(1)
            )
            named_extracts.append(
                replace(
                    extract,
                    name=next(
                        name for name in candidate_names if name not in used_names
                    ),
                )
            )
            used_names.add(named_extracts[-1].name)
        return named_extracts, pages

    def events(
        self,
        extracts: Sequence[Load],
        pages: DataFrame,
        history: HistoryTable | None = None,
    ) -> DataFrame:
        """Return the extracts' events as text, with the drop file name in ``load``, excluding superseded late rows."""
        loaded = self._loaded(history) if history else []
        late_extracts = [
            extract
            for extract in extracts
            if extract.loaded_at in {load.loaded_at for load in loaded}
        ]
        events = flatten_pages(
            select_load_rows(
                pages,
                [extract for extract in extracts if extract not in late_extracts],
                "run_at",
            )
        )
        if not late_extracts:
            return events
        newer_loads = [
            load
            for load in loaded
            if load.loaded_at > late_extracts[0].loaded_at and not load.reason
        ]
        newer_events = flatten_pages(
            select_load_rows(self._pages, newer_loads, "run_at"), ["id"]
        )
        late_events = flatten_pages(select_load_rows(pages, late_extracts, "run_at"))
        return events.unionByName(
            remove_superseded_rows(late_events, newer_events, "run_at", self._store)
        )

    def record(self, extracts: Sequence[Load], pages: DataFrame) -> list[Load]:
        """Register extracts before they are written, using the current time as their landing time.

        An extract counts as loaded once a load with the same name and landing time has been processed.
        """
        now = utc_now()
        extracts = [replace(extract, landed_at=now) for extract in extracts]
        named_by_checksum = [
            replace(extract, name=str(extract.serial)) for extract in extracts
        ]
        page_ids = select_load_rows(pages, named_by_checksum, "run_at").selectExpr(
            "page_id", "CAST(load AS BIGINT) AS extract"
        )
        notes = [
            *self._store.head.notes.get("extracts", []),
            *(LoadReport(**asdict(e)).as_note() for e in extracts),
        ]
        self._store.commit(
            "record extracts",
            append={"pages": self._store.write(page_ids)},
            notes={"extracts": notes},
        )
        return extracts

    def land(
        self,
        extracts: Sequence[Load],
        pages: DataFrame,
        landing: LandingFolder,
        history: HistoryTable | None = None,
    ) -> list[Load]:
        """Flatten the extracts and write each to the landing folder as a drop file with the extract's name."""
        if not extracts:
            return []
        events = self.events(extracts, pages, history).withColumnRenamed(
            "load", "drop_name"
        )
        extracts = self.record(extracts, pages)
        landing.land(
            events,
            sorted({extract.name for extract in extracts}),
            extracts[0].landed_at,
        )
        return extracts

    def waiting_in(self, landing: LandingFolder) -> list[Load]:
        """Return the pending extracts in a landing folder that do not share a drop file with another extract."""
        pending_drops = {drop.name: drop for drop in landing.waiting()}
        recorded = self._recorded()
        extracts_per_drop = Counter(
            (extract.name, extract.landed_at) for extract in recorded
        )
        standalone_extracts = (
            extract
            for extract in recorded
            if extracts_per_drop[extract.name, extract.landed_at] == 1
        )
        return [
            extract
            for extract in standalone_extracts
            if extract.name in pending_drops
            and pending_drops[extract.name].landed_at(extract.landed_at)
        ]

    def _recorded(self) -> list[LoadReport]:
        return list(
            map(LoadReport.from_note, self._store.head.notes.get("extracts", []))
        )

    def _loaded(self, history: HistoryTable) -> list[LoadReport]:
        """Return the extracts whose drop file has been applied or rejected by any job."""
        reasons = {
            (report.name, report.landed_at): report.reason
            for report in history.reports().values()
        }
        keyed_extracts = (
            (extract, (extract.name, extract.landed_at)) for extract in self._recorded()
        )
        return [
            replace(extract, reason=reasons[key])
            for extract, key in keyed_extracts
            if key in reasons
        ]


def _collect_extracts(pages: DataFrame) -> list[Load]:
    aggregates = F.bit_xor(F.xxhash64("page_id")), F.count_if(F.expr(IS_MISNAMED))
    runs = sorted(pages.groupBy("run_at").agg(*aggregates).collect())
    if n_misnamed := sum(n for _, _, n in runs):
        log.warning("%d page file(s) are misnamed and count as unreadable", n_misnamed)
    return [
        Load(drop_name(run_at), run_at, serial=checksum) for run_at, checksum, _ in runs
    ]

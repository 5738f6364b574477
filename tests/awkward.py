"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed pages and records.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from showledger.sources.drops import HEADER
from tests.support import csv_record, day, json_event, listing

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    " padded ",
    'say "hi", you',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "ends\r\n",
    "cr\rinside",
    "\n\n",
    "tab\t",
    "#first",
    "Café",
    "Café",
    "～",
    "🎶 夜",
    "long " * 900,
]
_SPRING_DAYS = [date(2024, 3, 1) + timedelta(n) for n in range(0, 48, 3)]
# This local time does not exist in the test session's time zone because of the daylight saving transition.
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
_VENUE_SPELLINGS = ["Mill Hall", "mill  hall ", "Mill Hal", "Mill Halls", "Möll Hall"]
_VALUES_BY_COLUMN = {
    "name": [*_EDGE_CASE_STRINGS, "Quiet Quartet", " QUIET QUARTET"],
    "url": [
        "",
        "?x",
        "https://a.example/1?ref=2",
        *(f"https://a.example/{n}" for n in (1, *range(60))),
    ],
    "date": [date(2023, 1, 1), date(2023, 12, 31), date(2024, 1, 6), *_SPRING_DAYS],
    "time": ["00:00:00", "02:30:00", "03:30:00", "20:00:00", "23:59:59"],
    "timezone": [
        "Europe/Amsterdam",
        "europe/amsterdam",
        "Europe/London",
        "UTC",
        "+01:00",
        "Mars/Olympus",
        "EST",
        "",
    ],
    "datetime": [
        _DST_GAP_TIME + timedelta(minutes=n)
        for n in (-180, -119, 0, 120, 239, 10_080, 30_210)
    ],
    "venue": ["", " ", *_VENUE_SPELLINGS, "A", "🎶B", "Dome", "two\nlines"],
    "city": ["Overdam", "OVERDAM", "Nederloo", ""],
    "country": ["Netherlands", "Netherlands", "netherlands", "Belgium"],
    "postal_code": ["0123 AB", "00042", ""],
    "latitude": [52.5, 52.5, 52.501, 52.504, 52.517, 0.0, -0.0, 95.0, -90.0, math.nan],
    "longitude": [4.25, 4.25, 4.251, 4.256, 0.0, 180.0, -179.999, math.nan],
    "address": ["Quay 1", "Quay 2", *_EDGE_CASE_STRINGS[:10]],
    "promotor_id": ["House", "house", "", "Big, Ltd."],
}
_HISTORY_LOADS = [
    datetime(2023, 8, 1),
    datetime(2023, 9, 1, 12),
    datetime(2024, 2, 1, 12),
    datetime(2024, 2, 20, 12, 0, 0, 1),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 10, 2, 30),
]
_BAD_VALUES = [
    {"date": "2024-02-30"},
    {"date": "2024-3-1", "time": "24:00:00"},
    {"datetime": "2024-03-01 10:00:00"},
    {"latitude": "1e1", "longitude": " 4.2"},
    {"time": "10:00:00\n"},
]
_EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"_embedded":{"events":[{"id":"in a list"}]}}]',
    "<html>no answer</html>",
    '{"fault":{"reason":"slow down"}}',
    '{"_embedded":null}',
    '{"_embedded":{"events":[]}}',
    '{"_embedded":{"events":{"id":"no list"}}}',
    '{"_embedded":{"events":[{"id":"cut off"}]}',
    '{"_embedded":{"events":[{"id":"text follows"}]}} and more',
    '{"_embedded":{"events":[{"id":"twice"}]}}{}',
    "{'_embedded':{'events':[{'id':'single quotes'}]}}",
    '{"_embedded":{"events":[null,7,{"id":"e1","_embedded":{"venues":[{"name":"Dome"}]}},{"ID":"upper"}]},"page":{}}',
    '{"_embedded":{"events":[{"id":"odd 1","promoter":"text","_embedded":{"venues":[]}},{"id":"odd 2","dates":null}]}}',
]


def generate_edge_case_rows(seed, n_ids=40):
    """Return rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed, n_ids)
    objects, records = generator.landing()
    labels = [
        {"id": f"e{n}", "event_type": ("Music", "Sports", "")[n % 3]}
        for n in range(0, n_ids + 9, 2)
    ]
    return {
        "event_history": generator.history(),
        "staged_events": generator.staged(),
        "listing_pages": generator.pages(),
        "landing_objects": objects,
        "drop_records": records,
        "event_type_labels": labels,
    }


class _RowGenerator:
    def __init__(self, seed, n_ids):
        self.random = random.Random(seed)
        ids = ["", " ", "E1", 'e"1,', *(f"e{n}" for n in range(n_ids))]
        self.usual = {event_id: self.altered(listing(event_id), 9) for event_id in ids}

    def altered(self, row, n_columns):
        columns = self.random.sample(sorted(_VALUES_BY_COLUMN), n_columns)
        changes = {
            name: (
                None
                if self.random.random() < 0.3
                else self.random.choice(_VALUES_BY_COLUMN[name])
            )
            for name in columns
        }
        return {**row, **changes}

    def sighting(self, event_id):
        return self.altered(
            self.usual.get(event_id) or listing(event_id),
            self.random.choice([0, 0, 0, 1, 1, 2]),
        )

    def load(self, repeats=0, as_text=False):
        """Generate a load with a sample of known ids, one duplicated new id and some null ids.

        ``repeats`` is the number of known ids to duplicate, which may cause the load to be rejected.
        """
        ids = self.random.sample(sorted(self.usual), len(self.usual) // 2)
        new_id = f"new {self.random.randrange(10**6)}"
        rows = [
            self.sighting(event_id)
            for event_id in [*ids, *ids[:repeats] * 2, new_id, new_id, None, None]
        ]
        # The text formats cannot represent NaN, so replace it with null.
        return [
            {
                name: None if as_text and value != value else value
                for name, value in row.items()
            }
            for row in rows
        ]

    def history(self):
        rows = []
        for event_id in self.random.choices(
            [*sorted(self.usual)[:-4], None], k=4 * len(self.usual)
        ):
            end_date = self.random.choice([None] * 5 + _HISTORY_LOADS)
            validity = {
                "effective_start_date": self.random.choice(_HISTORY_LOADS),
                "effective_end_date": end_date,
                "is_current": (end_date is None) != (self.random.random() < 0.1),
            }
            rows += [{**self.sighting(event_id), **validity}] * self.random.choice(
                [1, 1, 1, 2]
            )
        return rows

    def staged(self):
        loads = [
            (day(11), self.load()),
            (day(12) + timedelta(microseconds=500), self.load(repeats=12)),
            (day(13), [listing(None)]),
            (day(13, 10) + timedelta(seconds=10), self.load()),
            (day(14), self.load(repeats=1)),
        ]
        rows = [
            {"load_ts": load_ts, **row}
            for load_ts, listings in loads
            for row in listings
        ]
        arrival_order = {
            idx: idx + self.random.choice([0, 0, 0, 70.5]) for idx in range(len(rows))
        }
        return [
            {"row_id": pos - 5, **rows[idx]}
            for pos, idx in enumerate(sorted(arrival_order, key=arrival_order.get))
        ]

    def event(self, row):
        def sample_or_none(choices):
            return self.random.choice(
                [None, [], *([self.random.choices(choices, k=n) for n in (1, 2, 3)])]
            )

        event = json_event(row)
        event["_embedded"]["venues"] += (
            sample_or_none([{"name": "Annex"}, {"name": None}, {"name": ""}, None])
            or []
        )
        categories = [
            {"segment": {"name": name}, "genre": {"name": "Jazz"}}
            for name in ("Music", "Sports", "", None)
        ]
        prices = [
            {"currency": "EUR", "min": 5, "max": 9.5},
            {"currency": "EUR", "min": 2.5},
            {"max": 70},
        ]
        event["classifications"], event["priceRanges"] = sample_or_none(
            categories
        ), sample_or_none(prices)
        event["dates"]["status"] = self.random.choice([None, {"code": "onsale"}])
        extra_key = self.random.choice(["info", 'we"ird: 1', "a.b", "é\\"])
        return {
            **event,
            extra_key: self.random.choice([None, -1.5e3, '":', [[{"b": 1}]]]),
        }

    def pages(self):
        runs = {
            day(22): self.load(as_text=True),
            day(22) + timedelta(minutes=20, microseconds=7): self.load(as_text=True),
            day(23): self.load(as_text=True) + [listing(**bad) for bad in _BAD_VALUES],
            day(24): [],
            day(25): self.load(as_text=True),
        }
        pages = []
        for run_at, rows in runs.items():
            chunks = [
                [self.event(row) for row in rows[start : start + 7]]
                for start in range(0, len(rows), 7)
            ]
            documents = [{"_embedded": {"events": events}} for events in chunks]
            bodies = [
                json.dumps(document, indent=self.random.choice([None, 1]))
                for document in documents
            ]
            for body in bodies + (
                _EDGE_CASE_BODIES if run_at == day(22) else _EDGE_CASE_BODIES[5:9]
            ):
                pages.append(
                    {
                        "page_id": 1000 - len(pages),
                        "run_at": run_at,
                        "search_id": self.random.randrange(3),
                        "page_number": self.random.choice([0, 1, 1, 2, 2, 3, 5]),
                        "fetched_at": datetime(2024, 3, 10, 1, 50)
                        + timedelta(minutes=5 * self.random.randrange(12)),
                        "http_status": self.random.choice([200] * 6 + [429, 502, None]),
                        "body": body,
                    }
                )
        return pages

    def landing(self):
        def generate_records(repeats=0):
            return [csv_record(row) for row in self.load(repeats, as_text=True)]

        valid = csv_record(listing("x"))
        unclosed_quote = csv_record(listing("x")).replace("Quiet", '"Quiet')
        objects = {
            "2024031800H_events.csv": (
                day(21, 7) + timedelta(microseconds=123_456),
                HEADER,
                generate_records(),
            ),
            "2024031900H_events.csv": (
                day(19),
                HEADER,
                [unclosed_quote, csv_record(listing("y", name='a "b"'))],
            ),
            "2024031901H_events.csv": (
                day(19, 1),
                HEADER,
                [unclosed_quote, unclosed_quote],
            ),
            "2024032000H_events.csv": (day(20), None, []),
            "2024032100H_events.csv": (day(21), HEADER.upper(), generate_records()),
            "2024032101H_events.csv": (day(21), None, generate_records()),
            "2024032102H_events.csv": (
                day(21, 2),
                HEADER,
                [valid + ",extra", "too,short", valid + '"'],
            ),
            "2024032103H_events.csv": (
                day(21, 3),
                HEADER,
                [csv_record(listing(**bad)) for bad in _BAD_VALUES],
            ),
            "2024032104H_events.csv": (day(21, 4), HEADER, [valid, ""]),
            "2024032105H_events.csv": (day(21, 5), HEADER, [valid, " "]),
            "20240321 [copy] 100%.csv": (
                day(21, 6),
                HEADER,
                generate_records(repeats=12),
            ),
            "2024032125H_events.csv": (day(21, 9), HEADER, [valid]),
            "2024032110H_events.CSV": (day(21, 10), HEADER, [valid]),
            "2024023000H_events.csv": (day(1), HEADER, [valid]),
            "archive/2024032100H_events.csv": (day(20), HEADER, [valid, valid]),
            "2024032111H_events.csv": (
                day(21, 11),
                'id,"name',
                [csv_record(listing("quoted header"))],
            ),
            "20240321 12:30.csv": (day(21, 12), HEADER, [csv_record(listing("colon"))]),
            "20240321 12:30.csv/_inner.csv": (
                day(21, 13),
                HEADER,
                [csv_record(listing("inner"))],
            ),
            f"20240321{'é' * 200}.csv": (
                day(21, 14),
                HEADER,
                [csv_record(listing("long name"))],
            ),
            **dict.fromkeys(
                ["archive/", "archive", "x", "x/y", "../up", ".x.crc", "%%41"],
                (day(19), None, []),
            ),
            "_notes.txt": (day(20) + timedelta(microseconds=1), "by hand", []),
        }
        records = [
            (name, text) for name, (_, _, lines) in objects.items() for text in lines
        ] + [("unlisted", valid)]
        return (
            [
                dict(object_name=name, created_at=ts, header_line=header)
                for name, (ts, header, _) in objects.items()
            ],
            [
                dict(record_id=idx, object_name=name, record_text=text)
                for idx, (name, text) in enumerate(records)
            ],
        )

"""Small synthetic datasets full of edge cases: ties, nulls, boundary timestamps and deliberately malformed text."""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.samples import (
    make_channel_response,
    make_playlist_response,
    make_quote_page,
    make_snapshot_csv,
    make_video_response,
    make_video_item,
)
from tests.support import instant

CHANNELS = ["main", "007", "", "a/b=c %:*é"]
SYMBOLS = ["IXMAIN", "IXB", "10", "IXFLAT"]
TITLES = [
    None,
    "",
    "NA",
    " padded ",
    'A "quoted", title\\',
    "two\nlines",
    "\N{REPLACEMENT CHARACTER}",
    "\N{STUDIO MICROPHONE}",
    "Studio Talk #1 - Ada Stone",
    "Studio Talk #2 - Ada Stone",
    "STUDIO TALKS #3 - Bo Lee-Roy",
    "Studio Talk #4",
    "Cage Show #5 with Al Beckwith",
    "Elk #8570 - Studio Toons",
    "Late Watch Party",
]
PUBLISHED = [
    None,
    "unknown",
    "2025-01-02",
    "2025-01-02T18:00:00Z",
    "2025-01-02T18:00:01Z",
    "2025-01-05T23:59:59Z",
    "2025-01-06T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2024-12-31T23:30:00Z",
    "2024-03-10T02:30:00Z",
]
TAG_SAMPLES = [
    None,
    "",
    "[]",
    "['talk']",
    "['Talk', ' talk', \"it's\", '']",
    "['b', 'a', 'talk']",
    "['c', 'b']",
    "['z', 'y']",
]
BOUNDARY_TIMES = [
    "02:30:00",
    "09:14:59.999999",
    "09:15:00",
    "15:29:59.5",
    "15:30:00",
    "15:30:00.000001",
    "16:00:00",
]


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    holidays = [
        (date(2025, 1, 16), "Fair"),
        (date(2025, 1, 16), None),
        (date(2025, 1, 18), "A Saturday"),
    ]
    return {
        **_generate_api_responses(rng),
        **_tick_files(rng),
        "snapshot_rows": _generate_snapshot_rows(rng),
        "snapshot_files": _snapshot_files(rng),
        "catalog_state": _generate_catalog_state(rng),
        "quote_pages": _generate_quote_pages(rng),
        "ticks": _generate_ticks(rng),
        "option_files": _generate_option_files(rng),
        "market_holidays": holidays,
    }


def _generate_snapshot_record(rng: Random, day: int) -> tuple:
    views = rng.choice([None, 0, -1, 5, 70_000, 3_000_000_000, *[day * 10] * 6])
    duration = rng.choice([None, 0.0, 2.5, 3.5, 60.0, 60.0])
    likes = rng.choice([None, 0, 1, day])
    category = rng.choice([None, "22", "22", "58"])
    return (
        rng.choice(TITLES),
        rng.choice(PUBLISHED),
        duration,
        rng.choice(TAG_SAMPLES),
        category,
        views,
        likes,
    )


def _generate_snapshot_rows(rng: Random) -> list[tuple]:
    rows = [
        ("main", name, *_generate_snapshot_record(rng, 1))
        for name in ("video_data_latest.csv", "video_data_2025-02-30.csv")
    ]
    for duration in (math.nan, math.inf, 1e30):
        rows.append(
            (
                "main",
                "video_data_2025-01-06.csv",
                f"Length {duration}",
                None,
                duration,
                None,
                None,
                1,
                1,
            )
        )
    for channel, rows_per_day in zip(CHANNELS, (40, 12, 4, 1)):
        for day in {6, *rng.sample(range(5, 20), 10)}:
            rows += [
                (
                    channel,
                    f"video_data_2025-01-{day:02}.csv",
                    *_generate_snapshot_record(rng, day),
                )
                for _ in range(rows_per_day)
            ]
    return rows + rng.sample(rows, 40)


def _snapshot_files(rng: Random) -> list[tuple]:
    files = {}
    for _ in range(25):
        day = rng.randrange(4, 22)
        name = f"video_data_2025-01-{day:02}{rng.choice(['.csv', '.csv', '.csv.bak', '_copy.csv'])}"
        field_counts = rng.choices([2, 7, 7, 8], k=rng.randrange(6))
        records = [
            (*_generate_snapshot_record(rng, day), "surplus")[:num_fields]
            for num_fields in field_counts
        ]
        content = make_snapshot_csv(records, rng.choice(["\n", "\r\n"])) + rng.choice(
            ["", "\n", "x,y,many,,,1.5,few"]
        )
        channel_dir = rng.choice(["main", "main", "007", "new", "main/old"])
        files[f"snapshots/{channel_dir}/{name}"] = rng.choice(
            [*[content] * 6, "", "a note"]
        )
    return [
        (path, instant("2025-02-01 10:00:00"), content)
        for path, content in files.items()
    ]


def _generate_catalog_state(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(70):
        run_date = rng.choice(
            [date(2025, 1, 3), date(2025, 1, 4), date(2025, 1, 6), date(2025, 2, 2)]
        )
        entries = [
            (run_date - timedelta(days=days_ago), rng.choice([None, 1, 2]), 1)
            for days_ago in (2, 1, 0)
        ]
        history = rng.choice(
            [
                entries,
                entries,
                entries[::-1],
                entries * 2,
                [*entries, (None,) * 3],
                [],
                None,
            ]
        )
        listed_on = rng.choice([run_date, run_date, run_date, None, date(2025, 1, 4)])
        flags = [rng.choice([None, True, False]) for _ in range(3)]
        attributes = rng.choice(
            [(None, None, None), ("Stone, Ada", date(2024, 5, 1), 7), ("-", None, 9)]
        )
        key = rng.choice(CHANNELS[:3]), rng.choice(TITLES)
        rows.append((*key, *attributes, *flags, listed_on, history, run_date))
    return rows


def _generate_api_responses(rng: Random) -> dict[str, list[tuple]]:
    def maybe_corrupt(body: str) -> str | None:
        return (
            body
            if rng.random() < 0.94
            else rng.choice([None, "", body[:-1], f"{body} x", '{"items": {}}'])
        )

    def generate_item() -> object:
        video_id = rng.choice(video_ids)
        title = rng.choice(TITLES[1:])
        views = str(rng.randrange(3))
        malformed_items = [
            7,
            None,
            make_video_item(video_id, views="1.2K"),
            make_video_item(video_id, statistics=None),
        ]
        published = rng.choice(["", *PUBLISHED[1:]])
        duration = rng.choice(["P1W", "PT2.5S"])
        well_formed_item = make_video_item(video_id, title, views, published, duration)
        return well_formed_item if rng.random() < 0.98 else rng.choice(malformed_items)

    video_ids = [None, *"abcdefg"]
    page_tokens = [None, None, "", "p", "p", "q", "r"]
    channels, pages, videos = [], [], []
    for index, channel in enumerate(CHANNELS):
        for day in (1, 2, 4):
            for time in rng.sample(
                ["22:59:59", "23:00:00", "23:03:00", "23:05:59.9", "23:06:00"], 3
            ):
                fetched_at, playlist_id = (
                    instant(f"2025-02-0{day} {time}"),
                    f"list{index % 3}",
                )
                channels += [
                    (
                        fetched_at,
                        channel,
                        maybe_corrupt(make_channel_response(playlist_id, "other")),
                    )
                    for _ in range(2)
                ]
                for _ in range(rng.randrange(6)):
                    body = make_playlist_response(
                        rng.choices(video_ids, k=rng.randrange(6)),
                        rng.choice(page_tokens),
                    )
                    pages.append(
                        (
                            fetched_at,
                            playlist_id,
                            rng.choice(page_tokens),
                            maybe_corrupt(body),
                        )
                    )
                for _ in range(rng.choice([0, 1, 2, 2])):
                    videos.append(
                        (
                            fetched_at,
                            playlist_id,
                            maybe_corrupt(
                                make_video_response(
                                    *(generate_item() for _ in range(6))
                                )
                            ),
                        )
                    )
    tables = {
        "channel_responses": channels,
        "playlist_pages": pages,
        "video_responses": videos,
    }
    return {name: _shuffle_and_index(rng, rows) for name, rows in tables.items()}


def _generate_quote_pages(rng: Random) -> list[tuple]:
    polls = []
    for _ in range(400):
        day = rng.choice([1, 15, 15, 15, 16, 18])
        time = rng.choice(
            [*BOUNDARY_TIMES, *(f"10:{minute:02}:00" for minute in range(12))]
        )
        timestamps = [
            f"Jan {day}, 9:15:00 AM",
            f"jan {day}, 10:05:00\N{NO-BREAK SPACE}am",
            "Jan 14, 12:00:00 PM",
        ]
        timestamp = rng.choice(
            [*timestamps * 3, "Dec 31, 3:30:00 PM", "Feb 29, 9:15:00 AM"]
        )
        page = make_quote_page(
            rng.choice(["1,000.50", "1,000.50", " 7 ", "0.00", "-3", "n/a"]), timestamp
        )
        status_code = rng.choice([200, 200, 200, 200, None, 429, 503])
        html = rng.choice([*[page] * 9, None, "<p>Agree to go on"])
        polls.append(
            (
                rng.choice(SYMBOLS[:3]),
                instant(f"2025-01-{day:02} {time}"),
                status_code,
                html,
            )
        )
    return _shuffle_and_index(rng, polls)


def _generate_ticks(rng: Random) -> list[tuple]:
    ticks = [
        ("IXNONE", datetime(2025, 1, 7, 10), math.nan),
        ("IXONE", datetime(2025, 1, 7, 10), 5.0),
    ]
    for day in [
        *(date(2025, 1, day_of_month) for day_of_month in range(6, 22)),
        date(2025, 3, 9),
    ]:
        for symbol in rng.sample(SYMBOLS, rng.choice([3, 4, 4])):
            timestamp, price = datetime(day.year, day.month, day.day, 9, 52), 100.0
            for _ in range(rng.choice([1, 3, 70, 70])):
                timestamp += timedelta(
                    seconds=rng.choice([0, 0, 0.25, 1, 30, 30, 30, 30, 60, 200])
                )
                price += (
                    rng.choice([0, 0, 0, 0, 0, -0.5, 0.5, 1.25])
                    if symbol != "IXFLAT"
                    else 0
                )
                value = rng.choice(
                    [*[price] * 25, price * 10, 0.0, -1.0, math.nan, math.inf]
                )
                ticks += [
                    (symbol, timestamp, price if symbol == "IXFLAT" else value)
                ] * rng.choice([1, 1, 1, 1, 2, 5])
            ticks += [
                (symbol, datetime.fromisoformat(f"{day} {time}"), price)
                for time in rng.sample(BOUNDARY_TIMES, 2)
            ]
    return rng.sample(ticks, len(ticks))


def _tick_files(rng: Random) -> dict[str, list[tuple]]:
    def generate_file_key() -> tuple[str, str]:
        file_names = [
            "tick_data_2025-02-03.csv",
            "tick_data_2025-02-08.csv",
            "tick_data_2025-02-13.csv",
            "odd (1).csv",
        ]
        return rng.choice([*SYMBOLS[:3], ""]), rng.choice(file_names)

    valid_times = ["2025-01-07 09:52:00", "2025-01-08 09:52:00", "2025-03-09 02:30:00"]
    invalid_times = [
        "",
        "2025-02-30 09:15:00",
        "2025-02-03",
        "2025-02-03T09:15:00",
        "2025-2-3 09:15:00",
        f" {valid_times[0]}",
    ]
    values = [
        *["100", "100.0", "1e2", "0", "-7.5"] * 2,
        "",
        "nan",
        "1e999",
        "1.",
        "1d",
        "1,2",
    ]
    lines = [
        f"{rng.choice(valid_times * 5 + invalid_times)},{rng.choice(values)}"
        for _ in range(150)
    ]
    archive_times = [
        None,
        datetime(2025, 1, 7, 9, 52, 0, 500),
        *map(datetime.fromisoformat, valid_times),
    ]
    archive_rows = [
        (rng.choice(archive_times), rng.choice([None, 100.0, 100.0, 1e-7, math.inf]))
        for _ in range(40)
    ]
    return {
        "tick_lines": [(*generate_file_key(), line) for line in [*lines, "", "2025-"]]
        + [("IXHEAD", generate_file_key()[1], "datetime,value")],
        "tick_archive": [(*generate_file_key(), *row) for row in archive_rows]
        + [("IXGONE", "old.csv", None, None)],
    }


def _generate_option_files(rng: Random) -> list[tuple]:
    def generate_cell(header: str) -> str:
        if header == "strike":
            return rng.choice(
                ["95", "97.5", "100", "1e2", "102.5", "105", '"1,10"', "0", "Total", ""]
            )
        return rng.choice(["1.5", "2", "2", "10", "10", "0", '"12,500"', "-", "", " 3"])

    files = []
    for index in range(150):
        headers = [
            "strike",
            "call_ltp",
            "call_oi",
            "call_volume",
            "put_ltp",
            "put_oi",
            "put_volume",
            "put_oi",
            "",
        ]
        headers = rng.sample(headers, rng.choice([7, 9, 9]))
        lines = [
            ",".join(
                map(generate_cell, (headers * 2)[: rng.choice([0, 3, 9, 9, 9, 10])])
            )
            for _ in range(8)
        ]
        content = rng.choice(["\n", "\r\n"]).join(
            [",".join(headers), *lines[: rng.randrange(9)]]
        )
        expiry_dir = rng.choice(
            [
                *["09-Jan-2025", "16-Jan-2025"] * 5,
                "30-Jan-2025",
                "31-Feb-2025",
                "09-JAN-2025",
            ]
        )
        path = f"chains/{rng.choice(SYMBOLS[:2])}/{expiry_dir}/chain ({index}){rng.choice(['.csv'] * 9 + ['.CSV'])}"
        time = rng.choice(
            [
                "08:59:59",
                "09:52:00",
                "09:57:00",
                "09:57:00.5",
                "10:00:00",
                "10:20:00",
                "17:00:00",
            ]
        )
        modified_at = instant(f"2025-01-{rng.choice([8, 9, 10]):02} {time}")
        files.append((path, modified_at, rng.choice([content] * 9 + [""])))
    return files


def _shuffle_and_index(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [(index, *row) for index, row in enumerate(rng.sample(rows, len(rows)))]

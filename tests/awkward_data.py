"""A small synthetic dataset covering the edge cases that the schemas allow.

The data is skewed: one ticker has about a third of all rows, with many per day. Other tickers
differ only in case or whitespace, or contain characters that need escaping in CSV and paths.
Timestamps have fractional seconds or fall in a DST gap, and numbers include null, NaN, infinite,
zero and negative values.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from closebook.schemas import TABLES
from tests.support import INF, NAN, to_arrow

HOT_TICKER = "^HOT"
INDICES = [
    HOT_TICKER,
    "^A",
    "^a",
    "^A ",
    "X.Y",
    'q,"r"',
    "two\nlines",
    "",
    "é",
    "\U0001f4c8",
    "～",
]
COMMODITIES = [
    "G=F",
    "S=F",
    "^A",
    "FROZEN",
    "BRIEF",
    "NEVER",
    "UNLISTED",
    "back\\slash",
]
SERIES = [("index", name) for name in INDICES] + [
    ("commodity", name) for name in COMMODITIES
]

LAST_DAY = datetime(2025, 6, 27)
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

NAMES = ["Shared", "Shared", None, "", "  ", "\t", 'Süd, "Ost"', "Plain"]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -12.5]
INVALID_TIMESTAMPS = [None, "", "NaT", "2025-02-30 10:00:00", "2025-06-11 24:00:00"]
NONSTANDARD_DATES = ["2025-6-1", " 2025-06-11"]
NON_OBJECT_PAYLOADS = [None, "", "null", "42", '"text"', "[1, 2]", '[{"ticker": "^A"}]']
MALFORMED_JSON_PAYLOADS = ['{"ticker": "^A"', "{} x"]


def write_edge_case_dataset(output_dir):
    rng = random.Random(7)
    prices = _prices(rng)
    tables = {
        "exchanges": _make_exchanges(),
        "instruments": _make_instruments(),
        "fetch_log": _make_fetch_log(rng),
        "price_history": _make_history(rng, prices),
        "price_file_lines": _make_file_lines(rng),
        "tick_messages": _make_messages(rng),
        "raw_prices": [(row_id, *_make_tick(rng).values()) for row_id in range(600)],
        **_make_stored_tables(rng, prices),
        **_downloads(rng, prices),
        "vendor_ticks": _make_vendor_ticks(prices),
    }
    write_dataset(output_dir, tables)


def write_dataset(output_dir, tables, files=3):
    """Write each table as a Parquet directory. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        for part in range(files):
            write_part(output_dir, name, part, tables.get(name, [])[part::files])


def write_part(output_dir, name, part, rows):
    path = Path(output_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a streaming reader never sees a partial file.
    pq.write_table(to_arrow(rows, TABLES[name]), path / ".landing")
    (path / ".landing").rename(path / f"part-{part}.parquet")


def _prices(rng):
    market_returns = [rng.gauss(0, 0.01) for _ in range(130)]
    rows = []
    for asset_class, ticker in SERIES:
        level = rng.uniform(10, 5000)
        beta = rng.choice([-1, 0, 1, 3])
        for days_ago in range(3 if ticker == "BRIEF" else len(market_returns))[::-1]:
            times = [timedelta(0)]
            if ticker == HOT_TICKER:
                times += [
                    timedelta(hours=hour, microseconds=hour) for hour in range(9, 16)
                ]
            for time_of_day in times:
                if ticker != "FROZEN":
                    level *= (
                        1
                        + beta * market_returns[days_ago] / len(times)
                        + rng.gauss(0, 0.008)
                    )
                price = rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.03 else level
                ts = LAST_DAY - timedelta(days=days_ago) + time_of_day
                if rng.random() < 0.95:
                    rows.append(
                        (asset_class, ticker, ts, NAN if ticker == "NEVER" else price)
                    )
    return [*rows, ("index", "^A", DST_GAP_TIMESTAMP, 100.0)]


def _make_exchanges():
    holidays = [date(2025, 6, day) for day in (2, 2, 9, 16, 17, 18)]
    return [
        (1, "North", "A", 51.5, -0.1, [*holidays, None]),
        (2, "Antipode", "B", -51.5, 179.9, None),
        (3, None, None, None, NAN, []),
    ]


def _make_instruments():
    asset_classes = {
        ticker: asset_class
        for asset_class, ticker in SERIES[::-1]
        if ticker != "UNLISTED"
    }
    return [
        (
            ticker,
            NAMES[i % len(NAMES)],
            ["A", "", None][i % 3],
            asset_class,
            i % 5 or None,
        )
        for i, (ticker, asset_class) in enumerate(asset_classes.items())
    ]


def _make_fetch_log(rng):
    urls = [
        None,
        "",
        "host.example",
        "host.example?range=&interval=1d",
        "https://host.example:8443/a/b?subrange=7&range=3d#part",
        "android-app://app.example/x?interval=1dinterval=2d",
        "http://host.example?next=https://other.example/p?q",
    ]
    locations = [(51.5, -0.1), (123.0, 400.0), (None, 1.0), (INF, 1.0), (10.0, 20.0)]
    rows = []
    for fetch_id in range(120):
        start = LAST_DAY + timedelta(seconds=rng.randrange(90))
        duration = rng.choice([None, -1, 0, 1, 1, 5])
        end = None if duration is None else start + timedelta(seconds=duration)
        collector = rng.choice(["a", "a", "A", ""])
        exchange_id = rng.choice([1, 2, 3, 9, None])
        location = rng.choice(locations)
        url = rng.choice(urls)
        rows.append(
            (fetch_id, collector, exchange_id, url, start, end, "ok", None, *location)
        )
    return rows


def _make_history(rng, prices):
    rows = [
        (asset_class, ts, ticker, price) for asset_class, ticker, ts, price in prices
    ]
    rows += [("bond", *row[1:]) for row in rows if row[2] in ("G=F", "é")]
    rows += [(*row[:3], 1.0) for row in rng.sample(rows, 20)]
    rows += [rows[5]] * 300
    rows += [("index", None, "^A", 1.0), ("index", datetime(2030, 1, 1), None, 1.0)]
    rng.shuffle(rows)
    return [(row_id - 100, *row) for row_id, row in enumerate(rows)]


def _make_stored_tables(rng, prices):
    stored = [row for row in prices if row[2] < LAST_DAY and rng.random() < 0.97]
    stored = [
        row
        for row in stored
        if row[1] != "S=F" or row[2] < LAST_DAY - timedelta(days=9)
    ]
    return {
        "raw_index_prices": [
            (ts, rng.choice(["A", "", None]), rng.choice(NAMES), ticker, price)
            for asset_class, ticker, ts, price in stored
            if asset_class == "index" or ticker == "G=F"
        ],
        "raw_commodity_prices": [
            (ts, "Shared", ticker, price)
            for asset_class, ticker, ts, price in stored
            if asset_class == "commodity"
        ],
    }


def _downloads(rng, prices):
    index_quotes = {(1, None): [("^A", 1.0)], (2, LAST_DAY): [None, (None, 2.0)]}
    commodity_rows = []
    for asset_class, ticker, ts, price in prices:
        for fetch_id in rng.choices([-1, 1, 2], k=rng.randrange(4)):
            close = rng.choice([price, price, price, price and price * 1.001, 20.125])
            if asset_class == "index":
                index_quotes.setdefault((fetch_id, ts), []).append((ticker, close))
                continue
            ts_strings = [f"{ts}+05:30"] * 20 + [
                str(ts),
                str(ts.date()),
                *INVALID_TIMESTAMPS,
            ]
            open_high_low = rng.choices([price, price, *EDGE_CASE_NUMBERS], k=3)
            commodity_rows.append(
                (fetch_id, ticker, rng.choice(ts_strings), *open_high_low, close, 7)
            )
    index_rows = [(*key, quotes) for key, quotes in index_quotes.items()]
    index_rows += [
        (3, LAST_DAY, None),
        (3, LAST_DAY, []),
        (3, datetime(2025, 6, 28), [("^A", 5.0)]),
    ]
    return {"index_quotes": index_rows, "commodity_quotes": commodity_rows}


def _make_vendor_ticks(prices):
    ticks = [(ts, ticker, price, None) for _, ticker, ts, price in prices]
    ticks += [*ticks[::50], (None, HOT_TICKER, 1.0, None), (LAST_DAY, None, 1.0, NAN)]
    return [(row_id, *tick) for row_id, tick in enumerate(ticks)]


def _make_tick(rng):
    asset_class, ticker = rng.choice(SERIES + [("index", HOT_TICKER)] * 9)
    age = timedelta(days=rng.choice([0, 0, 1, 40]), hours=rng.randrange(4))
    ts = LAST_DAY - age
    tick = {
        "timestamp": rng.choice([str(ts), str(ts), str(ts.date())]),
        "ticker": ticker,
        "price": None if ticker == "NEVER" else round(rng.uniform(99, 101), 2),
        "daily_return": rng.choice([rng.gauss(0, 0.1), 0.5, -0.125, 0.125, -1e-20]),
        "type": asset_class,
    }
    edge_cases = {
        "timestamp": [*INVALID_TIMESTAMPS, *NONSTANDARD_DATES, str(DST_GAP_TIMESTAMP)],
        "ticker": [None, " "],
        "price": [None] if ticker == "NEVER" else EDGE_CASE_NUMBERS,
        "daily_return": EDGE_CASE_NUMBERS,
        "type": [None, "", "Index", "unknown", "bond"],
    }
    for name, values in edge_cases.items():
        if rng.random() < 0.1:
            tick[name] = rng.choice(values)
    return tick


def _make_messages(rng):
    arrival = DST_GAP_TIMESTAMP - timedelta(minutes=40)
    value = "{}"
    rows = []
    schema_mismatches = [
        {"ticker": 5},
        {"price": "100"},
        {"price": [1]},
        {"type": {"a": 1}},
        {"Price": 1},
    ]
    for msg_id in range(900):
        arrival += timedelta(
            seconds=rng.choice([0, 0.5, 0.5, 3, 14, 15, 15.000001, 16])
        )
        rand = rng.random()
        if rand < 0.05:
            value = rng.choice(NON_OBJECT_PAYLOADS + MALFORMED_JSON_PAYLOADS)
        elif rand < 0.95:
            tick = _make_tick(rng) | (
                rng.choice(schema_mismatches) if rand < 0.15 else {}
            )
            value = json.dumps(tick)
        topic = rng.choice(["daily.raw"] * 8 + ["index_data", ""])
        key = rng.choice([None, "", *(f"index|{ticker}" for ticker in INDICES)])
        rows.append(
            (msg_id, topic, msg_id % 2, msg_id // 2 - (rand < 0.1), arrival, key, value)
        )
    return rows


def _make_file_lines(rng):
    headers = {
        "a.csv": "timestamp,ticker,price,daily_return",
        "b.csv": 'daily_return,"ticker",name,close,timestamp',
        "c.csv": "Ticker,timestamp,price",
    }
    ts_strings = [
        "2025-06-27",
        "2025-06-27 00:00:00",
        '"2025-06-26"',
        "2025-13-01",
        "",
        "later",
    ]
    field_values = {
        "timestamp": ts_strings,
        "ticker": [
            HOT_TICKER,
            HOT_TICKER,
            "^A ",
            '"q,""r"""',
            "G=F",
            "new",
            "",
            '""',
            "back\\slash",
        ],
        "price": ["1.125", "2.375", "-1e3", ".5", "n/a", "NaN", "", "1e999"],
        "daily_return": ["0.0078125", "1.5E-5", "inf", "", "-0.25"],
    }
    rows = [
        ("header_only.csv", 1, headers["a.csv"]),
        ("headless.csv", 2, "2025-06-28,^A,1,1"),
    ]
    for file_name, header in headers.items():
        rows.append((file_name, 1, header))
        for line_no in range(2, 80):
            columns = header.replace('"', "").split(",")
            line = ",".join(
                rng.choice(field_values.get(name, ['"x, y"', "7"])) for name in columns
            )
            variants = [line] * 8 + [
                "",
                header,
                f"{line},",
                line.rpartition(",")[0],
                " ",
            ]
            rows.append((file_name, line_no, rng.choice(variants)))
    return rows

"""Generate a small market dataset covering the edge cases that the queries must handle.

All symbols, names, prices and deliberately malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta

from quotemill.schemas import ASSET_ATTRIBUTES, INPUT_TABLES, VALUE_COLUMNS
from tests.builders import NAN, write_parquet

FIRST_DAY = date(2024, 11, 1)
LAST_DAY = date(2026, 6, 1)
FIRST_LOAD = date(2026, 4, 8)
LAST_LOAD = date(2026, 6, 2)
MISSED_LOADS = {date(2026, 4, 20), date(2026, 5, 10), date(2026, 5, 11)}

TICKER_ASSET_CLASSES = {
    "ZQOR-USD": "crypto",
    "AAA-USD": "crypto",
    "AAA-EUR": "crypto",
    "aaa-USD": "crypto",
    "-X": "crypto",
    "-Y": "crypto",
    "ÄÖ-USD": "crypto",
    "FLAT-USD": "crypto",
    "TWIN": "stock",
    "TWIN-B": "stock",
    "OLD": "stock",
    "NEW": "stock",
    "SWITCH": "stock",
    "BBB.DE": "etf",
    "CCC.AS": "etf",
    "ONE": "etf",
}
TICKER_DATE_RANGES = {
    "OLD": (FIRST_DAY, date(2026, 1, 20)),
    "NEW": (date(2026, 1, 10), LAST_DAY),
    "ONE": (date(2026, 5, 29), date(2026, 5, 29)),
    "-Y": (date(2026, 3, 1), date(2026, 4, 15)),
}
HOLIDAYS = [
    (date(2025, 12, 25), "US"),
    (date(2025, 12, 26), "DE"),
    (date(2026, 1, 1), "AS"),
]

FEED_LINES = {
    "json": [
        '{"symbol":" aaa-usd ","date":"2026-05-01T10:00:00Z","quote":{"close":1e-3},"volume":"7"}',
        '{"symbol":"ä","date":"2026-02-30","quote":{"open":"1,000","high":[1],"close":2}}',
        '{"symbol":"A","date":"2026-05-01","quote":"none","volume":true,"note":{"a":[1]}}',
        '{"symbol":7,"date":"2026-05-01","quote":{"close":"+.5"}}',
        '{"symbol":"A","date":"2026-05-01","quote":{"close":1}} and more',
        '{"symbol":"A"}{"symbol":"B"}',
        '{"symbol":"A"},{"symbol":"B"}',
        '[{"symbol":"A","date":"2026-05-01","quote":{"close":1}}]',
        "{'symbol':'A'}",
        '{"symbol":"A","date":"2026-05-01","quote":{"close":1}',
        " {} ",
        "null",
        "12",
        "",
        None,
    ],
    "csv": [
        '" a.de ",2026-05-01 10:00,"1","2e1",.5,"1.5","1,000"',
        "A,2026-05-01,NaN,Infinity,0x10, 1,1d",
        '"SYMBOL",Date,Open,High,Low,Close,Volume',
        "#A,2026-05-01,1,1,1,1,",
        'A,2026-05-01,1,1,1,1,"1',
        "A,2026-05-01,1,1,1,1",
        "A,2026-05-01,1,1,1,1,1,",
        "A,2026-13-01,1,1,1,1,1",
        ",,,,,,",
        "",
        None,
    ],
}
PANELS = [
    "\r\nDate,TWIN__CLOSE,TWIN__Adj Close,TWIN__open,TWIN__Close,A__B__Low,x,TWIN__Trades\r\n"
    "2026-05-01 00:00,10,5,8,99,1\r\n\r\nn/a,0,1,2\r\n2026-05-02\r\n2026-05-02",
    "Date,BBB.DE__Close,BBB.DE__Volume,ONE__Close,twin__Close\n2026-02-30,1e2,#ERR,NaN,3\n",
    "Date,TWIN__Close",
    "",
    None,
]


def _date_range(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _maybe_null_or_nan(rng, value, probability=0.02):
    return rng.choice([None, NAN]) if rng.random() < probability else value


def _generate_price_histories(rng):
    """Return ground-truth closes per ticker, with a shared market factor. TWIN-B equals TWIN."""
    market_returns = {
        day: rng.gauss(0, 0.02) for day in _date_range(FIRST_DAY, LAST_DAY)
    }
    histories = {}
    for ticker, asset_class in TICKER_ASSET_CLASSES.items():
        close, histories[ticker] = rng.uniform(1, 100), {}
        idiosyncratic_vol = rng.choice([0.005, 0.03])
        for day in _date_range(*TICKER_DATE_RANGES.get(ticker, (FIRST_DAY, LAST_DAY))):
            is_flat = ticker == "FLAT-USD" or (
                ticker == "-X" and day.month in (2, 3, 4)
            )
            close *= (
                1
                if is_flat
                else 1 + market_returns[day] + rng.gauss(0, idiosyncratic_vol)
            )
            if asset_class == "crypto" or day.weekday() < 5:
                histories[ticker][day] = round(close, 5)
    histories["TWIN-B"] = histories["TWIN"]
    for day in _date_range(date(2025, 2, 10), date(2025, 4, 20)):
        del histories["AAA-EUR"][day]
    for day, close in [
        (date(2025, 7, 1), 0.0),
        (date(2026, 5, 20), -3.0),
        (LAST_DAY, 5000.0),
    ]:
        histories["AAA-USD"][day] = close
    return histories


def _generate_ohlcv(rng, close):
    volume = rng.choices(
        [rng.uniform(1, 1e6), 0, -5.5, 2.0**63, 1e30], [96, 1, 1, 1, 1]
    )[0]
    values = (
        close * rng.uniform(0.985, 1.015),
        close * 1.01,
        close * 0.99,
        close,
        volume,
    )
    return {
        name: _maybe_null_or_nan(rng, value)
        for name, value in zip(VALUE_COLUMNS, values)
    }


def _generate_raw_prices(rng, histories):
    loads = [
        (FIRST_LOAD, "historical", FIRST_DAY),
        (LAST_LOAD, "historical", date(2026, 3, 1)),
    ]
    for day in _date_range(FIRST_LOAD, LAST_LOAD):
        if day not in MISSED_LOADS:
            loads.append((day, "incremental", day - timedelta(3)))
    for ingestion_date, load_kind, start in loads:
        for ticker, history in histories.items():
            is_reclassified = ticker == "SWITCH" and ingestion_date.month > 4
            asset_class = "crypto" if is_reclassified else TICKER_ASSET_CLASSES[ticker]
            batch = {"ingestion_date": ingestion_date, "load_kind": load_kind}
            base_row = {"ticker": ticker, "asset_class": asset_class} | batch
            for day in _date_range(
                start, ingestion_date - timedelta(rng.random() < 0.95)
            ):
                if day not in history:
                    yield base_row | {"date": day}
                    continue
                for _ in range(4 if ticker == "ZQOR-USD" else rng.choice([1, 1, 1, 2])):
                    is_revised = (
                        not ticker.startswith(("TWIN", "FLAT")) and rng.random() < 0.01
                    )
                    close = history[day] * (1.003 if is_revised else 1)
                    row = base_row | _generate_ohlcv(rng, close) | {"date": day}
                    yield from [row] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.05:
                yield base_row | _generate_ohlcv(rng, rng.uniform(1, 100))


def _generate_provider_bars(rng, histories):
    for ticker, history in (histories | {"UNLISTED": histories["TWIN"]}).items():
        for day in _date_range(date(2026, 4, 1), date(2026, 6, 3)):
            close = history.get(min(day, LAST_DAY), NAN) if ticker != "CCC.AS" else NAN
            bar = _generate_ohlcv(rng, rng.choices([close * 2, 0], [30, 1])[0]) | {
                "ticker": ticker
            }
            bar["adj_close"] = _maybe_null_or_nan(
                rng, close * rng.choices([1, 1.01], [9, 1])[0]
            )
            bar["volume"] = None if close != close else rng.randrange(10**6)
            bar["date"] = datetime.combine(
                day, rng.choice([time(), time(23, 59, 59, 999999)])
            )
            yield from [bar] * rng.choice([1, 1, 2])
        yield {"ticker": ticker, "close": 1.0, "adj_close": 1.0}
        yield {
            "ticker": ticker,
            "date": datetime(1969, 12, 31, 23, 59),
            "adj_close": 1.0,
        }


def _generate_intraday_bars(rng, histories):
    """Yield bars around midnight, including revisions, duplicates and off-grid timestamps."""
    for bar_id in range(900):
        ticker = rng.choice(["ZQOR-USD", "AAA-USD", "OLD", "UNLISTED"])
        minutes = 15 * rng.randrange(24) + rng.choice([0, 0, 0, 0, 0.01])
        bar_time = datetime(2026, rng.choice([5, 6]), 1, 21) + timedelta(
            minutes=minutes
        )
        close = histories.get(ticker, {}).get(date(2026, 4, 30), 10) * rng.uniform(
            0.9, 1.1
        )
        bar = _generate_ohlcv(rng, rng.choices([close, 10.0, 0.0], [10, 10, 1])[0]) | {
            "bar_id": bar_id,
            "ticker": ticker,
            "source": rng.choice(["feed_a", "feed_b", "venue"]),
            "bar_time": bar_time if rng.random() < 0.98 else None,
            "received_at": bar_time + timedelta(minutes=rng.choice([15, 60, 61, 3000])),
        }
        yield from [bar] * rng.choice([1, 1, 2])


def _generate_asset_attributes(rng):
    choices = {
        "full_name": [
            'Comma, "Quote" \\ Ltd',
            " Padded ",
            "Two\nlines",
            "Ünï",
            "",
            None,
        ],
        "asset_class": ["crypto", "stock", "Stock", "", None],
        "sector": ["Chains", "Chains", "Banks", "Ölwerke", "", None],
        "sub_asset_class": ["large", "small", "", None],
        "region": ["EU", None],
        "risk_level": ["low", "medium", "high", "High", "extreme", "", None],
    }
    return {name: rng.choice(choices[name]) for name in ASSET_ATTRIBUTES}


def _generate_asset_edits(rng):
    versions = [_generate_asset_attributes(rng) for _ in range(2)]
    for edit_id in rng.sample(range(1000), 150):
        hours = rng.choice([0, 0.001, 0.002, 0.5, 1, 23.999]) + 24 * rng.randrange(
            0, 50, 7
        )
        edit = {
            "edit_id": edit_id,
            "edited_at": datetime(2026, 4, 8) + timedelta(hours=hours),
            "ticker": rng.choices(["AAA-USD", "TWIN", "ONE", "NOWHERE"], [8, 2, 1, 1])[
                0
            ],
            "edit_type": rng.choices(["upsert", "delete"], [3, 1])[0],
        }
        yield edit | (rng.choice(versions) if edit["edit_type"] == "upsert" else {})


def _generate_corporate_actions():
    may = [date(2026, 5, day) for day in range(1, 31)]
    renames = [
        ("OLD", "WRONG", may[0]),
        ("OLD", "MID", may[0]),
        ("MID", "NEW", may[1]),
        ("MID", "EARLIER", may[0]),
        ("TWIN-B", "NEW", may[0]),
        ("ONE", "ONE", may[0]),
        ("-X", "-Y", may[0]),
        ("-Y", "-X", may[0]),
        ("INTO-LOOP", "-X", may[0]),
        ("BBB.DE", "UNDATED", None),
        ("CCC.AS", None, may[0]),
    ]
    splits_and_dividends = [
        ("TWIN", "split", may[1], 3.0),
        ("TWIN", "split", may[1], 2.0),
        ("TWIN", "split", may[20], 0.1),
        ("BBB.DE", "split", may[4], 4.0),
        ("BBB.DE", "split", may[4], NAN),
        ("CCC.AS", "split", may[4], 0.0),
        ("CCC.AS", "split", date(2026, 6, 3), 2.0),
        ("TWIN", "dividend", may[1], 0.2),
        ("TWIN", "dividend", may[2], None),
        ("TWIN", "dividend", None, 0.2),
        ("OLD", "dividend", FIRST_DAY - timedelta(7), 0.2),
        ("AAA-EUR", "dividend", date(2025, 3, 1), 0.2),
    ]
    actions = [
        {"ticker": old, "action_type": "rename", "new_ticker": new, "ex_date": day}
        for old, new, day in renames
    ] + [
        dict(zip(("ticker", "action_type", "ex_date", "amount"), row))
        for row in splits_and_dividends
    ]
    return [
        action | {"action_id": action_id, "announced_on": FIRST_DAY}
        for action_id, action in enumerate(actions)
    ]


def write_edge_case_market(output_dir):
    """Write all input tables as Parquet. The generated rows are deterministic."""
    rng = random.Random(7)
    histories = _generate_price_histories(rng)
    universe = [
        *TICKER_ASSET_CLASSES.items(),
        ("TWIN", "etf"),
        ("TWIN", "crypto"),
        ("twin ", "stock"),
    ]
    ref_tickers = [
        *list(TICKER_ASSET_CLASSES)[:-2],
        *list(TICKER_ASSET_CLASSES)[:4],
        "twin",
        None,
        None,
    ]
    lines = [
        (fmt, line) for fmt, fmt_lines in FEED_LINES.items() for line in fmt_lines * 2
    ]
    tables = {
        "raw_prices": _generate_raw_prices(rng, histories),
        "provider_bars": _generate_provider_bars(rng, histories),
        "intraday_bars": _generate_intraday_bars(rng, histories),
        "asset_universe": [
            {"ticker": ticker, "asset_class": asset_class}
            for ticker, asset_class in universe
        ],
        "ref_assets": [
            {"ticker": ticker} | _generate_asset_attributes(rng)
            for ticker in ref_tickers
        ]
        + [{}],
        "ref_asset_edits": _generate_asset_edits(rng),
        "corporate_actions": _generate_corporate_actions(),
        "market_holidays": [
            {"holiday_date": day, "market": market} for day, market in HOLIDAYS
        ],
        "panel_files": [
            {
                "file_id": file_id,
                "delivered_on": date(2026, 5, 3 + file_id % 2),
                "content": text,
            }
            for file_id, text in enumerate(PANELS)
        ],
        "feed_lines": [
            {
                "line_id": line_id,
                "file_format": fmt,
                "delivered_on": LAST_DAY,
                "line": line,
            }
            for line_id, (fmt, line) in enumerate(lines)
        ],
    }
    for name, records in tables.items():
        write_parquet(output_dir / f"{name}.parquet", INPUT_TABLES[name], records)

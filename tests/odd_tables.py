"""Generate a small version of every input table, consisting mostly of edge cases.

All data is synthetic, including the malformed responses. Values are drawn from short lists so
that ties, duplicate keys and rounding midpoints occur frequently.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

from tests.support import at, make_bar, make_company, write_rows
from tickloom.sources import landing, warehouse

STORED_SYMBOLS = [
    "aaa",
    " aaa ",
    "AAA",
    "bbb",
    "c.b",
    "d-p",
    "e\t",
    " ",
    *"fghijklmnopq",
]
LANDED_SYMBOLS = [
    "AAA",
    "AAA",
    " AaA ",
    "Bbb",
    "bbb\t",
    "C.B",
    "d-p ",
    "E\t",
    *"FGH",
    "NEW",
    "né",
]
LANDED_SYMBOLS += ["", " ", None]
PRICES = [10, 10, 10.05, 11, 20, 9.5, 8, 200.01, 0.000001, 0, -4, None]
FLOATS = [10.0, 10.0, 2.5, -2.5, 1.0000005, 0.1234565, 0.0, 123.456789123, 1e12, 1e19]
FLOATS += [math.nan, math.inf, -math.inf, None]
AMOUNTS = [100.0, -40.0, 60.0, 0.0, 1.005, -0.125, 1e22, math.nan, math.inf, None]
QUARTERS = ["2023-03-31", "2023-06-30", "2023-12-31", "2024-02-29"]
QUARTERS += ["2023-02-30", "TTM", "2023-3-31", "2023-03-31 ", "2023-03-31T00:00", ""]
LINE_ITEMS = [
    "Free Cash Flow",
    "FREE CASH FLOW",
    "Net Income",
    "Interest Paid",
    "Inserted At",
]
LINE_ITEMS += [
    "Fiscal Date",
    "Gain/Loss On `Equip`.",
    "It's 5%",
    "Ingest Seq",
    "Origin",
    "Amount",
]
LINE_ITEMS += ["Kar Payı", "KAR PAYI", ""]
STORED_METRICS = [
    "operating_cash_flow",
    "capital_expenditure",
    "free_cash_flow",
    "investing_cash_flow",
    "financing_cash_flow",
    "changes_in_cash",
    "beginning_cash_position",
    "end_cash_position",
    "net_income",
    "income_tax_paid",
]
# Each session has a few hours of bars. Together they cross a week boundary, a DST gap and midnight.
SESSION_STARTS = [
    "1969-12-31 22:00",
    "2024-02-05 09:30",
    "2024-03-03 21:00",
    "2024-03-10 00:30",
]
SESSION_STARTS += ["2024-03-10 19:00"]


def write_edge_case_tables(data_dir: str, seed: int) -> None:
    rng = Random(seed)
    companies = _generate_companies(rng)
    write_rows(data_dir, warehouse.COMPANIES, companies)
    write_rows(data_dir, warehouse.PRICES, _generate_bars(rng, companies))
    metrics_ddl = ", ".join(f"{metric} decimal(24,2)" for metric in STORED_METRICS)
    write_rows(
        data_dir, warehouse.CASHFLOW, _generate_quarters(rng, companies), metrics_ddl
    )

    watchlist = ["aaa", "AAA ", "BBB", "BBB", "c.b", "New", "f", "q", "zzz", ""]
    write_rows(data_dir, landing.WATCHLIST, [(symbol,) for symbol in watchlist])
    write_rows(
        data_dir, landing.LONG_PRICES, _with_duplicates(rng, _generate_long_prices(rng))
    )
    write_rows(
        data_dir, landing.PROFILES, _with_duplicates(rng, _generate_profiles(rng))
    )
    write_rows(
        data_dir, landing.STATEMENTS, _with_duplicates(rng, _generate_statements(rng))
    )
    write_rows(
        data_dir, landing.RESPONSES, _with_duplicates(rng, _generate_responses(rng))
    )
    wide_columns = [
        f"{m}__{ticker}"
        for m in landing.BAR_METRICS
        for ticker in ("aaa", "c.b", "zzz")
    ][2:]
    wide_ddl = ", ".join(f"`{name}` double" for name in wide_columns)
    write_rows(
        data_dir,
        landing.WIDE_PRICES,
        _with_duplicates(rng, _generate_wide_prices(rng, wide_columns)),
        wide_ddl,
    )
    write_rows(
        data_dir,
        landing.PROFILE_ARCHIVE,
        _with_duplicates(rng, _generate_archived_profiles(rng)),
    )
    export_ddl = (
        "`Net Income` double, Reason double, `Gain/Loss.` double, CASH_FLOW_SK bigint"
    )
    write_rows(
        data_dir,
        landing.QUARTER_EXPORT,
        _with_duplicates(rng, _generate_exported_quarters(rng)),
        export_ddl,
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_companies(rng: Random) -> list[dict]:
    contacts = ["x", " X ", "", " ", None, *map(str, range(20))]
    return [
        make_company(
            i * 7 - 14,
            symbol,
            company_name=rng.choice(["alpha", "Béta", None]),
            city=rng.choice(["oslo", "", None]),
            phone=rng.choice(contacts),
            website=rng.choice(contacts),
            industry=rng.choice(["chips", "chips", "Chips", None]),
            sector=rng.choice(["tech"] * 5 + ["Tech", None]),
        )
        for i, symbol in enumerate(STORED_SYMBOLS)
    ]


def _generate_bars(rng: Random, companies: list[dict]) -> list[dict]:
    orphan_key = companies[-1]["stock_sk"] + 1
    bars = [make_bar(orphan_key, "2024-03-11 09:00", 5)]
    for key in [orphan_key] + [row["stock_sk"] for row in companies[:-1]]:
        prices = rng.choice([PRICES] * 4 + [[7], [None], [7] * 30 + [70]])
        step = rng.choice([300, 300, 300, 7, 3_600])
        times = {
            at(rng.choice(SESSION_STARTS))
            + timedelta(seconds=rng.randrange(0, 23_400, step))
            for _ in range(rng.choice([3, 200, 400]))
        }
        for time in sorted(times):
            base_inserted_at = datetime(2024, 3, 11, 23, 59, 59, tzinfo=timezone.utc)
            bars.append(
                make_bar(
                    key,
                    time,
                    **{column: rng.choice(prices) for column in warehouse.BAR_PRICES},
                    volume=rng.choice([100, 250, 2**40, 0, -5, None]),
                    dividends=rng.choice([0, 0, 0, 0.25, -1, None]),
                    stock_splits=rng.choice([0] * 90 + [2, 0.5, 3, -2, None]),
                    inserted_at=base_inserted_at
                    + timedelta(seconds=rng.choice([0] * 5 + [1])),
                )
            )
    return rng.sample(bars, len(bars))


def _generate_quarters(rng: Random, companies: list[dict]) -> list[dict]:
    fiscal_dates = [
        date(year, month, 30) for year in (2022, 2023) for month in (3, 6, 9, 11, 12)
    ]
    fiscal_dates += [
        date(2023, 3, 31),
        date(2023, 12, 31),
        date(2024, 3, 3),
        date(2024, 3, 10),
    ]
    rows = []
    for cash_flow_sk in rng.sample(range(1, 900), 400):
        company = rng.choice(companies[:12])
        rows.append(
            {
                "cash_flow_sk": cash_flow_sk,
                "stock_sk": rng.choice([company["stock_sk"]] * 6 + [None, 0, 500]),
                "stock_symbol": rng.choice([company["stock_symbol"]] * 9 + ["gone"]),
                "fiscal_date": rng.choice(fiscal_dates),
                "inserted_at": company["inserted_at"],
            }
            | {
                metric: rng.choice([100, -40, 60, 60.01, 0, None])
                for metric in STORED_METRICS
            }
        )
    return rows


def _random_landed_time(rng: Random) -> datetime:
    jitter = rng.choice([0, 0, 0, -0.5, -0.500001, 0.499999, 0.5])
    seconds = rng.randrange(0, 23_400, rng.choice([300, 1_800])) + jitter
    return at(rng.choice(SESSION_STARTS[1:])) + timedelta(seconds=seconds)


def _generate_long_prices(rng: Random) -> list[dict]:
    return [
        {
            "ingest_seq": seq,
            "fetched_at": at("2024-03-10 22:00")
            + timedelta(seconds=rng.randrange(60_000) / 4),
            "datetime": rng.choice([_random_landed_time(rng)] * 20 + [None]),
            "ticker": rng.choice(LANDED_SYMBOLS),
        }
        | {metric: rng.choice(FLOATS) for metric in landing.BAR_METRICS}
        for seq in rng.sample(range(-1_000, 9_000), 1_200)
    ]


def _generate_wide_prices(rng: Random, columns: list[str]) -> list[dict]:
    rows = []
    for seq in range(150):
        values = rng.choice([FLOATS, [math.nan, None], [math.nan] * 9 + [0.0]])
        measures = {column: rng.choice(values) for column in columns}
        rows.append(
            {"ingest_seq": seq * 100, "datetime": _random_landed_time(rng)} | measures
        )
    return rows


def _random_info(rng: Random) -> dict | None:
    names = ["shortName", "shortname", "city", "zip", "sector", "phone", "other"]
    values = ["Alpha", "ALPHA", " Øslo ", "01234", "Ждан", "", None]
    entries = {name: rng.choice(values) for name in rng.sample(names, 4)}
    return rng.choice([entries] * 6 + [{}, None])


def _random_amounts(rng: Random, values: list) -> dict | None:
    entries = {quarter: rng.choice(values) for quarter in rng.sample(QUARTERS, 3)}
    return rng.choice([entries] * 6 + [{"2023-06-30": 100.0}, {}, None])


def _generate_profiles(rng: Random) -> list[tuple]:
    return [
        (seq * 3, rng.choice(LANDED_SYMBOLS), _random_info(rng))
        for seq in range(-5, 80)
    ]


def _generate_archived_profiles(rng: Random) -> list[tuple]:
    sectors = [{"sector": sector} for sector in ("Tech", "TECH", "Energy", "")]
    return [
        (
            seq,
            _random_landed_time(rng),
            symbol,
            rng.choice([*sectors, _random_info(rng)]),
        )
        for seq, symbol in enumerate(rng.choices(LANDED_SYMBOLS, k=500))
    ]


def _generate_exported_quarters(rng: Random) -> list[tuple]:
    dates = [
        *QUARTERS,
        "2023-06-30 23:59:59",
        "20231231",
        "03/30/2023",
        "30-JUN-2023",
        None,
    ]
    dates += [
        "06/31/2023",
        "3/30/2023",
        "2023",
        "0000-03-31",
        "-2023-03-31",
        "30-June-2023",
    ]
    return [
        (seq, symbol, rng.choice(dates), *rng.choices(AMOUNTS, k=3), seq)
        for seq, symbol in enumerate(rng.choices(LANDED_SYMBOLS, k=250))
    ]


def _generate_statements(rng: Random) -> list[tuple]:
    return [
        (seq, symbol, line_item, _random_amounts(rng, AMOUNTS))
        for seq, symbol in enumerate(rng.choices(LANDED_SYMBOLS, k=70))
        for line_item in rng.sample(LINE_ITEMS, 5)
    ]


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for seq in range(300):
        feed = rng.choice(["profiles", "statements"])
        amounts = _random_amounts(rng, [1.5, -2, 3e30, None] * 4 + ["1", "NaN", True])
        fields = [
            ("stock_symbol", rng.choice([*LANDED_SYMBOLS, 7, ["AAA"]])),
            ("info", rng.choice([_random_info(rng)] * 6 + ["n/a", "", [], 3])),
            ("line_item", rng.choice([*LINE_ITEMS, "", 1, None])),
            ("amounts", rng.choice([amounts] * 6 + ["n/a", []])),
            ("request", {"attempt": 2}),
        ]
        body = json.dumps(dict(rng.sample(fields, rng.choice([5, 5, 4]))))
        malformed = [
            body[:-1],
            body + body,
            f"{body},{body}",
            f"{body}]}}",
            f"{body} x",
            f"[{body}]",
        ]
        malformed += [body.replace('"', "'"), "<html>", "null", "", None]
        rows.append(
            (seq, feed, rng.choice([body, body, f" {body} ", rng.choice(malformed)]))
        )
    return rows

"""Row-by-row reference implementations of the company and cash-flow merges in plain Python."""

import math
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from tests.support import read_input_table
from tickloom.sources.landing import PROFILES, QUARTER_EXPORT, STATEMENTS
from tickloom.sources.warehouse import CASHFLOW_RESERVED_COLUMNS, COMPANY_ATTRIBUTES


def merge_profiles(
    data_dir: str, existing_rows: list[dict], run_time
) -> dict[str, dict]:
    """Upsert profiles and return the companies by symbol. Inserted rows have no ``stock_sk``."""
    companies = {row["stock_symbol"]: dict(row) for row in existing_rows}
    profiles = read_input_table(data_dir, PROFILES).to_pylist()
    for profile in sorted(profiles, key=itemgetter("ingest_seq")):
        if symbol := (profile["stock_symbol"] or "").lower():
            info = dict(profile["info"] or [])
            info["company_name"] = info.get("shortName")
            row = companies.setdefault(symbol, {"stock_symbol": symbol})
            for name in COMPANY_ATTRIBUTES:
                row[name] = (info.get(name) or "").lower() or None
            row["inserted_at"] = run_time
    return companies


def merge_statements(
    data_dir: str, existing_rows: list[dict], sk_by_symbol: dict, run_time
) -> list[dict]:
    """Upsert statements and return the cash-flow rows. Inserted rows have no ``cash_flow_sk``."""
    metrics = set()
    amounts_by_quarter = defaultdict(lambda: defaultdict(list))
    for line in read_input_table(data_dir, STATEMENTS).to_pylist():
        metric, symbol = (
            line["line_item"].lower().replace(" ", "_"),
            line["stock_symbol"] or "",
        )
        if line["amounts"] and metric not in CASHFLOW_RESERVED_COLUMNS:
            metrics.add(metric)
            for date_str, amount in line["amounts"]:
                if _parse_iso_date(date_str) and symbol.lower() in sk_by_symbol:
                    quarter_key = (
                        line["ingest_seq"],
                        symbol.lower(),
                        _parse_iso_date(date_str),
                    )
                    amounts_by_quarter[quarter_key][metric].extend(
                        _round_to_cents(amount)
                    )

    rows = [dict.fromkeys(metrics) | row for row in existing_rows]
    for (_, symbol, fiscal_date), amounts in sorted(amounts_by_quarter.items()):
        for row in _get_or_create_quarter_rows(
            rows, sk_by_symbol[symbol], symbol, fiscal_date, run_time
        ):
            row.update(
                {metric: max(amounts[metric], default=None) for metric in metrics}
            )
    return rows


def merge_export(
    data_dir: str, existing_rows: list[dict], sk_by_symbol: dict, run_time
) -> tuple[list, dict]:
    """Upsert exported quarters and return the cash-flow rows and reject reasons by ``ingest_seq``."""
    rows = list(map(dict, existing_rows))
    reject_reasons = {}
    for source_row in (
        read_input_table(data_dir, QUARTER_EXPORT).sort_by("ingest_seq").to_pylist()
    ):
        values = {
            name.lower().replace(" ", "_"): value for name, value in source_row.items()
        }
        seq = values.pop("ingest_seq")
        symbol = (values["stock_symbol"] or "").lower()
        fiscal_date = _parse_export_date((values["fiscal_date"] or "").strip(" "))
        if not fiscal_date or symbol not in sk_by_symbol:
            reject_reasons[seq] = "unknown_symbol" if fiscal_date else "bad_date"
            continue
        for row in _get_or_create_quarter_rows(
            rows, sk_by_symbol[symbol], symbol, fiscal_date, run_time
        ):
            for metric in values.keys() - CASHFLOW_RESERVED_COLUMNS:
                row[metric] = max(_round_to_cents(values[metric]), default=None)
    return rows, reject_reasons


def merge_statement_lines(
    lines: list[dict], existing_rows: list[dict], sk_by_symbol: dict, run_time
) -> list[dict]:
    """Upsert parsed statement lines and return the cash-flow rows. Each line sets only its own metric."""
    rows = list(map(dict, existing_rows))
    for line in sorted(lines, key=itemgetter("ingest_seq")):
        metric = line["line_item"].lower().replace(" ", "_")
        symbol = line["stock_symbol"].lower()
        for date_str, amount in line["amounts"] or []:
            if (
                _parse_iso_date(date_str)
                and symbol in sk_by_symbol
                and metric not in CASHFLOW_RESERVED_COLUMNS
            ):
                for row in _get_or_create_quarter_rows(
                    rows,
                    sk_by_symbol[symbol],
                    symbol,
                    _parse_iso_date(date_str),
                    run_time,
                ):
                    row[metric] = max(_round_to_cents(amount), default=None)
    return rows


def _get_or_create_quarter_rows(
    rows: list[dict], stock_sk: int, symbol: str, fiscal_date: date, run_time
) -> list[dict]:
    """Return the rows for a company and fiscal date, appending a new row if none match."""
    if matches := [
        row
        for row in rows
        if (row["stock_sk"], row["fiscal_date"]) == (stock_sk, fiscal_date)
    ]:
        return matches
    rows.append(
        {"stock_sk": stock_sk, "stock_symbol": symbol, "fiscal_date": fiscal_date}
    )
    rows[-1]["inserted_at"] = run_time
    return rows[-1:]


def _parse_export_date(date_str: str) -> date | None:
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y%m%d", "%m/%d/%Y", "%d-%b-%Y"):
        with suppress(ValueError):
            if (parsed := datetime.strptime(date_str, fmt)).strftime(
                fmt
            ).lower() == date_str.lower():
                return parsed.date()
    return None


def _parse_iso_date(date_str: str) -> date | None:
    try:
        return (
            date.fromisoformat(date_str)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", date_str)
            else None
        )
    except ValueError:
        return None


def _round_to_cents(amount: float | None) -> list[Decimal]:
    if amount is None or not math.isfinite(amount) or abs(amount) >= 1e22:
        return []
    return [Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)]

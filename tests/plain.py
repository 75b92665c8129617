"""Row-by-row reference implementation of the parsing and cleaning rules in plain Python."""

import csv
import io
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from primaledger.schema import (
    DATE_COLUMNS,
    EXTERNAL_NAMES,
    MONEY_COLUMNS,
    RECORD_COLUMNS,
)

MOJIBAKE_SEQUENCES = ("Ãƒâ€˜", "Ã\x83â\x80\x98", "Ã\x83Æ\x92Ã¢â\x82¬Ë\x9c")


def table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_integer(text: str | None) -> int | None:
    is_integer = re.fullmatch(r"[+-]?[0-9]+", text or "")
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def number(text: str | None) -> float | None:
    try:
        return float(text) if set(text or "?") <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


def day(text: str | None, padded: bool = False) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    if not match or (padded and len(text) < 10):
        return None
    try:
        return date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def cents(amount: float | None) -> float | None:
    if amount is None or not abs(amount) < 1e20:
        return amount
    return float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def stripped(name: str | None) -> str | None:
    return name and "".join(c for c in name if c.isascii() or c in "ñÑáéíóúÁÉÍÓÚ")


def _fill_missing_amounts(record: dict) -> dict:
    missing = [
        n
        for n in ("net_premium", "expenses")
        if record[n] is None or math.isnan(record[n])
    ]
    return record | dict.fromkeys(missing, 0.0)


def basic(record: dict) -> dict:
    cleaned = _fill_missing_amounts(record) | {
        name: day(record[name]) for name in DATE_COLUMNS
    }
    method = record["payment_method"]
    return cleaned | {
        "client": record["client"]
        and re.sub("|".join(MOJIBAKE_SEQUENCES), "Ñ", record["client"]),
        "amount": record["amount"] or None,
        "payment_method": "TARJETA_CREDITO" if "CREDITO" in (method or "") else method,
        "year_month": cleaned["registered_on"]
        and cleaned["registered_on"].isoformat()[:7],
    }


def enriched(record: dict) -> dict:
    registered, issued = (day(record[name], padded=True) for name in DATE_COLUMNS)
    method = record["payment_method"]
    return _fill_missing_amounts(record) | {
        "registered_on": registered,
        "issued_on": issued,
        "client": stripped(record["client"]),
        "insurer": stripped(record["insurer"]),
        "amount": cents(record["amount"]) or None,
        "payment_method": "NO_ESPECIFICADO" if method is None else method,
        "days_to_register": (
            (registered - issued).days if registered and issued else None
        ),
        "quarter": registered and (registered.month + 2) // 3,
    }


def to_message_record(raw_record: dict) -> dict:
    return {
        name: (
            (number(raw_record[name]) or 0.0)
            if name in MONEY_COLUMNS
            else (raw_record[name] or "")
        )
        for name in RECORD_COLUMNS
    }


def parse_csv_records(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if row
    ]


def parse_by_header(content: bytes) -> list[dict]:
    header, *records = parse_csv_records(content) or [[]]
    rows = [dict(zip(header, record + [None] * len(header))) for record in records]
    return [
        {name: row.get(key) or None for name, key in EXTERNAL_NAMES.items()}
        for row in rows
    ]


def _split_cells_without_escape(line: str) -> list[str]:
    """Split a CSV line, keeping quoted fields with doubled quotes verbatim up to the next comma.

    If the first run of inner quotes ends the field, the outermost quotes are stripped.
    """
    field_pattern = r'"([^"]*"*)"(?=,|$)|("[^"]*""[^,]*)|"([^"]*)"?|([^,]*)'
    return [
        "".join(groups) for groups in re.findall(f",(?:{field_pattern})", f",{line}")
    ]


def parse_by_position(content: bytes, doubled_quotes: bool) -> list[dict]:
    text = content.decode("latin-1")
    lines = [line for line in re.split("\r\n|\n|\r", text) if line.strip(" \t")]
    records = []
    for line in lines[1:]:
        fields = (
            next(csv.reader([line]))
            if doubled_quotes
            else _split_cells_without_escape(line)
        )
        record = {
            name: field or None
            for name, field in zip(RECORD_COLUMNS, fields + [None] * 11)
        }
        amounts = {name: number(record[name]) for name in MONEY_COLUMNS}
        records.append(
            record | amounts | {"income_id": parse_integer(record["income_id"])}
        )
    return records


def values(records: Iterable[dict]) -> list[tuple]:
    return [tuple(record.values()) for record in records]

"""Small versions of the four source tables, with a high proportion of edge cases.

All names and figures are synthetic, and the mojibake is intentional.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from primaledger import schema
from primaledger.schema import EXTERNAL_NAMES, MONEY_COLUMNS, RECORD_COLUMNS
from tests.plain import MOJIBAKE_SEQUENCES

SCHEMAS = {
    "policy_income": schema.LEDGER_SCHEMA,
    "income_text": schema.DELIVERY_SCHEMA,
    "income_files": schema.EXPORT_ARCHIVE_SCHEMA,
    "income_messages": schema.ENVELOPE_SCHEMA,
}
HEADER = list(EXTERNAL_NAMES.values())
# DST starts that night in the test time zone: clocks skip from 02:00 to 03:00.
FIRST_ARRIVAL = datetime(2025, 3, 8, 23, 0)

EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "5/3/2024",
        "05/3/2024",
        "31/02/2024",
        "29/02/2023",
        "29/02/2024",
        "5/3/24",
    ),
    *(
        "2024-03-05",
        " 05/03/2024",
        "05/03/2024\n",
        "05/03/2024 0:00",
        "005/3/2024",
        "٠٥/٠٣/٢٠٢٤",
    ),
    *(
        "01/01/0000",
        "01/01/0999",
        "10/10/1582",
        "31/12/9999",
        "00/01/2024",
        "01/13/2024",
    ),
]
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "N/A", "12,50", "$ 5"),
    *(" 7.5 ", "+.5", "5.", "1.2E+06", "-", "0", "1e"),
]
EDGE_CASE_IDS = [
    None,
    "",
    " 7",
    "7 ",
    "+7",
    "-7",
    "007",
    "7.0",
    "ING-7",
    str(2**63 - 1),
    str(2**63),
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.004,
    -0.004,
    0.005,
    1.005,
    -2.675,
    0.1,
    0.2,
    0.3,
    9e8,
    -100.0,
]
EDGE_CASE_POLICIES = [None, "", "0", "S/N", "PENDIENTE"]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
INSURERS = [
    *(None, "", "®"),
    *("ANDINA", "ANDINA", "ANDINA®", "andina", "ANDINA ", "BOREAL, S.A.", "CENIT"),
]
METHODS = [
    None,
    "",
    " ",
    "EFECTIVO",
    "credito",
    "CRÉDITO",
    "A CREDITO",
    "NO_ESPECIFICADO",
    '"X"',
]
ADVISORS = [
    None,
    "",
    "ASESOR A",
    "ASESOR A",
    "Asesor A",
    "ASESOR\r\nB",
    "\\N",
    "#C",
    "😀",
    "ﬁ",
]
CLIENTS = [
    *(
        None,
        "",
        " ",
        "¿¿¿",
        "A",
        "B",
        "AB",
        "BA",
        "MUÑOZ",
        "MUNOZ",
        "MUÑOZ",
        "Muñoz",
        "MUOZ",
    ),
    *(f"MU{mojibake}OZ" for mojibake in MOJIBAKE_SEQUENCES),
    *(
        'RUIZ "EL SOL", S.A.',
        'TALLER "SOL"',
        "LÓPEZ\nSEDE NORTE",
        "\tSOTO ",
        "VEGA 🚗",
        "AGÜERO",
    ),
    *("UNIÓN " * 40 + suffix for suffix in ("A", "B", "")),
    *(f"CLIENTE {number}" for number in range(30)),
]


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write the four tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return data_dir


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        policy_income=_make_ledger(rng),
        income_text=[{"row_no": 3 * index} | _make_cells(rng) for index in range(300)],
        income_files=_make_files(rng),
        income_messages=_make_messages(rng),
    )


def _maybe_edge_case(rng: random.Random, edge_cases: list, typical_value):
    return rng.choice(edge_cases) if rng.random() < 0.3 else typical_value


def _make_record(rng: random.Random) -> dict:
    def make_date() -> str | None:
        typical_value = (
            f"{rng.randint(1, 28):02}/{rng.randint(1, 12):02}/{rng.randint(2021, 2024)}"
        )
        return _maybe_edge_case(rng, EDGE_CASE_DATES, typical_value)

    def make_amount() -> float | None:
        typical_value = rng.choice([100.0, 250.5, rng.randint(1, 10**6) / 1000])
        return _maybe_edge_case(rng, EDGE_CASE_AMOUNTS, typical_value)

    return {
        "income_id": _maybe_edge_case(
            rng, [None, 7, -7, 2**40, 2**63 - 1], rng.randint(1, 400)
        ),
        "registered_on": make_date(),
        "insurer": rng.choice(INSURERS),
        "policy_no": _maybe_edge_case(
            rng, EDGE_CASE_POLICIES, f"{rng.randint(1, 900):04}"
        ),
        "issued_on": make_date(),
        "advisor": rng.choice(ADVISORS),
        "client": rng.choice(CLIENTS),
        "net_premium": make_amount(),
        "expenses": make_amount(),
        "amount": make_amount(),
        "payment_method": rng.choice(METHODS),
    }


def _make_ledger(rng: random.Random) -> list[dict]:
    records = [_make_record(rng) for _ in range(700)]
    records += [
        _make_record(rng) | {name: value}
        for name in MONEY_COLUMNS
        for value in NON_FINITE_VALUES
    ]
    renewals = [
        record | {"issued_on": "01/06/2023"} for record in rng.sample(records, 60)
    ]
    return records + renewals + records[-40:] + 2 * [dict.fromkeys(RECORD_COLUMNS)]


def _make_cells(rng: random.Random) -> dict:
    record = _make_record(rng)
    money_cells = {
        name: _maybe_edge_case(rng, EDGE_CASE_NUMBERS, str(record[name]))
        for name in MONEY_COLUMNS
    }
    return (
        record
        | money_cells
        | {"income_id": _maybe_edge_case(rng, EDGE_CASE_IDS, str(record["income_id"]))}
    )


def _make_export(rng: random.Random, header: list[str]) -> bytes:
    newline = rng.choice(["\n", "\r\n", "\r"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = []
    for row in [
        header,
        *(_make_export_row(rng, header) for _ in range(rng.randint(5, 40))),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    text = (
        rng.choice(["", "", newline]) + newline.join(lines) + rng.choice(["", newline])
    )
    return text.encode("latin-1", "replace")


def _make_export_row(rng: random.Random, header: list[str]) -> list:
    cells = list(_make_cells(rng).values())
    return _maybe_edge_case(
        rng, [[], header, cells[:4], [*cells, "x", "y"], [""] * 11], cells
    )


def _make_files(rng: random.Random) -> list[dict]:
    headers = [
        *6 * [HEADER],
        HEADER[::-1],
        HEADER[:-1],
        [*HEADER, "Observaciones"],
        [*HEADER, "Nombre_Cliente"],
        [name.lower() for name in HEADER],
    ]
    contents = [_make_export(rng, header) for header in headers]
    contents += [b'header\n1,,"TUBO 5""",2\n3,,"""",4\n5,,"""A""",6\n7,,"TUBO 5"""']
    contents += [contents[0], b"", b"\r\n\n", ",".join(HEADER).encode()]
    return [
        {
            "file_id": 1000 * index - 1,
            "file_name": "_same: name*.csv.gz",
            "landed_at": FIRST_ARRIVAL + timedelta(minutes=rng.randint(0, 300)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_payload(rng: random.Random, arrived_at: datetime) -> bytes | None:
    delay = rng.choice([0, 0.25, 5, 599.999999, 600, 600.000001, -30, 90_000, -200_000])
    sent_at = (arrived_at - timedelta(seconds=delay)).isoformat()
    edge_case_times = [
        None,
        "",
        f"{sent_at}Z",
        sent_at.replace("T", " "),
        "2025-02-30T10:00:00",
    ]
    record = _make_record(rng)
    record["income_id"] = _maybe_edge_case(
        rng, [*EDGE_CASE_IDS, 12], str(rng.randint(350, 450))
    )
    record["amount"] = _maybe_edge_case(
        rng, ["12.5", True, [1], {"a": 1}, 12], record["amount"]
    )
    fields = {
        "timestamp": _maybe_edge_case(rng, edge_case_times, sent_at),
        "Origen": {"intentos": [1, 2]},
    }
    fields |= {
        EXTERNAL_NAMES[name]: value
        for name, value in record.items()
        if rng.random() < 0.95
    }
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        " ",
        "{}",
        "null",
        "12",
        "hola",
        f"[{text}]",
        text[:-1],
        text[:50],
    ]
    payload = rng.choice(malformed) if rng.random() < 0.15 else text
    return None if payload is None else payload.encode()


def _make_messages(rng: random.Random) -> list[dict]:
    messages, arrived_at = [], FIRST_ARRIVAL
    next_offset = {0: 0, 1: 2**20 - 50, 7: 2**40}
    for _ in range(600):
        arrived_at += timedelta(seconds=rng.choice([0, 15, 60]))
        partition = rng.choice(list(next_offset))
        next_offset[partition] += rng.choice([1, 1, 3])
        is_retry = messages and rng.random() < 0.15
        payload = (
            rng.choice(messages)["payload"]
            if is_retry
            else _make_payload(rng, arrived_at)
        )
        position = {"topic_partition": partition, "log_offset": next_offset[partition]}
        messages.append(position | {"arrived_at": arrived_at, "payload": payload})
    return messages

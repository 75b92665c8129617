"""Test queries over the archived CSV exports against the plain Python reference implementation."""

import math

import pytest

from primaledger.plans.jobs.basic import basic_clean_export
from primaledger.plans.jobs.enriched import enriched_clean_export
from primaledger.plans.jobs.publisher import (
    publish_and_stream_reports,
    publish_income_messages,
)
from primaledger.plans.jobs.scans import (
    scan_csv_by_header,
    scan_csv_latin1,
    scan_csv_quoted,
)
from primaledger.plans.quality.export_files import csv_file_audit
from tests import plain
from tests.awkward_tables import HEADER
from tests.comparison import assert_same_rows


@pytest.fixture
def files(data_dir) -> dict[int, bytes]:
    return {
        row["file_id"]: row["content"] for row in plain.table(data_dir, "income_files")
    }


def parse_typed_records(files: dict[int, bytes], doubled_quotes: bool) -> list[dict]:
    return [
        row
        for content in files.values()
        for row in plain.parse_by_position(content, doubled_quotes)
    ]


def parse_message_records(files: dict[int, bytes]) -> list[dict]:
    return [
        plain.to_message_record(row)
        for content in files.values()
        for row in plain.parse_by_header(content)
    ]


@pytest.mark.parametrize(
    "scan, doubled", [(scan_csv_latin1, False), (scan_csv_quoted, True)]
)
def test_scans_by_position(spark, data_dir, files, scan, doubled):
    expected = parse_typed_records(files, doubled)
    records_df = scan(spark, str(data_dir))
    assert_same_rows(records_df, plain.values(expected))
    assert_same_rows(
        records_df.select("amount"), [(row["amount"],) for row in expected]
    )


def test_scan_by_header(spark, data_dir, files):
    expected = [
        (file_id, *row.values())
        for file_id, content in files.items()
        for row in plain.parse_by_header(content)
    ]
    assert_same_rows(scan_csv_by_header(spark, str(data_dir)), expected)


def test_basic_job(spark, data_dir, files):
    expected = map(plain.basic, parse_typed_records(files, doubled_quotes=False))
    assert_same_rows(basic_clean_export(spark, str(data_dir)), plain.values(expected))


def test_enriched_job(spark, data_dir, files):
    expected = map(plain.enriched, parse_typed_records(files, doubled_quotes=True))
    assert_same_rows(
        enriched_clean_export(spark, str(data_dir)), plain.values(expected)
    )


def test_published_messages(spark, data_dir, files):
    messages_df = publish_income_messages(spark, str(data_dir))
    assert_same_rows(
        messages_df.drop("ingested_at"), plain.values(parse_message_records(files))
    )
    assert messages_df.filter(
        "try_cast(ingested_at AS timestamp_ntz) IS NULL"
    ).isEmpty()


def test_reports_on_published_messages(spark, data_dir, files):
    records = parse_message_records(files)

    def compute_total_and_mean(rows: list[dict]) -> tuple[float, float]:
        total = round(math.fsum(row["amount"] for row in rows), 4)
        return total, plain.cents(round(total / len(rows), 8))

    expected = [
        (
            field,
            key,
            len(rows),
            *(compute_total_and_mean(rows) if field == "insurer" else (None, None)),
        )
        + (None, None)
        for field in ("payment_method", "insurer", "advisor")
        for key, rows in plain.group_by(
            records, lambda row, field=field: row[field]
        ).items()
    ]
    amounts = [row["amount"] for row in records]
    amount_stats = (*compute_total_and_mean(records), min(amounts), max(amounts))
    expected.append(("amount", None, len(records), *map(plain.cents, amount_stats)))
    assert_same_rows(publish_and_stream_reports(spark, str(data_dir)), expected)


def header_status(header: list[str] | None) -> str:
    if header is None:
        return "empty"
    if set(HEADER) - set(header):
        return "missing_columns"
    if len(header) > len(HEADER):
        return "extra_columns"
    return "ok" if header == HEADER else "reordered"


def test_file_audit(spark, data_dir, files):
    expected = []
    for file_id, content in files.items():
        header, *records = plain.parse_csv_records(content) or [None]
        counts = (
            len(records),
            sum(len(record) < len(header) for record in records),
            sum(len(record) > len(header) for record in records),
            sum(bool({"\r", "\n"} & set("".join(record))) for record in records),
            records.count(header),
        )
        expected.append((file_id, header_status(header), *counts))
    assert_same_rows(csv_file_audit(spark, str(data_dir)), expected)

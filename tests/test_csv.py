"""Test split reads of large CSV files and CSV write/read round trips."""

import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length

from primaledger import filesystem
from primaledger.schema import EXTERNAL_NAMES
from primaledger.sources import raw_files
from primaledger.sources.csv import (
    EXPORT_ENCODING,
    bind_by_header,
    read_by_header,
    read_by_position,
    read_report,
    read_single_file,
    write_report,
    write_single_file,
)
from primaledger.sources.csv_records import read_splits
from tests import plain
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "\\N",
    "null",
    'a\0"\0b',
    *(
        "".join(parts)
        for size in range(4)
        for parts in product('ñ,"\\\r\n #', repeat=size)
    ),
]


@pytest.mark.parametrize("chunk_bytes", [3, 40, 1500])
def test_split_reads_match_whole_file_parsing(
    spark, awkward_dir, tmp_path, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    fields = [
        "1",
        "",
        '5" TUBO',
        '"a\nb"',
        '"\n\n\n"',
        '"a,""b""\r\n""c"',
        '""',
        '",\n,"',
    ]
    records = (",".join(rng.choices(fields, k=3)) for _ in range(500))
    edge_case_csv = "\n".join(
        ["", "", "Nombre_Cliente,Otro,ID_Ingreso", *records]
    ).encode()
    contents = [
        edge_case_csv,
        *(row["content"] for row in plain.table(awkward_dir, "income_files")),
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content)

    splits_df = read_splits(
        spark, str(tmp_path), EXPORT_ENCODING, chunk_bytes=chunk_bytes
    )
    expected = [
        (f"{file_id}.csv", *row.values())
        for file_id, content in enumerate(contents)
        for row in plain.parse_by_header(content)
    ]
    assert_same_rows(bind_by_header(splits_df, EXTERNAL_NAMES), expected)
    assert splits_df.filter(col("source_file") == "0.csv").count() > 5


@pytest.mark.parametrize("chunk_bytes", [100, 10**6])
def test_bom_line_endings_and_unclosed_quotes_across_chunk_sizes(
    spark, tmp_path, chunk_bytes
):
    expected = []
    for file_id, (bom, newline) in enumerate(
        product(["", "ï»¿"], ["\n", "\r\n", "\r"])
    ):
        lines = [f'{n},"A{newline}B"' for n in range(100)] + ['7,"NEVER, CLOSED']
        lines += ['8,""'] * 200
        content = bom + newline.join(["ID_Ingreso,Nombre_Cliente", *lines])
        name = f"año 100% {file_id}.csv"
        (tmp_path / name).write_bytes(content.encode("latin-1"))
        rows = [(str(n), f"A{newline}B") for n in range(100)]
        rows += [("7", "NEVER, CLOSED"), *[("8", None)] * 200]
        # When decoded as Latin-1, the BOM becomes part of the first column name.
        expected += [
            (name, None if bom else income_id, client) for income_id, client in rows
        ]

    splits_df = read_splits(
        spark, str(tmp_path), EXPORT_ENCODING, chunk_bytes=chunk_bytes
    )
    records_df = bind_by_header(splits_df, EXTERNAL_NAMES)
    assert_same_rows(records_df.select("source_file", "income_id", "client"), expected)
    max_split_length = F.max(length(array_join("records", "")))
    assert splits_df.agg(max_split_length).first()[0] <= 2 * chunk_bytes


def test_all_short_valid_inputs_match_python_csv_parser(spark, tmp_path):
    def is_valid_csv(text: str) -> bool:
        try:
            list(csv.reader(io.StringIO(text, newline=""), strict=True))
        except csv.Error:
            return False
        return True

    texts = ("".join(parts) for parts in product('a,"\n', repeat=7))
    header = ",".join(EXTERNAL_NAMES.values())
    content = "\n".join([header, *filter(is_valid_csv, texts)]).encode()
    (tmp_path / "all.csv").write_bytes(content)
    for chunk_bytes in (17, len(content)):
        splits_df = read_splits(
            spark, str(tmp_path), EXPORT_ENCODING, chunk_bytes=chunk_bytes
        )
        records_df = bind_by_header(splits_df, EXTERNAL_NAMES).drop("source_file")
        assert_same_rows(records_df, plain.values(plain.parse_by_header(content)))


def test_reads_large_files_from_hadoop_only_filesystem(spark, tmp_path):
    content = b"ID_Ingreso,Nombre_Cliente\r\n" + b'1,"A\r\nB"\r\n2,C\n3,"D\rE"\r' * 50
    (tmp_path / "large.csv").write_bytes(content)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.exports.link./landing"
    hadoop_conf.set(mount_key, tmp_path.as_uri())
    try:
        splits_df = read_splits(
            spark, "viewfs://exports/landing", EXPORT_ENCODING, chunk_bytes=100
        )
        records_df = bind_by_header(splits_df, EXTERNAL_NAMES).drop("source_file")
        assert_same_rows(records_df, plain.values(plain.parse_by_header(content)))
    finally:
        hadoop_conf.unset(mount_key)


def test_long_fields_are_not_truncated(spark, tmp_path):
    name = 'A "B", C\n' * 50_000
    with open(tmp_path / "long.csv", "w", newline="") as file:
        csv.writer(file).writerows([["Nombre_Cliente"], [name]])
    assert [row.client for row in read_by_header(spark, str(tmp_path)).collect()] == [
        name
    ]


def test_doubled_quotes_without_escape(spark, tmp_path):
    cases = {
        '"TUBO 5"""': 'TUBO 5""',
        '""""': '""',
        '"""A"""': '"""A"""',
        '"EL ""SOL"" SA"': '"EL ""SOL"" SA"',
    }
    lines = [f"{income_id},,{field},9" for income_id, field in enumerate(cases)]
    (tmp_path / "quotes.csv").write_text("\n".join(["header", *lines]))
    records_df = read_by_position(spark, str(tmp_path), doubled_quotes=False)
    expected = [(income_id, text, "9") for income_id, text in enumerate(cases.values())]
    assert_same_rows(records_df.select("income_id", "insurer", "policy_no"), expected)


def test_report_round_trip_is_lossless(spark, tmp_path):
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    report_df = spark.createDataFrame(rows, "first string, n bigint, last string")
    write_report(report_df, str(tmp_path))
    assert_same_rows(read_report(spark, str(tmp_path), report_df.schema), rows)


@pytest.fixture(params=["placing", "copying", "concatenating"])
def joins_files(spark, request, monkeypatch):
    """Yield whether the filesystem supports native concat (the local one does without checksums)."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    raw_local_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    overrides = raw_local_conf if request.param == "concatenating" else {}
    if request.param == "copying":
        monkeypatch.setattr(raw_files, "_place_parts", raw_files._copy_parts)
    else:
        monkeypatch.delattr(raw_files, "_copy_parts")
    for key, value in overrides.items():
        hadoop_conf.set(key, value)
    yield bool(overrides)
    for key in overrides:
        hadoop_conf.unset(key)


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "records.csv"
    write_single_file(spark.range(2), str(path))
    with pytest.raises(Exception, match="made up"):
        write_single_file(
            spark.range(2).selectExpr("int(raise_error('made up')) AS id"), str(path)
        )
    assert list(tmp_path.iterdir()) == [path]
    assert path.read_text() == "id\n0\n1\n"


def test_single_file_export_overwrites_and_round_trips(spark, tmp_path, joins_files):
    path = tmp_path / "año 2024" / "records.csv"
    assert filesystem.can_concatenate(spark, str(path)) == joins_files
    df = spark.createDataFrame(
        enumerate(EDGE_CASE_TEXTS), "n bigint, text string"
    ).repartition(5)
    write_single_file(df.union(df), str(path))
    write_single_file(df, str(path))

    trimmed = [
        (n, (text or "").strip() or None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(read_single_file(spark, str(path), df.schema), trimmed)
    assert list(path.parent.iterdir()) == [path]
    with open(path, encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["n", "text"]
    assert_same_rows([(int(n), text or None) for n, text in rows], trimmed)

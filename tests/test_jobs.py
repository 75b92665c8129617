"""End-to-end tests for the CLI jobs, using a small export with hand-computed expected results."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from primaledger.cli import main
from primaledger.plans.jobs.basic import run_basic
from primaledger.plans.jobs.enriched import run_enriched
from primaledger.schema import EXTERNAL_NAMES
from tests.comparison import assert_same_rows, get_query_plan, rows_of

# Synthetic test data. The client name in record 6 contains deliberate mojibake for Ñ.
EXPORT_CSV = f"""{",".join(EXTERNAL_NAMES.values())}
1,15/01/2024,ANDINA,000101,10/01/2024,ASESOR A,MUÑOZ,80,5,100,EFECTIVO
2,20/01/2024,ANDINA,000102,20/01/2024,ASESOR A,MUÑOZ,160,10,200,TARJETA DE CREDITO
3,5/2/2024,BOREAL,000103,1/2/2024,ASESOR B,AGÜERO,240,15,300,CREDITO DIRECTO
4,29/02/2024,BOREAL,000104,02/03/2024,ASESOR B,LÓPEZ,,,0,EFECTIVO
5,01/04/2024,ANDINA®,000105,31/03/2024,ASESOR A,"RUIZ, S.A.",40,2.5,50.5,
6,31/02/2024,CENIT,000106,15/02/2024,ASESOR C,PE\xc3\x83\xe2\x80\x98A,abc,1,N/A,credito
7,15/01/2025,,000107,31/12/2024,,SOTO,320,20,400,CRÉDITO
8,30/06/2024,CENIT,000108,,ASESOR C,VEGA,1,0,0.004,TRANSFERENCIA
"""


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "oficina 1.csv").write_text(EXPORT_CSV, "latin-1")
    return str(landing_dir)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def read_csv_lines(csv_dir: Path) -> list[str]:
    (part_file,) = csv_dir.glob("*.csv")
    return part_file.read_text("utf-8").splitlines()


def test_basic_job(spark, landing, out, capsys):
    run_basic(spark, landing, str(out))
    result = run_basic(spark, landing, str(out))

    clients = [row.client for row in result.records.orderBy("income_id").collect()]
    assert clients == [
        "MUÑOZ",
        "MUÑOZ",
        "AGÜERO",
        "LÓPEZ",
        "RUIZ, S.A.",
        "PEÑA",
        "SOTO",
        "VEGA",
    ]
    expected_insurers = [
        ("ANDINA", 2),
        ("BOREAL", 2),
        ("CENIT", 2),
        (None, 1),
        ("ANDINA®", 1),
    ]
    assert rows_of(result.reports["insurers"]) == expected_insurers
    assert dict(rows_of(result.reports["payment_methods"])) == {
        None: 50.5,
        "CRÉDITO": 400.0,
        "EFECTIVO": 100.0,
        "TARJETA_CREDITO": 500.0,
        "TRANSFERENCIA": 0.004,
        "credito": None,
    }
    expected_months = [
        (None, 1, 1),
        ("2024-01", 2, 2),
        ("2024-02", 2, 3),
        ("2024-04", 1, 4),
    ]
    assert rows_of(result.reports["months"])[:4] == expected_months
    assert len((out / "records.csv").read_text("utf-8").splitlines()) == 9
    assert re.search(r"\|ANDINA +\|2 +\|\n\|BOREAL", capsys.readouterr().out)


def test_enriched_job(spark, landing, out):
    (out / "records" / "quarter=4").mkdir(parents=True)
    result = run_enriched(spark, landing, str(out), view="policies")

    columns = [
        "registered_on",
        "insurer",
        "client",
        "amount",
        "days_to_register",
        "quarter",
    ]
    assert rows_of(result.records.orderBy("income_id").select(columns)) == [
        (date(2024, 1, 15), "ANDINA", "MUÑOZ", 100.0, 5, 1),
        (date(2024, 1, 20), "ANDINA", "MUÑOZ", 200.0, 0, 1),
        (None, "BOREAL", "AGERO", 300.0, None, None),
        (date(2024, 2, 29), "BOREAL", "LÓPEZ", None, -2, 1),
        (date(2024, 4, 1), "ANDINA", "RUIZ, S.A.", 50.5, 1, 2),
        (None, "CENIT", "PEA", None, None, None),
        (date(2025, 1, 15), None, "SOTO", 400.0, 15, 1),
        (date(2024, 6, 30), "CENIT", "VEGA", None, None, 2),
    ]
    expected_top_clients = [
        "SOTO",
        "AGERO",
        "MUÑOZ",
        "RUIZ, S.A.",
        "LÓPEZ",
        "PEA",
        "VEGA",
    ]
    assert [
        row.client for row in result.reports["top_clients"].collect()
    ] == expected_top_clients
    expected_shares = {("EFECTIVO", 2, 100.0, 25.0), ("NO_ESPECIFICADO", 1, 50.5, 12.5)}
    assert set(rows_of(result.reports["payment_shares"])) > expected_shares
    assert read_csv_lines(out / "monthly_summary") == [
        "year,month,n,total,mean",
        ",,2,300.0,300.0",
        "2024,1,2,300.0,150.0",
        "2024,2,1,,",
        "2024,4,1,50.5,50.5",
        "2024,6,1,,",
        "2025,1,1,400.0,400.0",
    ]
    partition_dirs = {path.name for path in (out / "records").glob("quarter=*")}
    assert partition_dirs == {
        "quarter=1",
        "quarter=2",
        "quarter=__HIVE_DEFAULT_PARTITION__",
    }
    assert spark.catalog.isCached("policies")
    assert rows_of(spark.sql("SELECT count(*) FROM policies")) == [(8,)]


def test_small_input_files_are_compacted_in_output(spark, landing, out):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(100 * parallelism):
        Path(landing, f"{i}.csv").write_text(EXPORT_CSV, "latin-1")
    assert (
        len(run_basic(spark, landing, str(out)).records.inputFiles()) <= parallelism + 1
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_second_enriched_run_refreshes_table_and_view(spark, landing, out):
    run_enriched(spark, landing, str(out), view="policies")
    Path(landing, "oficina 2.csv").write_text(EXPORT_CSV, "latin-1")
    assert run_enriched(spark, landing, str(out), view="policies").records.count() == 16
    assert spark.table("policies").count() == 16


def test_quarter_filter_prunes_partitions(spark, landing, out):
    records_df = run_enriched(spark, landing, str(out), cache=False).records
    q2_df = records_df.filter(col("quarter") == 2)
    assert re.search(r"PartitionFilters: \[.*quarter#\d+ = 2", get_query_plan(q2_df))
    assert_same_rows(q2_df.select("income_id"), [(5,), (8,)])


def test_outputs_with_spanish_column_names(spark, landing, out, capsys):
    main(["basic", landing, str(out / "basic"), "--spanish-names", "--csv-parts"])
    header = ",".join([*EXTERNAL_NAMES.values(), "AnioMes_Registro"])
    assert read_csv_lines(out / "basic" / "records_csv")[0] == header

    query = "SELECT sum(Monto_Poliza) AS spring FROM polizas WHERE Trimestre = 2"
    main(
        [
            "enriched",
            landing,
            str(out),
            "--spanish-names",
            "--view",
            "polizas",
            "--sql",
            query,
        ]
    )
    assert (out / "records" / "Trimestre=1").is_dir()
    header = read_csv_lines(out / "monthly_summary")[0]
    assert header == "Año,Mes,Total_Polizas,Monto_Total,Promedio_Monto"
    stdout = capsys.readouterr().out
    assert re.search(r"\|spring\|\n.*\n\|50.5 *\|", stdout)
    assert "|Cantidad|Monto_Total|Porcentaje|" in stdout


def test_publish_then_stream(spark, landing, out, tmp_path):
    topic = str(tmp_path / "topic")
    checkpoint_dir = str(tmp_path / "progress")
    main(["publish", landing, topic])
    main(
        [
            "stream",
            topic,
            str(out),
            checkpoint_dir,
            "--sql",
            "SELECT count(*) AS n FROM income_records",
        ]
    )

    def read_report(report: str) -> list[str]:
        return read_csv_lines(out / report / "batch_id=0")

    assert read_report("payment_method")[:3] == [
        "payment_method,n",
        "EFECTIVO,2",
        '"",1',
    ]
    assert read_report("advisor") == [
        "advisor,n",
        "ASESOR A,3",
        "ASESOR B,2",
        "ASESOR C,2",
        '"",1',
    ]
    assert read_report("insurer") == [
        "insurer,n,total,mean",
        '"",1,400.0,400.0',
        "ANDINA,2,300.0,150.0",
        "BOREAL,2,300.0,150.0",
        "ANDINA®,1,50.5,50.5",
        "CENIT,2,0.004,0.0",
    ]
    assert read_report("amount") == [
        "n,total,mean,minimum,maximum",
        "8,1050.5,131.31,0.0,400.0",
    ]
    assert read_report("sql") == ["n", "8"]

    main(["stream", topic, str(out / "es"), f"{checkpoint_dir}-es", "--spanish-names"])
    header = read_csv_lines(out / "es" / "amount" / "batch_id=0")[0]
    assert header == "Total_Polizas,Suma_Total,Promedio,Minimo,Maximo"

    main(
        [
            "consume",
            "distinct-records",
            topic,
            str(out / "distinct"),
            f"{checkpoint_dir}-distinct",
        ]
    )
    assert spark.read.parquet(str(out / "distinct")).count() == 8


def test_audit_and_ingest(spark, landing, out):
    Path(landing, "vacío.csv").touch()
    main(["audit", landing, str(out / "audit")])
    audit_df = spark.read.csv(str(out / "audit"), header=True)
    expected = [("oficina 1.csv", "ok", "8"), ("vacío.csv", "empty", "0")]
    assert_same_rows(
        audit_df.select("source_file", "header_status", "n_records"), expected
    )

    main(["ingest", landing, str(out / "records"), str(out / "progress")])
    ingested_df = spark.read.parquet(str(out / "records"))
    assert rows_of(ingested_df.groupBy("source_file").count()) == [("oficina 1.csv", 8)]


def test_validation_with_and_without_repairs(spark, landing, out):
    repairable_csv = (
        "Monto_Poliza,ID_Ingreso,Fecha_Registro\n$ 1.200,ING-9,2024-03-05\n"
    )
    Path(landing, "oficina 2.csv").write_text(repairable_csv, "latin-1")
    for options, rejected_ids in (([], [("6",), ("ING-9",)]), (["--repair"], [("6",)])):
        main(["validate", landing, str(out), *options])
        assert_same_rows(
            spark.read.parquet(str(out / "quarantine")).select("income_id"),
            rejected_ids,
        )
    repaired = spark.read.parquet(str(out / "accepted")).filter("income_id = 9").first()
    assert (repaired.amount, repaired.registered_on) == (1200.0, date(2024, 3, 5))


def test_ledger_and_summary_update_incrementally(spark, landing, out, tmp_path):
    updates_dir = tmp_path / "amendments"
    topic = str(tmp_path / "topic")
    output_path = str(out / "saved")
    updates_dir.mkdir()
    (updates_dir / "a.csv").write_text("ID_Ingreso,Monto_Poliza\n1,111\n9,999\n")
    main(["publish", str(updates_dir), topic])
    main(["load", landing, str(out / "ledger"), "opening"])
    main(["merge", topic, str(out / "ledger"), "monday", "--save", output_path])
    actions_df = (
        spark.read.parquet(output_path)
        .groupBy("action")
        .agg(count("*"), F.max("amount"))
    )
    assert_same_rows(
        actions_df, [("kept", 7, 400.0), ("updated", 1, 111.0), ("inserted", 1, 999.0)]
    )

    for change_id in ("january", "january", "february"):
        main(
            ["refresh", landing, str(out / "summary"), change_id, "--save", output_path]
        )
    assert spark.read.parquet(output_path).agg(F.sum("n")).first()[0] == 16


def test_queries_can_be_listed_and_saved(spark, sample_dir, out, capsys):
    main(["list"])
    assert re.search(
        r"^top_clients +The ledger's ten", capsys.readouterr().out, re.MULTILINE
    )
    main(["query", "top_clients", str(sample_dir), "--save", str(out)])
    assert spark.read.parquet(str(out)).count() == 10

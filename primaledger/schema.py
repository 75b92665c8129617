"""Schemas and column name mappings for income records in files, tables and messages."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps internal column names to their CSV headers and JSON keys, in file order.
EXTERNAL_NAMES = {
    "income_id": "ID_Ingreso",
    "registered_on": "Fecha_Registro",
    "insurer": "Nombre_Aseguradora",
    "policy_no": "Numero_Poliza",
    "issued_on": "Fecha_Expedicion_Poliza",
    "advisor": "Nombre_Asesor_Comercial",
    "client": "Nombre_Cliente",
    "net_premium": "Valor_Prima_Neta",
    "expenses": "Valor_Gastos",
    "amount": "Monto_Poliza",
    "payment_method": "Metodo_Pago",
}
# A message is a record plus its send timestamp.
MESSAGE_KEYS = {"ingested_at": "timestamp", **EXTERNAL_NAMES}
# Column names that Spanish-language tools expect for the cleaned table and the monthly summary.
SPANISH_NAMES = {
    **EXTERNAL_NAMES,
    "year_month": "AnioMes_Registro",
    "days_to_register": "Dias_Entre_Expedicion_Registro",
    "quarter": "Trimestre",
    "year": "Año",
    "month": "Mes",
    "n": "Total_Polizas",
    "total": "Monto_Total",
    "mean": "Promedio_Monto",
}
# Headers that the same tools expect for the payment share report and each live report.
SPANISH_HEADINGS = {
    "payment_share": SPANISH_NAMES | {"n": "Cantidad", "pct": "Porcentaje"},
    "payment_method": SPANISH_NAMES | {"n": "count"},
    "insurer": SPANISH_NAMES | {"n": "Cantidad_Polizas"},
    "advisor": SPANISH_NAMES | {"n": "Cantidad_Polizas"},
    "amount": {
        "n": "Total_Polizas",
        "total": "Suma_Total",
        "mean": "Promedio",
        "minimum": "Minimo",
        "maximum": "Maximo",
    },
}

RECORD_COLUMNS = tuple(EXTERNAL_NAMES)
MESSAGE_FIELDS = tuple(MESSAGE_KEYS)
DATE_COLUMNS = ("registered_on", "issued_on")
MONEY_COLUMNS = ("net_premium", "expenses", "amount")
# Composite key that identifies a message within its topic.
POSITION_COLUMNS = ("topic_partition", "log_offset")


def _build_schema(types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_STRING_TYPES = dict.fromkeys(RECORD_COLUMNS, StringType())
_MONEY_TYPES = dict.fromkeys(MONEY_COLUMNS, DoubleType())
_LEDGER_TYPES = _STRING_TYPES | _MONEY_TYPES | {"income_id": LongType()}

CELLS_SCHEMA = _build_schema(_STRING_TYPES)
DELIVERY_SCHEMA = _build_schema({"row_no": LongType()} | _STRING_TYPES)
LEDGER_SCHEMA = _build_schema(_LEDGER_TYPES)
ENRICHED_SCHEMA = _build_schema(
    _LEDGER_TYPES
    | dict.fromkeys(DATE_COLUMNS, DateType())
    | {"days_to_register": IntegerType(), "quarter": IntegerType()}
)
MESSAGE_SCHEMA = _build_schema(
    {"ingested_at": StringType()} | _STRING_TYPES | _MONEY_TYPES
)
ENVELOPE_SCHEMA = _build_schema(
    {
        "topic_partition": LongType(),
        "log_offset": LongType(),
        "arrived_at": TimestampNTZType(),
        "payload": BinaryType(),
    }
)
DECODED_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("readable", BooleanType()), *MESSAGE_SCHEMA]
)
EXPORT_ARCHIVE_SCHEMA = _build_schema(
    {
        "file_id": LongType(),
        "file_name": StringType(),
        "landed_at": TimestampNTZType(),
        "content": BinaryType(),
    }
)

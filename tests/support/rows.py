"""Helpers for building small test tables. All names, numbers and responses are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.model.tables import INPUT_TABLES, MONEY, TIME, Table

NOON = datetime(2025, 9, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(15, 2),
    TIME: pa.timestamp("us"),
}


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from `rows`. Omitted columns are null, and amounts may be integers or strings."""
    money_columns = {name for name, dtype in table.columns.items() if dtype == MONEY}
    rows = [
        {
            name: Decimal(v) if name in money_columns and v is not None else v
            for name, v in row.items()
        }
        for row in rows
    ]
    assert all(row.keys() <= table.columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.empty(spark).schema)


def add_file(data_dir: Path | str, table: Table, *rows: dict) -> None:
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet")


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[Table, list[dict]], files: int = 1
) -> str:
    """Write every input table to `data_dir` and return its path. Tables missing from `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        for file_index in range(files):
            add_file(data_dir, table, *rows_by_table.get(table, [])[file_index::files])
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def account(account_number, **more) -> dict:
    return {"ct_num": account_number, "ct_intitule": "Atelier Exemple", **more}


def document(document_number, **more) -> dict:
    defaults = {
        "do_tiers": "411A",
        "do_type": 7,
        "do_date": date(2024, 3, 1),
        "do_totalttc": 100,
    }
    return {"do_piece": document_number, **defaults, **more}


def entry(entry_number, invoice_number, **more) -> dict:
    defaults = {
        "ct_num": "411A",
        "n_reglement": 1,
        "ec_echeance": date(2024, 4, 1),
        "ec_montant": 100,
    }
    return {"ec_no": entry_number, "ec_piece": invoice_number, **defaults, **more}


def change(
    seq: int, row: dict, at: datetime = NOON, arrived: datetime | None = None
) -> dict:
    return {"change_seq": seq, "changed_at": at, "arrived_at": arrived or at, **row}


def customer(row_id: int, key: str, **more) -> dict:
    return {"id": row_id, "sage_id": key, "synced": False, **more}


def invoice(row_id: int, key: str, **more) -> dict:
    defaults = {
        "customer_sage_id": "411A",
        "invoice_date": date(2024, 3, 1),
        "total_amount": 100,
        "synced": False,
    }
    return {"id": row_id, "sage_id": key, "invoice_number": key, **defaults, **more}


def due_date(row_id: int, invoice_key: str, **more) -> dict:
    defaults = {
        "customer_sage_id": "411A",
        "due_date": date(2024, 4, 1),
        "amount": 100,
        "synced": False,
    }
    return {
        "id": row_id,
        "invoice_sage_id": invoice_key,
        "sage_ecriture_id": row_id,
        **defaults,
        **more,
    }


def make_response_body(statuses: Mapping[str, str]) -> str:
    processed = [{"sage_id": key, "status": status} for key, status in statuses.items()]
    status_values = list(statuses.values())
    counts = {
        "imported": status_values.count("created"),
        "updated": status_values.count("updated"),
    }
    return json.dumps({"success": True, "data": {**counts, "processed": processed}})


def response(
    request_id: int,
    entity: str,
    statuses: Mapping[str, str],
    at: datetime = NOON,
    **more,
) -> dict:
    defaults = {
        "duration_ms": 1000,
        "sent_keys": list(statuses),
        "http_status": 200,
        "body": make_response_body(statuses),
    }
    return {
        "request_id": request_id,
        "entity": entity,
        "sent_at": at,
        **defaults,
        **more,
    }

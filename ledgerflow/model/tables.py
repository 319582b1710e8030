"""Explicit schemas for all input tables. Schemas are never inferred."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns with their Spark types, and an optional primary key."""

    name: str
    columns: Mapping[str, str] = field(compare=False)
    key: Sequence[str] = field(default=(), compare=False)
    # The most common filter columns. Sorting on them enables data skipping based on file statistics.
    sorted_by: Sequence[str] = field(default=(), compare=False)
    # Predicate for rows that will be updated soon. They are written to separate files that are cheap to rewrite.
    kept_apart: str | None = field(default=None, compare=False)

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> "Table":
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def in_storage_order(self, df: DataFrame) -> DataFrame:
        sort_cols = [*self.sorted_by, *self.key]
        return (
            df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            if sort_cols
            else df.hint("rebalance")
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).filter("false")


ACCOUNTS = Table(
    "src_accounts",
    {
        "ct_num": "string",
        "ct_intitule": "string",
        "ct_contact": "string",
        "ct_email": "string",
        "ct_telephone": "string",
        "ct_adresse": "string",
        "ct_complement": "string",
        "n_cattarif": "int",
        "ct_encours": MONEY,
        "ct_qualite": "string",
        "ct_commentaire": "string",
        "ct_sommeil": "int",
    },
)
DOCUMENTS = Table(
    "src_documents",
    {
        "do_piece": "string",
        "do_tiers": "string",
        "do_type": "int",
        "do_date": "date",
        "do_totalttc": MONEY,
        "do_ref": "string",
        "cbcreateur": "string",
    },
)
ENTRIES = Table(
    "src_entries",
    {
        "ec_no": "bigint",
        "ec_piece": "string",
        "ct_num": "string",
        "n_reglement": "int",
        "ec_echeance": "date",
        "ec_montant": MONEY,
        "ec_statusregle": "int",
        "ec_montantregle": MONEY,
        "ec_dateregle": "date",
        "ec_reference": "string",
    },
)

# Each change record is the full after-image of a source row. Rows with the same change_seq are duplicates.
_CHANGE_METADATA_COLUMNS = {
    "change_seq": "bigint",
    "changed_at": TIME,
    "arrived_at": TIME,
}
ACCOUNT_CHANGES = Table(
    "account_changes", {**_CHANGE_METADATA_COLUMNS, **ACCOUNTS.columns}
)
DOCUMENT_CHANGES = Table(
    "document_changes", {**_CHANGE_METADATA_COLUMNS, **DOCUMENTS.columns}
)
ENTRY_CHANGES = Table("entry_changes", {**_CHANGE_METADATA_COLUMNS, **ENTRIES.columns})

METADATA_COLUMNS = ("id", "synced", "sync_date")


def _staging_table(
    name: str, looked_up_by: str, business_columns: Mapping[str, str]
) -> Table:
    columns = {
        "id": "bigint",
        **business_columns,
        "synced": "boolean",
        "sync_date": TIME,
    }
    return Table(
        name,
        columns,
        key=("id",),
        sorted_by=("synced", looked_up_by),
        kept_apart="synced IS NOT TRUE",
    )


STAGED_CUSTOMERS = _staging_table(
    "stg_customers",
    looked_up_by="sage_id",
    business_columns={
        "sage_id": "string",
        "code": "string",
        "company_name": "string",
        "contact_name": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "payment_delay": "int",
        "currency": "string",
        "credit_limit": MONEY,
        "max_days_overdue": "int",
        "risk_level": "string",
        "notes": "string",
        "is_active": "boolean",
    },
)
STAGED_INVOICES = _staging_table(
    "stg_invoices",
    looked_up_by="sage_id",
    business_columns={
        "sage_id": "string",
        "invoice_number": "string",
        "customer_sage_id": "string",
        "reference": "string",
        "type": "string",
        "invoice_date": "date",
        "currency": "string",
        "total_amount": MONEY,
        "notes": "string",
        "created_by": "string",
    },
)
STAGED_DUE_DATES = _staging_table(
    "stg_due_dates",
    looked_up_by="invoice_sage_id",
    business_columns={
        "invoice_sage_id": "string",
        "customer_sage_id": "string",
        "sage_ecriture_id": "bigint",
        "due_date": "date",
        "amount": MONEY,
        "status_regle": "int",
        "montant_regle": MONEY,
        "date_regle": "date",
        "reference": "string",
    },
)

RESPONSES = Table(
    "api_responses",
    {
        "request_id": "bigint",
        "entity": "string",
        "sent_at": TIME,
        "duration_ms": "int",
        "sent_keys": "array<string>",
        "http_status": "int",
        "body": "string",
        "error_text": "string",
    },
)

INPUT_TABLES = (
    ACCOUNTS,
    DOCUMENTS,
    ENTRIES,
    ACCOUNT_CHANGES,
    DOCUMENT_CHANGES,
    ENTRY_CHANGES,
    STAGED_CUSTOMERS,
    STAGED_INVOICES,
    STAGED_DUE_DATES,
    RESPONSES,
)

WARNING = f"struct<id: bigint, sage_id: string, total_amount: {MONEY}, due_count: bigint, due_total: {TOTAL}>"
# A store's request log extends RESPONSES with the staging ids that were sent, the invoices whose amounts
# did not reconcile, the delivery timestamp, and the store version that recorded the request.
REQUEST_LOG = Table(
    RESPONSES.name,
    {
        **RESPONSES.columns,
        "sent_ids": "array<bigint>",
        "due_date_ids": "array<bigint>",
        "warnings": f"array<{WARNING}>",
        "stamp": TIME,
        "logged_in_version": "bigint",
    },
    sorted_by=("logged_in_version", "request_id"),
)

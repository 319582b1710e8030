"""The three synchronised entities and their business rules.

An `Entity` is the single source of truth for scope filters, staging constraints and column mappings.
Loads, change data capture (CDC), validation and the drift reports all read the rules from here.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, substring, when

from ledgerflow.model import tables
from ledgerflow.model.tables import Table

# Codes used in the source accounting tables.
INVOICE_TYPE = 7
CREDIT_NOTE_TYPE = 6
INSTALMENT_TYPE = 1
SETTLED_STATUS = 1
NO_DATE = date(1900, 1, 1)

# Values expected by the downstream API.
RISK_BY_STANDING = {"FIDELE": "low", "PROSPECT": "medium"}
DEFAULT_RISK = "high"
DEFAULT_PAYMENT_DELAY = 30
MAX_DAYS_OVERDUE = 30
DEFAULT_CREATOR = "SAGE"

# Maximum lengths of the staging string columns, in characters.
CURRENCY_WIDTH = 3
KEY_WIDTH = 50
LABEL_WIDTH = 100
NAME_WIDTH = 255


@dataclass(frozen=True)
class Rules:
    """Business rule settings that vary by installation."""

    account_prefix: str = "411"
    cutoff: date = date(2020, 1, 1)
    currency: str = "XOF"

    def __post_init__(self):
        if len(self.currency) > CURRENCY_WIDTH:
            raise ValueError(f"A currency code has at most {CURRENCY_WIDTH} characters")


DEFAULT_RULES = Rules()


class ScopeCheck(NamedTuple):
    """A predicate that a row must satisfy to be staged, with its failure reason code. Null counts as a failure."""

    failure: str
    passes: Column
    backfill_only: bool = False


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type synchronised from an accounting table, through staging, to the downstream API."""

    name: str
    source: Table
    feed: Table
    staged: Table
    source_key: str
    staged_key: str
    parent_key: str | None
    source_amount: str
    staged_amount: str
    # The entity whose API requests include these rows, and the staging column that its responses reference.
    posted_as: str
    posted_key: str
    required: tuple[str, ...]
    widths: Mapping[str, int]
    scope_tests: Callable[[Rules], list[ScopeCheck]]
    mapping: Callable[[Rules], dict[str, Column]]

    @property
    def business_columns(self) -> list[str]:
        return [
            name for name in self.staged.columns if name not in tables.METADATA_COLUMNS
        ]

    def in_backfill_scope(self, rules: Rules = DEFAULT_RULES) -> Column:
        return reduce(and_, (check.passes for check in self.scope_tests(rules)))

    def in_capture_scope(self, rules: Rules = DEFAULT_RULES) -> Column:
        """Return the CDC filter. It skips the backfill-only date, name and amount checks, so it matches more rows."""
        return reduce(
            and_,
            (
                check.passes
                for check in self.scope_tests(rules)
                if not check.backfill_only
            ),
        )

    def to_staged(
        self, df: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Map accounting rows to the staging business columns, preceded by the passthrough columns in `keep`."""
        return df.select(
            *keep, *(expr.alias(name) for name, expr in self.mapping(rules).items())
        )


def _account_checks(rules: Rules) -> list[ScopeCheck]:
    return [
        ScopeCheck("not_customer", col("ct_num").startswith(rules.account_prefix)),
        ScopeCheck("no_name", col("ct_intitule").isNotNull(), backfill_only=True),
    ]


def _document_checks(rules: Rules) -> list[ScopeCheck]:
    return [
        ScopeCheck("wrong_type", col("do_type") == INVOICE_TYPE),
        ScopeCheck("not_customer", col("do_tiers").startswith(rules.account_prefix)),
        ScopeCheck("too_old", col("do_date") >= rules.cutoff, backfill_only=True),
        ScopeCheck("not_positive", col("do_totalttc") > 0, backfill_only=True),
    ]


def _entry_checks(rules: Rules) -> list[ScopeCheck]:
    return [
        ScopeCheck("wrong_type", col("n_reglement") == INSTALMENT_TYPE),
        ScopeCheck("not_customer", col("ct_num").startswith(rules.account_prefix)),
        # The cutoff is exclusive for due dates, whereas it is inclusive for invoices.
        ScopeCheck("too_old", col("ec_echeance") > rules.cutoff),
        ScopeCheck("not_positive", col("ec_montant") > 0),
    ]


def _col_or_default(name: str, default: str | int) -> Column:
    return coalesce(col(name), lit(default))


def _customer_columns(rules: Rules) -> dict[str, Column]:
    risk_cases = (
        when(col("ct_qualite") == standing, risk)
        for standing, risk in RISK_BY_STANDING.items()
    )
    return {
        "sage_id": col("ct_num"),
        "code": col("ct_num"),
        "company_name": col("ct_intitule"),
        "contact_name": col("ct_contact"),
        "email": col("ct_email"),
        "phone": col("ct_telephone"),
        "address": concat(
            _col_or_default("ct_adresse", ""),
            lit(" "),
            _col_or_default("ct_complement", ""),
        ),
        "payment_delay": _col_or_default("n_cattarif", DEFAULT_PAYMENT_DELAY),
        "currency": lit(rules.currency),
        "credit_limit": col("ct_encours"),
        "max_days_overdue": lit(MAX_DAYS_OVERDUE),
        "risk_level": coalesce(*risk_cases, lit(DEFAULT_RISK)),
        "notes": col("ct_commentaire"),
        "is_active": _col_or_default("ct_sommeil", 0) == 0,
    }


def _invoice_columns(rules: Rules) -> dict[str, Column]:
    return {
        "sage_id": col("do_piece"),
        "invoice_number": col("do_piece"),
        "customer_sage_id": col("do_tiers"),
        "reference": _col_or_default("do_ref", ""),
        "type": when(col("do_type") == CREDIT_NOTE_TYPE, "credit_note").otherwise(
            "invoice"
        ),
        "invoice_date": col("do_date"),
        "currency": lit(rules.currency),
        "total_amount": col("do_totalttc"),
        "notes": _col_or_default("do_ref", ""),
        "created_by": _col_or_default("cbcreateur", DEFAULT_CREATOR),
    }


def entry_invoice_key() -> Column:
    """Return a ledger entry's invoice number, truncated to the staging key width."""
    return substring("ec_piece", 1, KEY_WIDTH)


def _due_date_columns(_rules: Rules) -> dict[str, Column]:
    return {
        "invoice_sage_id": entry_invoice_key(),
        "customer_sage_id": col("ct_num"),
        "sage_ecriture_id": col("ec_no"),
        "due_date": col("ec_echeance"),
        "amount": col("ec_montant"),
        "status_regle": _col_or_default("ec_statusregle", 0),
        "montant_regle": _col_or_default("ec_montantregle", 0),
        "date_regle": when(col("ec_dateregle") > NO_DATE, col("ec_dateregle")),
        "reference": col("ec_reference"),
    }


CUSTOMERS = Entity(
    name="customers",
    source=tables.ACCOUNTS,
    feed=tables.ACCOUNT_CHANGES,
    staged=tables.STAGED_CUSTOMERS,
    source_key="ct_num",
    staged_key="sage_id",
    parent_key=None,
    source_amount="ct_encours",
    staged_amount="credit_limit",
    posted_as="customers",
    posted_key="sage_id",
    required=("ct_num",),
    widths={
        "ct_num": KEY_WIDTH,
        "ct_intitule": NAME_WIDTH,
        "ct_contact": NAME_WIDTH,
        "ct_email": NAME_WIDTH,
        "ct_telephone": KEY_WIDTH,
    },
    scope_tests=_account_checks,
    mapping=_customer_columns,
)
INVOICES = Entity(
    name="invoices",
    source=tables.DOCUMENTS,
    feed=tables.DOCUMENT_CHANGES,
    staged=tables.STAGED_INVOICES,
    source_key="do_piece",
    staged_key="sage_id",
    parent_key="customer_sage_id",
    source_amount="do_totalttc",
    staged_amount="total_amount",
    posted_as="invoices",
    posted_key="sage_id",
    required=("do_piece", "do_date", "do_totalttc"),
    widths={
        "do_piece": KEY_WIDTH,
        "do_tiers": KEY_WIDTH,
        "do_ref": LABEL_WIDTH,
        "cbcreateur": LABEL_WIDTH,
    },
    scope_tests=_document_checks,
    mapping=_invoice_columns,
)
DUE_DATES = Entity(
    name="due_dates",
    source=tables.ENTRIES,
    feed=tables.ENTRY_CHANGES,
    staged=tables.STAGED_DUE_DATES,
    source_key="ec_no",
    staged_key="sage_ecriture_id",
    parent_key="invoice_sage_id",
    source_amount="ec_montant",
    staged_amount="amount",
    posted_as="invoices",
    posted_key="invoice_sage_id",
    required=("ec_no", "ec_piece"),
    widths={"ct_num": KEY_WIDTH, "ec_reference": LABEL_WIDTH},
    scope_tests=_entry_checks,
    mapping=_due_date_columns,
)

ENTITIES = (CUSTOMERS, INVOICES, DUE_DATES)
POSTED_ENTITIES = (CUSTOMERS, INVOICES)
FEED_NAMES = {CUSTOMERS: "accounts", INVOICES: "documents", DUE_DATES: "entries"}

# One DataFrame per entity: the accounting tables, their change feeds or the staging tables.
type Frames = Mapping[Entity, DataFrame]

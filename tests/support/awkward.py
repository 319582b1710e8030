"""Generate schema-valid, synthetic ledger data with edge cases and deliberately malformed responses.

Values are drawn from short lists of business-rule boundary values, so ties, duplicates and near matches
are common. Each table is skewed, with one hot key accounting for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

from ledgerflow.model import tables
from ledgerflow.model.tables import Table

LONG_NUMBER = "F" + "é" * 48 + "3"
# Sorts before the emoji by code point, but after it by UTF-16 code unit.
FULLWIDTH_CHAR = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
ACCOUNTS = [
    "411HOT",
    "411'A",
    "411a ",
    "411😀",
    "411" + FULLWIDTH_CHAR,
    "411" + "x" * 47,
    "411" + "x" * 48,
    "401X",
    " 411",
    "",
]
ACCOUNTS += [f"411{number}" for number in range(90)]
NUMBERS = [
    "FHOT",
    "f1",
    "F1 ",
    "F😀",
    "F" + FULLWIDTH_CHAR,
    "",
    "4113",
    LONG_NUMBER,
    LONG_NUMBER + "x",
]
NUMBERS += [f"F{number}" for number in range(110)]
ENTRY_NUMBERS = [7, -1, 0, 2**40, *range(100, 300)]
TEXTS = [
    "",
    " ",
    "plain",
    'a "quoted" \\ line\n\ttab',
    "\x01\x1f\x7f\N{LINE SEPARATOR}/😀",
]
AMOUNTS = (
    "-250.50 -0.40 0 0.01 0.02 0.99 1 49.99 50 100 100.01 100.02 101 1234567.50".split()
)
DAYS = [
    date(1900, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2020, 1, 31),
    date(2024, 2, 29),
]
DAYS += [
    date(2025, 9, 1) - timedelta(age)
    for age in (-1, 0, 1, 8, 9, 30, 31, 60, 61, 90, 91)
] + [date(2099, 12, 31)]
PAY_DAYS = [date(1753, 1, 1), date(1900, 1, 2), *DAYS]
MIDNIGHTS = [
    datetime(2025, 9, 1) + timedelta(days)
    for days in (-40, -1, 0, 1, 2, 14, 15, 16, 29, 30, 31)
]
OFFSET_SECONDS = [
    -900,
    -0.000001,
    0,
    0,
    0.000001,
    0.0015,
    1,
    30,
    299.999999,
    300,
    900,
    900.000001,
    40000,
]
STATUSES = [
    "created",
    "created",
    "updated",
    "partially_updated",
    "error",
    "Created",
    None,
]


class _RandomRowGenerator(random.Random):
    def key(self, keys: list):
        return (
            keys[0]
            if self.random() < 1 / 3
            else self.choice(keys[:12] if self.random() < 0.25 else keys)
        )

    def text(self, column_width: int) -> str:
        return (
            self.choice(["😀" * column_width, "é" * (column_width + 1)])
            if self.random() < 0.08
            else self.choice(TEXTS)
        )

    def time(self) -> datetime:
        return self.choice(MIDNIGHTS) + timedelta(seconds=self.choice(OFFSET_SECONDS))

    def with_nulls(self, **row) -> dict:
        return {
            name: None if self.random() < 0.06 else value for name, value in row.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def account(self) -> dict:
        return self.with_nulls(
            ct_num=self.key(ACCOUNTS),
            ct_intitule=self.choice(["plain", self.text(255)]),
            ct_contact=self.text(255),
            ct_email=self.text(255),
            ct_telephone=self.text(50),
            ct_adresse=self.choice(["", "plain"]),
            ct_complement=self.choice(["", " "]),
            n_cattarif=self.choice([0, 30]),
            ct_encours=self.choice(["0", "100"]),
            ct_qualite=self.choice(["FIDELE", "fidele", "PROSPECT"]),
            ct_commentaire=self.text(3000),
            ct_sommeil=self.choice([0, 0, 0, 1, -1]),
        )

    def document(self) -> dict:
        return self.with_nulls(
            do_piece=self.key(NUMBERS),
            do_tiers=self.key(ACCOUNTS),
            do_type=self.choice([7, 7, 7, 7, 6, 3]),
            do_date=self.choice(DAYS),
            do_totalttc=self.choice(AMOUNTS),
            do_ref=self.choice([self.text(100), self.choice(NUMBERS)]),
            cbcreateur=self.choice(["SAGE", self.text(100)]),
        )

    def entry(self) -> dict:
        return self.with_nulls(
            ec_no=self.key(ENTRY_NUMBERS),
            ec_piece=self.key(NUMBERS),
            ct_num=self.key(ACCOUNTS),
            n_reglement=self.choice([1] * 9 + [0]),
            ec_echeance=self.choice(DAYS),
            ec_montant=self.choice(AMOUNTS),
            ec_statusregle=self.choice([0, 1, 2]),
            ec_montantregle=self.choice(AMOUNTS),
            ec_dateregle=self.choice(PAY_DAYS),
            ec_reference=self.text(100),
        )

    def customer(self) -> dict:
        contact_id = self.randrange(60)
        return {"sage_id": self.key(ACCOUNTS[:80])} | self.with_nulls(
            company_name=self.choice(TEXTS),
            email=self.choice(
                [
                    f"a{contact_id}@x.example",
                    f" A{contact_id}@X.example ",
                    f"É{contact_id}@x.example",
                    "none@x.example",
                    "no",
                ]
            ),
            phone=self.choice(
                [
                    f"+99 (55) 00-{contact_id:02d}",
                    f"995500{contact_id:02d}",
                    "1234567",
                    "00000000",
                    "00000000",
                ]
            ),
            address=self.choice([" ", "plain "]),
            payment_delay=self.choice([0, 30]),
            credit_limit=self.choice(AMOUNTS),
            max_days_overdue=self.choice([-5, 0, 30, 90]),
            risk_level=self.choice(["low", "medium", "high", "unknown"]),
            notes=self.text(3000),
            is_active=self.random() < 0.7,
        )

    def invoice(self) -> dict:
        invoice_number = self.key(NUMBERS[:100])
        required = {
            "sage_id": invoice_number,
            "invoice_number": invoice_number,
            "customer_sage_id": self.key(ACCOUNTS),
            "invoice_date": self.choice(DAYS),
            "total_amount": self.key(["100", *AMOUNTS]),
        }
        return required | self.with_nulls(
            reference=self.choice(TEXTS[:3]), notes=self.text(200), created_by="SAGE"
        )

    def due_date(self) -> dict:
        required = {
            "invoice_sage_id": self.key(NUMBERS),
            "customer_sage_id": self.key(ACCOUNTS),
            "sage_ecriture_id": self.key(ENTRY_NUMBERS),
            "due_date": self.choice(DAYS),
            "amount": self.choice(AMOUNTS),
        }
        return required | self.with_nulls(
            status_regle=self.choice([0, 1, 2]),
            montant_regle=self.choice(AMOUNTS),
            date_regle=self.choice(PAY_DAYS),
        )

    def response(self) -> dict:
        entity, keys = self.choice([("customers", ACCOUNTS), ("invoices", NUMBERS)])
        sent_keys = [self.key([*keys, None, None]) for _ in range(self.randrange(7))]
        response_keys = [key for key in sent_keys if self.random() < 0.9] + self.choice(
            [[], [], [None], [self.choice(keys)]]
        )
        processed = [
            {"sage_id": key, "status": self.choice(STATUSES), "more": [1]}
            for key in response_keys
        ]
        created_count = sum(item["status"] == "created" for item in processed)
        processed += self.choice([[], [], [{}], [None], ["stray", 5]])
        data = self.with_nulls(
            imported=created_count, updated=self.randrange(2), processed=processed
        )
        payload = self.with_nulls(
            success=self.choice([True] * 12 + [False, "true"]), data=data
        )
        body = json.dumps(payload, indent=self.choice([None, 1]))
        malformed_bodies = [
            "",
            "<html>",
            body[:-1],
            body + "<br>",
            body + "]",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        malformed_bodies += [body[:-1] + ",}", body[:-1] + ',"more":NaN}']
        return {
            "entity": entity,
            "sent_at": self.time(),
            "sent_keys": sent_keys,
        } | self.with_nulls(
            duration_ms=self.choice(
                [-5, 0, 1, 1000, 29_999, 30_000, 900_000, 2**31 - 1]
            ),
            http_status=self.choice([200] * 12 + [199, 299, 300, 500]),
            body=self.choice(malformed_bodies) if self.random() < 0.12 else body,
        )

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        row_ids = self.sample(range(-5, 5 * len(rows)), len(rows))
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(row_ids, rows, strict=True)
        ]

    def source(self, row_factory, count: int) -> list[dict]:
        return self.with_repeats([row_factory() for _ in range(count)])

    def feed(self, row_factory, count: int) -> list[dict]:
        changes = [
            {"changed_at": self.time(), "arrived_at": self.time(), **row}
            for row in self.source(row_factory, count)
        ]
        return self.with_repeats(self.numbered("change_seq", changes))

    def staged(self, row_factory, count: int) -> list[dict]:
        synced_flags = [True, False, False, None]
        rows = [
            {
                **row,
                "synced": self.choice(synced_flags),
                "sync_date": self.choice([None, self.time()]),
            }
            for row in self.source(row_factory, count)
        ]
        return self.numbered("id", rows)


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    generator = _RandomRowGenerator(seed)
    return {
        tables.ACCOUNTS: generator.source(generator.account, 200),
        tables.DOCUMENTS: generator.source(generator.document, 400),
        tables.ENTRIES: generator.source(generator.entry, 500),
        tables.ACCOUNT_CHANGES: generator.feed(generator.account, 200),
        tables.DOCUMENT_CHANGES: generator.feed(generator.document, 300),
        tables.ENTRY_CHANGES: generator.feed(generator.entry, 400),
        tables.STAGED_CUSTOMERS: generator.staged(generator.customer, 250),
        tables.STAGED_INVOICES: generator.staged(generator.invoice, 250),
        tables.STAGED_DUE_DATES: generator.staged(generator.due_date, 400),
        tables.RESPONSES: generator.numbered(
            "request_id", [generator.response() for _ in range(250)]
        ),
    }

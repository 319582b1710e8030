"""Record linkage reports: suspected duplicate invoices, customer clusters and document reference chains."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from ledgerflow.model.entities import CUSTOMERS, INVOICES
from ledgerflow.operators.graph import connected_components, trace_to_roots
from ledgerflow.operators.keyed import semi_join, lookup
from ledgerflow.operators.ordered import lag_values, with_window_measures
from ledgerflow.staging.overview import latest_rows

DOUBLE_BILLING_DAYS = 7
MIN_PHONE_DIGITS = 8
# An email or phone number shared by more customers than this is treated as a placeholder for "unknown".
MAX_CUSTOMERS_PER_CONTACT = 20


def find_suspected_duplicate_invoices(
    invoices: DataFrame, within_days: int = DOUBLE_BILLING_DAYS
) -> DataFrame:
    """Return pairs of consecutive invoices with the same customer and amount, dated at most `within_days` apart."""
    sales = latest_rows(invoices, INVOICES).filter("total_amount > 0")
    sales = sales.select(
        "sage_id", "customer_sage_id", "total_amount", "invoice_date", "reference"
    )
    previous = lag_values("sage_id", "invoice_date", "reference")
    pairs = with_window_measures(
        sales,
        ["customer_sage_id", "total_amount"],
        ["invoice_date", "sage_id"],
        earlier=previous,
    ).select(
        "sage_id",
        "customer_sage_id",
        "total_amount",
        col("earlier.sage_id").alias("earlier_sage_id"),
        datediff("invoice_date", "earlier.invoice_date").alias("days_apart"),
        expr("(reference = earlier.reference AND reference <> '') IS TRUE").alias(
            "same_reference"
        ),
    )
    return pairs.filter(col("days_apart") <= within_days)


def cluster_customers(
    customers: DataFrame, max_customers_per_contact: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Cluster customers transitively by shared email or phone. Returns each linked customer's cluster id and size."""
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    digits = regexp_replace("phone", "[^0-9]", "")
    contact_values = array(
        when(email.contains("@"), email),
        when(length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    contacts = (
        latest_rows(customers, CUSTOMERS)
        .select("sage_id", explode(contact_values).alias("contact"))
        .dropna()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("sage_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_customers_per_contact))
    )
    # Linking each customer to the contact's lowest sage_id connects them all without generating every pair.
    edges = lookup(contacts, shared_contacts, "contact", "inner").select(
        "sage_id", "first_holder"
    )
    members = connected_components(edges).toDF("sage_id", "cluster_id")
    return lookup(
        members,
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        "cluster_id",
    )


def find_document_roots(documents: DataFrame) -> DataFrame:
    """Trace each document that references another to its root document, flagging chains with no root as `circular`."""
    children = semi_join(
        documents.filter("do_ref <> do_piece"), documents, "do_ref", "do_piece"
    )
    parents = children.groupBy(col("do_piece").alias("node")).agg(
        F.min("do_ref").alias("parent")
    )
    return trace_to_roots(parents).select(
        col("node").alias("do_piece"),
        col("parent").alias("parent_piece"),
        col("root").alias("root_piece"),
        col("depth").cast("int"),
        col("root").isNull().alias("circular"),
    )

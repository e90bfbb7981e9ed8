"""Identity resolution: link customer accounts that share an email or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.text import email_key, phone_key
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import join_lookups
from tillbook.storage.workspace import materialize


def link_accounts(customers: DataFrame) -> DataFrame:
    """Map each ``CustomerID`` to a ``PersonID``, the minimum ID in its connected component.

    ``customers`` must have ``Email`` and ``Phone``. Accounts that share a contact are linked to the
    minimum ID in the group, which creates one edge per account rather than one per pair.
    """
    accounts = customers.where(F.isnotnull("CustomerID"))
    # Email keys contain "@" and phone keys contain only digits, so they cannot collide.
    contact_keys = F.array(email_key("Email"), phone_key("Phone"))
    contacts = accounts.select(
        "CustomerID", F.explode(contact_keys).alias("Contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("Contact")
        .agg(F.min("CustomerID").alias("FirstID"), F.max("CustomerID").alias("LastID"))
        .where(F.col("FirstID") != F.col("LastID"))
        .drop("LastID")
    )
    edges = join_lookups(contacts, {"Contact": shared_contacts}).drop("Contact")
    components = find_connected_components(edges).toDF("CustomerID", "Root")
    return (
        accounts.select("CustomerID")
        .distinct()
        .join(components, "CustomerID", "left")
        .select("CustomerID", F.coalesce("Root", "CustomerID").alias("PersonID"))
    )


def profit_by_person(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each account with its person's ID, ``Accounts`` count and total ``PersonProfit``."""
    profits = lines.groupBy("CustomerID").agg(total("Profit").alias("Profit"))
    accounts = materialize(
        link_accounts(customers).join(profits, "CustomerID", "left"), "accounts"
    )
    person_totals = accounts.groupBy("PersonID").agg(
        F.count("*").alias("Accounts"), F.sum("Profit").alias("PersonProfit")
    )
    return join_lookups(accounts, {"PersonID": person_totals}).select(
        "CustomerID", "PersonID", "Accounts", "PersonProfit"
    )

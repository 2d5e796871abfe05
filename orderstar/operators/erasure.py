"""Erase the personal data of customers, and keep their orders' figures.

The list of erased customers (``customer_id``, ``before``) is stored with the tables, and
every load applies it to what it merges. So a replay of old landings brings nothing back,
while a customer who orders again, at or after ``before``, is known by the new order's data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import epoch_date

CUSTOMER_DATA = ("FullName", "Email", "Mobile", "BirthDate")
ADDRESS_DATA = ("Street1", "Street2", "PostalCode", "Phone", "Latitude", "Longitude")
ORDER_DATA = ("Phone", "ReviewMessage")


def inactive_customers(orders: DataFrame, addresses: DataFrame, cut: Column) -> DataFrame:
    """Customers without an order at or after ``cut``: their last order and number of orders, and
    how many phone numbers, reviews and addresses are held of them."""
    found = orders.groupBy("customer_id").agg(
        F.max("creation_date").alias("last_order_date"), F.count("*").alias("orders"),
        F.count("phone").alias("phones_erased"), F.count("review_message").alias("reviews_erased"),
    ).where(F.col("last_order_date") < cut)
    held = addresses.groupBy("customer_id").agg(F.count("*").alias("held"))
    return found.join(held, "customer_id", "left").select(*found.columns, F.coalesce("held", F.lit(0)).alias("addresses_erased"))


def erased_list(*lists: DataFrame | None) -> DataFrame | None:
    """One list of several, with the latest ``before`` of each customer."""
    given = [x for x in lists if x is not None]
    if not given:
        return None
    together = given[0]
    for x in given[1:]:
        together = together.unionByName(x)
    return together.groupBy("customer_id").agg(F.max("before").alias("before"))


def _cleared(version: Column, erased: Column) -> Column:
    """A version without the personal data of the customers in the map ``erased``.

    An address goes with the customer whom it names, also where another customer's order
    holds it. The text is written anew from the fields that loads read, as later merges parse it."""
    data, created = version["data"], version["creation_date"]
    customer, resident = data["Customer"]["ID"], data["CustomerAddress"]["CustomerID"]
    listed = lambda who: F.when(who.isNotNull(), F.try_element_at(erased, who))
    own = F.coalesce(created < listed(customer), F.lit(False))
    home = F.coalesce((created < listed(resident)) | (listed(resident).isNotNull() & (resident != customer)), F.lit(False))
    # Each inner struct is changed on its own: a path like "Customer.Email" would repeat the whole document at every step.
    without = lambda fields, names, gone: reduce(lambda c, name: c.withField(name, F.when(~gone, fields[name])), names, fields)
    clean = (without(data, ORDER_DATA, own)
             .withField("Customer", without(data["Customer"], CUSTOMER_DATA, own))
             .withField("CustomerAddress", without(data["CustomerAddress"], ADDRESS_DATA, home)))
    full = clean.withField("Promotion", data["Promotion"].withField("ExternalID", version["external_id"]))
    text = F.to_json(F.struct(F.lit(0).alias("ErrorCode"), full.alias("Data")))
    return version.withField("data", clean).withField("body", F.when(own | home, text).otherwise(version["body"]))


def clear_versions(pair: DataFrame, erased: DataFrame) -> DataFrame:
    """Version pairs without the personal data of erased customers. Only ids meet the list;
    each order then gets the few of its customers that are on it."""
    named = F.array(*(F.col(f"{v}.data.{who}") for v in ("latest", "first") for who in ("Customer.ID", "CustomerAddress.CustomerID")))
    people = pair.select("id", F.explode(F.array_distinct(named)).alias("customer_id"))
    hits = people.join(erased, "customer_id").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("customer_id", "before"))).alias("erased"))
    joined = pair.join(hits, "id", "left")
    # A first version without a text of its own shares that of the latest.
    clear = lambda v: F.when(F.col("erased").isNull() | F.col(f"{v}.body").isNull(), F.col(v)).otherwise(_cleared(F.col(v), F.col("erased"))).alias(v)
    return joined.select("id", clear("latest"), clear("first"))


def clear_quarantine(quarantine: DataFrame, pair: DataFrame, erased: DataFrame) -> DataFrame:
    """Quarantined landings without the text of responses to erased customers' orders, whether
    the order is known from another landing or the text itself names the customer."""
    before = erased.select("customer_id", "before")
    known = pair.select(F.col("id").alias("order_id"), F.col("latest.data.Customer.ID").alias("customer_id"), F.col("latest.creation_date").alias("created"))
    orders = known.join(before, "customer_id").where("created < before").select("order_id", F.lit(True).alias("is_known"))
    doc = F.try_parse_json("body")
    read = quarantine.select(
        "*", F.try_variant_get(doc, "$.Data.Customer.ID", "bigint").alias("customer_id"),
        epoch_date(F.try_variant_get(doc, "$.Data.CreationDate", "string")).alias("created"))
    joined = read.join(orders, "order_id", "left").join(before, "customer_id", "left")
    names = F.col("before").isNotNull() & F.coalesce(F.col("created") < F.col("before"), F.lit(True))
    body = F.when(F.col("is_known").isNull() & ~names, F.col("body")).alias("body")
    return joined.select(*[body if c == "body" else F.col(c) for c in quarantine.columns])

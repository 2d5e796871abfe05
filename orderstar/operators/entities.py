"""Normalise order versions into the six entity tables.

Input is one version per order (``latest_versions``). Within it, each entity
keeps the values of the order with the greatest (creation_date, order id) that
carries it, so a batch yields the same tables whatever its arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import epoch_date
from orderstar.functions.money import MONEY, zero_if_null
from orderstar.operators.versions import pick_by
from orderstar.rules import DEFAULT_RULES, Rules

ORDER_COLUMNS = (
    "id", "restaurant_id", "customer_id", "customer_address_id", "delivery_type", "order_method",
    "sub_total", "delivery_fee", "service_charge", "total", "status", "creation_date",
    "payment_status", "number_of_orders", "phone", "order_date", "promotion_id",
    "line_item_discount", "discount", "delivery_option_type", "tip", "used_points", "total_paid",
    "total_balance", "review_rating", "review_message",
)


def orders_table(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The orders entity: one row per order ID from the given version."""
    d = F.col("data")
    delivery = d["OrderMethod"] == rules.order_method_delivery
    return versions.select(
        F.col("id").cast("bigint").alias("id"),
        d["Restaurant"]["ID"].alias("restaurant_id"),
        d["Customer"]["ID"].alias("customer_id"),
        F.when(delivery, d["CustomerAddress"]["ID"]).alias("customer_address_id"),
        d["DeliveryType"].alias("delivery_type"),
        d["OrderMethod"].alias("order_method"),
        d["SubTotal"].alias("sub_total"),
        d["DeliveryFee"].alias("delivery_fee"),
        d["ServiceCharge"].alias("service_charge"),
        d["Total"].alias("total"),
        d["Status"].alias("status"),
        F.col("creation_date"),
        d["PaymentStatus"].alias("payment_status"),
        d["NumberOfOrders"].alias("number_of_orders"),
        d["Phone"].alias("phone"),
        epoch_date(d["OrderDate"]).alias("order_date"),
        d["Promotion"]["ID"].alias("promotion_id"),
        zero_if_null(d["LineItemDiscount"]).alias("line_item_discount"),
        zero_if_null(d["Discount"]).alias("discount"),
        d["DeliveryOptionType"].alias("delivery_option_type"),
        zero_if_null(d["Tip"]).alias("tip"),
        F.coalesce(d["UsedPoints"], F.lit(0)).alias("used_points"),
        zero_if_null(d["TotalPaid"]).alias("total_paid"),
        zero_if_null(d["TotalBalance"]).alias("total_balance"),
        d["ReviewRating"].alias("review_rating"),
        d["ReviewMessage"].alias("review_message"),
    )


def _ranked(versions: DataFrame) -> DataFrame:
    return versions.select("id", "creation_date", "data", "external_id")


def restaurants_table(versions: DataFrame) -> DataFrame:
    """One row per Restaurant.ID: name and menu of its newest order."""
    d = F.col("data")
    rows = _ranked(versions).select(
        d["Restaurant"]["ID"].alias("rid"), "creation_date", "id",
        d["Restaurant"]["Name"].alias("name"), d["Restaurant"]["MenuID"].alias("menuid"),
    )
    picked = pick_by(rows, ["rid"], ["creation_date", "id"], ["name", "menuid"])
    return picked.select(F.col("rid").alias("id"), "name", "menuid")


def customers_table(versions: DataFrame) -> DataFrame:
    """One row per Customer.ID, as of that customer's newest order."""
    d = F.col("data")
    c = d["Customer"]
    rows = _ranked(versions).select(
        c["ID"].alias("cid"), "creation_date", "id",
        c["FullName"].alias("full_name"),
        c["Email"].alias("email"),
        c["Mobile"].alias("mobile"),
        epoch_date(c["BirthDate"]).alias("birth_date"),
        c["IsEmailMarketingAllowed"].alias("is_email_marketing_allowed"),
        c["IsSmsMarketingAllowed"].alias("is_sms_marketing_allowed"),
        c["Points"].alias("points"),
        c["Status"].alias("status"),
        epoch_date(c["CreationDate"]).alias("customer_creation_date"),
        d["NumberOfOrders"].alias("order_count"),
        d["Restaurant"]["ID"].alias("restaurant_id"),
    )
    values = ["full_name", "email", "mobile", "birth_date", "is_email_marketing_allowed",
              "is_sms_marketing_allowed", "points", "status", "customer_creation_date",
              "order_count", "restaurant_id"]
    picked = pick_by(rows, ["cid"], ["creation_date", "id"], values)
    return picked.select(
        F.col("cid").alias("id"), "full_name", "email", "mobile", "birth_date",
        "is_email_marketing_allowed", "is_sms_marketing_allowed", "points", "status",
        F.col("customer_creation_date").alias("creation_date"), "order_count", "restaurant_id",
    )


def customer_addresses_table(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per CustomerAddress.ID, from delivery orders only."""
    d = F.col("data")
    a = d["CustomerAddress"]
    rows = (
        _ranked(versions)
        .where((d["OrderMethod"] == rules.order_method_delivery) & a["ID"].isNotNull())
        .select(
            a["ID"].alias("aid"), "creation_date", "id",
            a["CustomerID"].alias("customer_id"),
            a["AddressType"].alias("address_type"),
            a["Street1"].alias("street1"),
            a["Street2"].alias("street2"),
            a["CityTownName"].alias("city_town_name"),
            a["PostalCode"].alias("postal_code"),
            a["Phone"].alias("phone"),
            a["Latitude"].alias("latitude"),
            a["Longitude"].alias("longitude"),
            d["Restaurant"]["ID"].alias("restaurant_id"),
        )
    )
    values = ["customer_id", "address_type", "street1", "street2", "city_town_name",
              "postal_code", "phone", "latitude", "longitude", "restaurant_id"]
    picked = pick_by(rows, ["aid"], ["creation_date", "id"], values)
    return picked.select(F.col("aid").alias("id"), *values)


PROMOTION_COLUMNS = (
    "id", "company_id", "external_id", "promotion_type", "benefit_type", "name", "description",
    "once_per_customer", "only_first_order", "min_sub_total", "discount_type", "discount_amount",
    "coupon_code", "restaurant_id",
)


def _promotion_rows(versions: DataFrame) -> DataFrame:
    d = F.col("data")
    p = d["Promotion"]
    return (
        _ranked(versions)
        .where(p["ID"].isNotNull())
        .select(
            p["ID"].alias("pid"), "creation_date", "id",
            p["CompanyID"].alias("company_id"),
            F.col("external_id"),
            p["PromotionType"].alias("promotion_type"),
            p["BenefitType"].alias("benefit_type"),
            p["Name"].alias("name"),
            p["Description"].alias("description"),
            p["OncePerCustomer"].alias("once_per_customer"),
            p["OnlyFirstOrder"].alias("only_first_order"),
            p["MinSubTotal"].alias("min_sub_total"),
            p["DiscountType"].alias("discount_type"),
            p["DiscountAmount"].alias("discount_amount"),
            p["CouponCode"].alias("coupon_code"),
            d["Restaurant"]["ID"].alias("restaurant_id"),
        )
    )


def promotions_table(versions: DataFrame, latest: bool = True) -> DataFrame:
    """One row per Promotion.ID from its newest order (``latest=False``: its
    oldest, which the insert-only dimension keeps)."""
    values = list(PROMOTION_COLUMNS[1:])
    picked = pick_by(_promotion_rows(versions), ["pid"], ["creation_date", "id"], values, latest)
    return picked.select(F.col("pid").alias("id"), *values)


PAYMENT_COLUMNS = (
    "id", "order_id", "payment_method_id", "payment_method_type", "extra_charge", "sub_total",
    "discount", "tax", "amount", "status", "tip", "payment_method_name", "restaurant_id",
)


def payment_elements(versions: DataFrame) -> DataFrame:
    """One row per element of each version's Payments array, with the enclosing
    order's id (``enclosing_id``), creation_date and restaurant."""
    d = F.col("data")
    exploded = versions.select(
        F.col("id").alias("enclosing_id"),
        "creation_date",
        d["Restaurant"]["ID"].alias("restaurant_id"),
        F.explode(d["Payments"]).alias("p"),
    )
    p = F.col("p")
    return exploded.select(
        "enclosing_id", "creation_date", "restaurant_id",
        p["ID"].alias("id"),
        p["OrderID"].alias("order_id"),
        p["PaymentMethodID"].alias("payment_method_id"),
        p["PaymentMethodType"].alias("payment_method_type"),
        p["ExtraCharge"].alias("extra_charge"),
        p["SubTotal"].alias("sub_total"),
        zero_if_null(p["Discount"]).alias("discount"),
        zero_if_null(p["Tax"]).alias("tax"),
        p["Amount"].alias("amount"),
        p["Status"].alias("status"),
        zero_if_null(p["Tip"]).alias("tip"),
        p["PaymentMethodName"].alias("payment_method_name"),
    )


def payments_table(versions: DataFrame) -> DataFrame:
    """One row per payment ID, from the enclosing order with the greatest
    (creation_date, order id). ``order_id`` is the element's own OrderID."""
    rows = payment_elements(versions).where(F.col("id").isNotNull())
    values = [c for c in PAYMENT_COLUMNS if c != "id"]
    picked = pick_by(rows, ["id"], ["creation_date", "enclosing_id"], values)
    return picked.select(*PAYMENT_COLUMNS)


ENTITY_TABLES = {
    "restaurants": restaurants_table,
    "customers": customers_table,
    "customer_addresses": customer_addresses_table,
    "promotions": promotions_table,
    "orders": orders_table,
    "payments": payments_table,
}


def entity_tables(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All six entity tables from one version per order."""
    ruled = (customer_addresses_table, orders_table)
    return {name: table(versions, rules) if table in ruled else table(versions) for name, table in ENTITY_TABLES.items()}


__all__ = [
    "MONEY", "ORDER_COLUMNS", "orders_table", "restaurants_table", "customers_table",
    "customer_addresses_table", "promotions_table", "payments_table", "payment_elements",
    "ENTITY_TABLES", "entity_tables",
]

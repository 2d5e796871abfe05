"""Type 2 customer history: a new version whenever a customer's profile, as
carried on its orders, changes.

Change detection is two-level so a customer with a huge share of orders never
sorts in one task: consecutive equal profiles are first collapsed within
(customer, day), then versions are cut over the collapsed rows, at most a few
per customer-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import epoch_date

PROFILE = ("full_name", "email", "mobile", "birth_date", "is_email_marketing_allowed",
           "is_sms_marketing_allowed")


def customer_profiles(latest: DataFrame) -> DataFrame:
    """The customer profile each order carries, with its order time."""
    c = F.col("data.Customer")
    return latest.where(c["ID"].isNotNull()).select(
        c["ID"].alias("customer_id"), "creation_date", F.col("id").alias("order_id"),
        c["FullName"].alias("full_name"), c["Email"].alias("email"), c["Mobile"].alias("mobile"),
        epoch_date(c["BirthDate"]).alias("birth_date"),
        c["IsEmailMarketingAllowed"].alias("is_email_marketing_allowed"),
        c["IsSmsMarketingAllowed"].alias("is_sms_marketing_allowed"),
    )


def _changes(df: DataFrame, partition: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy("creation_date", "order_id")
    prev = F.lag("profile").over(w)
    return df.withColumn("_changed", prev.isNull() | ~prev.eqNullSafe(F.col("profile"))).where("_changed").drop("_changed")


def customer_history(latest: DataFrame) -> DataFrame:
    """One row per customer profile version: effective from the first order
    showing it, expiring when the next version starts; the last is current."""
    p = customer_profiles(latest).withColumn("profile", F.struct(*PROFILE))
    p = p.withColumn("day", F.to_date("creation_date"))
    collapsed = _changes(p, ["customer_id", "day"])
    versions = _changes(collapsed, ["customer_id"])
    w = Window.partitionBy("customer_id").orderBy("creation_date", "order_id")
    nxt = F.lead("creation_date").over(w)
    return versions.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version"),
        *PROFILE,
        F.col("creation_date").alias("effective_date"),
        nxt.alias("expiration_date"),
        nxt.isNull().alias("is_current"),
    )

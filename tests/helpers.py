"""Builders of small landed tables for tests. All documents are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

UTC = dt.timezone.utc


def ms(ts: str) -> int:
    return int(dt.datetime.fromisoformat(ts).replace(tzinfo=UTC).timestamp() * 1000)


def epoch(ts: str) -> str:
    return f"/Date({ms(ts)})/"


def order_doc(oid, created, total=10.0, restaurant=1, customer=100, method=2, rating=None,
              payments=None, promotion=None, address=None, error=0, **extra):
    """A made-up order-detail response body."""
    data = {
        "ID": oid, "DeliveryType": 1, "OrderMethod": method, "SubTotal": total, "DeliveryFee": 0.0,
        "ServiceCharge": 0.0, "Total": total, "Status": 1, "CreationDate": epoch(created),
        "PaymentStatus": 1, "NumberOfOrders": 1,
        "Restaurant": {"ID": restaurant, "Name": f"R{restaurant}", "MenuID": 7},
        "Customer": {"ID": customer, "FullName": f"C{customer}", "Email": "c@example.test", "Mobile": "1",
                     "IsEmailMarketingAllowed": True, "IsSmsMarketingAllowed": False, "Points": 3,
                     "Status": 1, "CreationDate": epoch("2023-01-01T00:00:00")},
        "Promotion": promotion, "CustomerAddress": address,
        "Payments": payments if payments is not None else [
            {"ID": oid * 10, "OrderID": oid, "PaymentMethodID": 4, "PaymentMethodType": 4,
             "ExtraCharge": 0.0, "SubTotal": total, "Amount": total, "Status": 1, "PaymentMethodName": "Card"}
        ],
    }
    if rating is not None:
        data["ReviewRating"] = rating
    data.update(extra)
    return json.dumps({"ErrorCode": error, "Data": data})


def landed(spark, rows):
    """rows: (order_id, restaurant_id, fetched_at ISO text, body)."""
    df = spark.createDataFrame(rows, "order_id bigint, restaurant_id bigint, fetched_at string, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def orders(spark, rows, columns="id bigint, customer_id bigint, restaurant_id bigint, creation_date string, total decimal(18,2)"):
    df = spark.createDataFrame(rows, columns)
    return df.withColumn("creation_date", F.col("creation_date").cast("timestamp"))

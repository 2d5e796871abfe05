"""Parse landed order-detail responses.

A body is parsed into a VARIANT with ``try_parse_json`` (invalid JSON, also text
after the object, gives null instead of failing the job). The verdict on a landing
needs a few fields only; the whole typed struct is read where a job uses it. A field
of the wrong JSON type becomes null on its own instead of nulling the whole document,
and the ExternalID keeps its JSON type so that strings and numbers coerce differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.business import external_id
from orderstar.functions.dates import epoch_date
from orderstar.session import keep_last_of_repeated_keys

RESTAURANT = "struct<ID:bigint,Name:string,MenuID:bigint>"
CUSTOMER = (
    "struct<ID:bigint,FullName:string,Email:string,Mobile:string,BirthDate:string,"
    "IsEmailMarketingAllowed:boolean,IsSmsMarketingAllowed:boolean,Points:int,Status:int,"
    "CreationDate:string>"
)
PROMOTION = (
    "struct<ID:bigint,CompanyID:bigint,PromotionType:int,BenefitType:int,Name:string,"
    "Description:string,OncePerCustomer:boolean,OnlyFirstOrder:boolean,"
    "MinSubTotal:decimal(18,2),DiscountType:int,DiscountAmount:decimal(18,2),CouponCode:string>"
)
ADDRESS = (
    "struct<ID:bigint,CustomerID:bigint,AddressType:int,Street1:string,Street2:string,"
    "CityTownName:string,PostalCode:string,Phone:string,Latitude:double,Longitude:double>"
)
PAYMENT = (
    "struct<ID:bigint,OrderID:bigint,PaymentMethodID:bigint,PaymentMethodType:int,"
    "ExtraCharge:decimal(18,2),SubTotal:decimal(18,2),Discount:decimal(18,2),Tax:decimal(18,2),"
    "Amount:decimal(18,2),Status:int,Tip:decimal(18,2),PaymentMethodName:string>"
)
ORDER = (
    "struct<ID:bigint,DeliveryType:int,OrderMethod:int,SubTotal:decimal(18,2),"
    "DeliveryFee:decimal(18,2),ServiceCharge:decimal(18,2),Total:decimal(18,2),Status:int,"
    "CreationDate:string,PaymentStatus:int,NumberOfOrders:int,Phone:string,OrderDate:string,"
    "LineItemDiscount:decimal(18,2),Discount:decimal(18,2),DeliveryOptionType:int,"
    "Tip:decimal(18,2),UsedPoints:int,TotalPaid:decimal(18,2),TotalBalance:decimal(18,2),"
    "ReviewRating:int,ReviewMessage:string,"
    f"Restaurant:{RESTAURANT},Customer:{CUSTOMER},Promotion:{PROMOTION},"
    f"CustomerAddress:{ADDRESS},Payments:array<{PAYMENT}>>"
)

# The fields that decide whether a document can load.
REQUIRED = (
    "struct<ID:bigint,OrderMethod:int,SubTotal:decimal(18,2),Total:decimal(18,2),CreationDate:string,"
    "Restaurant:struct<ID:bigint>,Customer:struct<ID:bigint>,CustomerAddress:struct<ID:bigint>,"
    "Payments:array<variant>>"
)

# Reasons a landed response cannot be loaded, in the order they are tested.
QUARANTINE_REASONS = (
    "no_body",
    "bad_json",
    "error_code",
    "no_data",
    "missing_field",
    "bad_creation_date",
    "no_address",
)

LANDED_COLUMNS = ("order_id", "restaurant_id", "fetched_at", "body")


def parse_json(body: Column) -> Column:
    """VARIANT of a JSON object body; null when the text is not one whole valid JSON object.

    The parser stops after the first value and ignores what follows. So the body is
    also skimmed as the first element of an array whose second is the body's hash:
    only if the hash is read back does the body end with its object.
    """
    mark = F.xxhash64(body).cast("string")
    after_body = F.get_json_object(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.when(body.rlike(r"^\s*\{") & (after_body == mark), F.try_parse_json(body))


def is_zero(variant: Column) -> Column:
    """True for the JSON number 0; false for other values, text and booleans included."""
    number = F.schema_of_variant(variant).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return F.coalesce(number & (F.try_variant_get(variant, "$", "double") == 0), F.lit(False))


def is_object(variant: Column, path: str) -> Column:
    """True when the value at path is a JSON object."""
    return F.try_variant_get(variant, path, "struct<ID:variant>").isNotNull()


def order_fields(doc: str) -> tuple[Column, Column]:
    """``data`` (typed struct of Data) and ``external_id`` (coerced
    Promotion.ExternalID) of the document in the VARIANT column ``doc``."""
    promotion_id = F.try_variant_get(doc, "$.Data.Promotion.ExternalID", "variant")
    return F.try_variant_get(doc, "$.Data", ORDER).alias("data"), external_id(promotion_id).alias("external_id")


def parse_order_docs(docs: DataFrame) -> DataFrame:
    """Landed rows with the parsed document and its load verdict.

    Adds ``doc`` (VARIANT), ``data`` (typed struct of Data), ``external_id``
    (coerced Promotion.ExternalID), ``creation_date``, ``id`` (Data.ID) and
    ``reason``: null for a good document, else the first failing check.
    """
    keep_last_of_repeated_keys(docs.sparkSession)
    parsed = docs.select(*LANDED_COLUMNS, parse_json(F.col("body")).alias("doc"))
    parsed = parsed.select(
        *LANDED_COLUMNS,
        "doc",
        is_zero(F.try_variant_get("doc", "$.ErrorCode", "variant")).alias("_succeeded"),
        F.try_variant_get("doc", "$.Data", REQUIRED).alias("_required"),
    )
    d = F.col("_required")
    creation = epoch_date(d["CreationDate"])
    required = [d["ID"], d["Restaurant"]["ID"], d["Customer"]["ID"], d["OrderMethod"],
                d["SubTotal"], d["Total"], d["CreationDate"], d["Payments"]]
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    reason = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("doc").isNull(), F.lit("bad_json"))
        .when(~F.col("_succeeded"), F.lit("error_code"))
        .when(d.isNull(), F.lit("no_data"))
        .when(missing, F.lit("missing_field"))
        .when(creation.isNull(), F.lit("bad_creation_date"))
        .when((d["OrderMethod"] == 1) & d["CustomerAddress"]["ID"].isNull(), F.lit("no_address"))
    )
    # The verdict is produced by a one-row generator: Catalyst does not push
    # filters on generated columns below it, so filtering good or bad rows never
    # re-expands the parse and cast into the filter once per field referenced.
    verdict = F.inline(F.array(F.struct(
        d["ID"].alias("id"), creation.alias("creation_date"), reason.alias("reason")
    )))
    judged = parsed.select(*LANDED_COLUMNS, "doc", verdict)
    return judged.select(*LANDED_COLUMNS, "doc", *order_fields("doc"), "id", "creation_date", "reason")


PAGE_SUMMARIES = "array<struct<ID:bigint,CreationDate:string>>"


def page_summaries(pages: DataFrame) -> DataFrame:
    """One row per order summary listed on a landed page whose body parses as a
    JSON object: restaurant_id, crawl_id, page_index, fetched_at, order_id,
    creation_raw and the parsed creation_date (null when unparseable)."""
    keep_last_of_repeated_keys(pages.sparkSession)
    doc = parse_json(F.col("body"))
    listed = pages.select(
        "crawl_id",
        "restaurant_id",
        "page_index",
        "fetched_at",
        F.try_variant_get(doc, "$.Data", PAGE_SUMMARIES).alias("summaries"),
    )
    return listed.select(
        "crawl_id", "restaurant_id", "page_index", "fetched_at",
        F.explode("summaries").alias("s"),
    ).select(
        "crawl_id",
        "restaurant_id",
        "page_index",
        "fetched_at",
        F.col("s.ID").alias("order_id"),
        F.col("s.CreationDate").alias("creation_raw"),
        epoch_date(F.col("s.CreationDate")).alias("creation_date"),
    )


def page_listing(pages: DataFrame) -> DataFrame:
    """Per landed page: whether its body parses and how many summaries it lists."""
    keep_last_of_repeated_keys(pages.sparkSession)
    doc = parse_json(F.col("body"))
    return pages.select(
        "crawl_id",
        "restaurant_id",
        "page_index",
        "fetched_at",
        doc.isNotNull().alias("parsed"),
        F.coalesce(F.size(F.try_variant_get(doc, "$.Data", "array<variant>")), F.lit(-1)).alias(
            "listed"
        ),
    )

"""Marketplace feed pages (JSON arrays) to typed feed rows.

The marketplace names fields in camel case and irregularly (``SCCode``, ``Price``, ``incomeID``,
``IsStorno``). JSON keys are matched case-sensitively, so each feed declares its keys exactly; a key
that is missing or misspelt reads as NULL instead of failing the load. Times come as
``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and no zone; the change time gives both the
change day and the change timestamp.

Pages are cut into records before these are parsed, so one odd value spoils only its own record. What cannot be
stored (a page that is no array of records, a record without its id or change time) comes with a reason
instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from consigna.sources.schemas import ORDER_FEED, SALE_FEED, SETTLEMENT_LINES, STOCK_SNAPSHOTS

# Marketplace key -> stored column, per feed, in the marketplace's field order. Keys whose value is a
# time are read as text and parsed; "lastChangeDate" fills both the change day and the change time.
STOCK_KEYS = {
    "lastChangeDate": "last_change_date_and_time", "supplierArticle": "supplier_article",
    "techSize": "tech_size", "barcode": "barcode", "quantity": "quantity", "isSupply": "is_supply",
    "isRealization": "is_realization", "quantityFull": "quantity_full",
    "quantityNotInOrders": "quantity_not_in_orders", "warehouseName": "warehouse_name",
    "inWayToClient": "in_way_to_client", "inWayFromClient": "in_way_from_client", "nmId": "nm_id",
    "subject": "subject", "category": "category", "daysOnSite": "days_on_site", "brand": "brand",
    "SCCode": "sc_code", "Price": "price", "Discount": "discount", "extractDate": "extract_date",
}
ORDER_KEYS = {
    "number": "number", "date": "date", "lastChangeDate": "last_change_date_and_time",
    "supplierArticle": "supplier_article", "techSize": "tech_size", "barcode": "barcode",
    "quantity": "quantity", "totalPrice": "total_price", "discountPercent": "discount_percent",
    "warehouseName": "warehouse_name", "oblast": "oblast", "incomeID": "income_id", "odid": "odid",
    "nmId": "nm_id", "subject": "subject", "category": "category", "brand": "brand",
    "isCancel": "is_cancel", "cancel_dt": "cancel_dt",
}
SALE_KEYS = {
    "number": "number", "date": "date", "lastChangeDate": "last_change_date_and_time",
    "supplierArticle": "supplier_article", "techSize": "tech_size", "barcode": "barcode",
    "quantity": "quantity", "totalPrice": "total_price", "discountPercent": "discount_percent",
    "isSupply": "is_supply", "isRealization": "is_realization", "orderId": "order_id",
    "promoCodeDiscount": "promo_code_discount", "warehouseName": "warehouse_name",
    "countryName": "country_name", "oblastOkrugName": "oblast_okrug_name", "regionName": "region_name",
    "incomeID": "income_id", "saleID": "sale_id", "odid": "odid", "spp": "spp", "forPay": "for_pay",
    "finishedPrice": "finished_price", "priceWithDisc": "price_with_disc", "nmId": "nm_id",
    "subject": "subject", "category": "category", "brand": "brand", "IsStorno": "is_storno",
}
# Settlement pages use the stored names; "rr_dt" fills both the settlement day and time.
SETTLEMENT_KEYS = {name: name for name in SETTLEMENT_LINES.fieldNames() if name != "rr_dt_and_time"}
SETTLEMENT_KEYS["rr_dt"] = "rr_dt_and_time"

FEEDS = {
    "stocks": (STOCK_KEYS, STOCK_SNAPSHOTS),
    "orders": (ORDER_KEYS, ORDER_FEED),
    "sales": (SALE_KEYS, SALE_FEED),
    "settlement": (SETTLEMENT_KEYS, SETTLEMENT_LINES),
}

#: The columns without which a record cannot be stored: its id and its change time, and the extract of a stock row.
REQUIRED = {"stocks": ["nm_id", "last_change_date_and_time", "extract_date"], "orders": ["odid", "last_change_date_and_time"],
            "sales": ["sale_id", "last_change_date_and_time"], "settlement": ["rrd_id", "rr_dt_and_time"]}

#: Where Spark puts the text of a record that it cannot parse.
UNPARSED = "_corrupt_record"

QUARANTINE = "feed string, page string, reason string, record string"


def record_schema(feed: str) -> StructType:
    """The declared schema of a feed's records, keyed by marketplace field names; times are text."""
    keys, target = FEEDS[feed]
    kinds = {k: target[c].dataType for k, c in keys.items()}
    text = [StructField(k, StringType() if t.typeName() in ("date", "timestamp_ntz") else t, True) for k, t in kinds.items()]
    return StructType([*text, StructField(UNPARSED, StringType(), True)])


def _timestamp(c: Column) -> Column:
    return F.try_to_timestamp(F.regexp_replace(c, "Z$", "")).cast("timestamp_ntz")


def check_records(pages: DataFrame, feed: str, extract_date=None) -> DataFrame:
    """Typed rows from the texts of pages (``value``, one page per row), in the stored column order, each with its
    ``page`` (the file), its ``record`` as JSON and a ``reason`` why it cannot be stored (NULL if it can).

    The extract of a stock row is ``extract_date`` if given, else the one its page names, else the first
    date in the file's path (``.../2022-03-07/page.json``).
    """
    keys, target = FEEDS[feed]
    pages = pages.select("value", F.col("_metadata.file_path").alias("page"))
    array = F.when(F.ltrim("value").startswith("["), F.from_json("value", "array<string>"))
    # A page that is no complete array gives one row without a record.
    rows = pages.select("page", F.explode(F.coalesce(array, F.array(F.lit(None).cast("string")))).alias("record"))
    rows = rows.select("page", "record", F.from_json("record", record_schema(feed)).alias("r"))
    text = {c: F.col("r").getField(k) for k, c in keys.items()}
    text["last_change_date"] = text.get("last_change_date_and_time")
    text["rr_dt"] = text.get("rr_dt_and_time")
    if feed == "stocks":
        in_path = F.regexp_substr("page", F.lit(r"\d{4}-\d{2}-\d{2}"))
        text["extract_date"] = F.coalesce(text["extract_date"], in_path) if extract_date is None else F.lit(str(extract_date))
    typed, given = [], {}
    for field in target.fields:
        value, kind = text[field.name], field.dataType.typeName()
        if kind in ("date", "timestamp_ntz"):
            given[field.name] = value.isNotNull()
            value = F.to_date(_timestamp(value)) if kind == "date" else _timestamp(value)
        typed.append(value.cast(field.dataType).alias(field.name))
    known = F.exists(F.array(*[F.col("r").getField(k).isNotNull() for k in keys]), lambda x: x)
    rows = rows.select(*typed, "page", "record", known.alias("_known"), F.col("r").getField(UNPARSED).isNotNull().alias("_odd"),
                       *[g.alias(f"_{c}") for c, g in given.items()])
    times = [F.when(F.col(f"_{c}") & F.col(c).isNull(), F.lit(f"a record with an unreadable {c}")) for c in given]
    missing = [F.when(F.col(c).isNull(), F.lit(f"a record without {c}")) for c in REQUIRED[feed]]
    reason = (F.when(F.col("record").isNull(), "not a complete array of records").when(~F.col("_known"), "not a record of this feed")
              .when(F.col("_odd"), "a record with a value of the wrong type").otherwise(F.coalesce(*times, *missing)))
    return rows.select(*target.fieldNames(), "page", "record", reason.alias("reason"))


def read_checked(spark: SparkSession, path: str, feed: str, extract_date=None) -> DataFrame:
    """``check_records`` of all JSON files (arrays of objects, one page per file) under ``path``."""
    return check_records(spark.read.option("recursiveFileLookup", True).text(path, wholetext=True), feed, extract_date)


def read_pages(spark: SparkSession, path: str, feed: str, extract_date=None) -> DataFrame:
    """Typed rows of landed JSON pages of one feed. Fails on anything that cannot be stored; ``load_pages``
    of ``sources.feeds`` puts it in quarantine instead."""
    rows = read_checked(spark, path, feed, extract_date)
    key = REQUIRED[feed][0]
    fault = F.raise_error(F.concat(F.lit(f"a {feed} page has "), "reason")).cast(rows.schema[key].dataType)
    return rows.withColumn(key, F.when(F.col("reason").isNull(), F.col(key)).otherwise(fault)).drop("page", "record", "reason")

"""Declared schemas of the stored tables.

Feeds are read with these schemas, never inferred, so a landed file with a missing or mistyped field
gives NULL in that column instead of a different table shape. Money is decimal(18,2) in marketplace
feeds and decimal(18,6) in the books; times carry no zone.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# marketplace settlement lines, one per rrd_id once de-duplicated
SETTLEMENT_LINES = _struct([
    ("rrd_id", LongType()),
    ("realizationreport_id", LongType()),
    ("suppliercontract_code", StringType()),
    ("rr_dt", DateType()),
    ("rr_dt_and_time", TimestampNTZType()),
    ("gi_id", LongType()),
    ("subject_name", StringType()),
    ("nm_id", LongType()),
    ("brand_name", StringType()),
    ("sa_name", StringType()),
    ("ts_name", StringType()),
    ("barcode", StringType()),
    ("doc_type_name", StringType()),
    ("quantity", LongType()),
    ("nds", LongType()),
    ("cost_amount", DecimalType(18, 2)),
    ("retail_price", LongType()),
    ("retail_amount", DecimalType(18, 2)),
    ("retail_commission", DecimalType(18, 2)),
    ("sale_percent", DecimalType(18, 2)),
    ("commission_percent", DecimalType(18, 2)),
    ("customer_reward", LongType()),
    ("supplier_reward", DecimalType(18, 2)),
    ("office_name", StringType()),
    ("supplier_oper_name", StringType()),
    ("order_dt", TimestampNTZType()),
    ("sale_dt", TimestampNTZType()),
    ("shk_id", LongType()),
    ("retail_price_withdisc_rub", DecimalType(18, 2)),
    ("for_pay", DecimalType(18, 2)),
    ("for_pay_nds", DecimalType(18, 2)),
    ("delivery_amount", LongType()),
    ("return_amount", LongType()),
    ("delivery_rub", LongType()),
    ("product_discount_for_report", LongType()),
    ("supplier_promo", LongType()),
    ("supplier_spp", LongType()),
    ("gi_box_type_name", StringType()),
])

# stock feed: one row per snapshot day, barcode and warehouse of an extract
STOCK_SNAPSHOTS = _struct([
    ("last_change_date", DateType()),
    ("last_change_date_and_time", TimestampNTZType()),
    ("extract_date", DateType()),
    ("supplier_article", StringType()),
    ("tech_size", StringType()),
    ("barcode", StringType()),
    ("quantity", LongType()),
    ("is_supply", BooleanType()),
    ("is_realization", BooleanType()),
    ("quantity_full", LongType()),
    ("quantity_not_in_orders", LongType()),
    ("warehouse_name", StringType()),
    ("in_way_to_client", LongType()),
    ("in_way_from_client", LongType()),
    ("nm_id", LongType()),
    ("subject", StringType()),
    ("category", StringType()),
    ("days_on_site", LongType()),
    ("brand", StringType()),
    ("sc_code", StringType()),
    ("price", DecimalType(18, 2)),
    ("discount", DecimalType(18, 2)),
])

# sales and returns feed; a sale_id is re-sent when the sale changes
SALE_FEED = _struct([
    ("sale_id", StringType()),
    ("number", StringType()),
    ("date", TimestampNTZType()),
    ("last_change_date", DateType()),
    ("last_change_date_and_time", TimestampNTZType()),
    ("supplier_article", StringType()),
    ("tech_size", StringType()),
    ("barcode", StringType()),
    ("total_price", DecimalType(18, 2)),
    ("discount_percent", LongType()),
    ("is_supply", BooleanType()),
    ("is_realization", BooleanType()),
    ("order_id", LongType()),
    ("promo_code_discount", LongType()),
    ("warehouse_name", StringType()),
    ("country_name", StringType()),
    ("oblast_okrug_name", StringType()),
    ("region_name", StringType()),
    ("income_id", LongType()),
    ("odid", LongType()),
    ("spp", LongType()),
    ("for_pay", DecimalType(18, 2)),
    ("finished_price", LongType()),
    ("price_with_disc", LongType()),
    ("nm_id", LongType()),
    ("subject", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("is_storno", LongType()),
    ("quantity", LongType()),
])

# orders feed; an odid is re-sent when the order line is cancelled
ORDER_FEED = _struct([
    ("odid", LongType()),
    ("number", StringType()),
    ("date", TimestampNTZType()),
    ("last_change_date", DateType()),
    ("last_change_date_and_time", TimestampNTZType()),
    ("supplier_article", StringType()),
    ("tech_size", StringType()),
    ("barcode", StringType()),
    ("quantity", LongType()),
    ("total_price", DecimalType(18, 2)),
    ("discount_percent", LongType()),
    ("warehouse_name", StringType()),
    ("oblast", StringType()),
    ("income_id", LongType()),
    ("nm_id", LongType()),
    ("subject", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("is_cancel", BooleanType()),
    ("cancel_dt", TimestampNTZType()),
])

# one listed nomenclature per nm_id, with its current prices
PRICE_LISTINGS = _struct([
    ("nm_id", LongType()),
    ("brand", StringType()),
    ("subject", StringType()),
    ("collection", StringType()),
    ("supplier_article", StringType()),
    ("last_barcode", StringType()),
    ("number_days_site", LongType()),
    ("unmarketable", StringType()),
    ("date_unmarketable", DateType()),
    ("remainder_goods", LongType()),
    ("current_retail_price", LongType()),
    ("current_discount_site", LongType()),
    ("recommended_discount", LongType()),
    ("current_promo_code_discount", LongType()),
    ("turnover_rate", StringType()),
])

# marketplace fee, delivery cost and daily storage rate per subject
SUBJECT_TARIFFS = _struct([
    ("subject", StringType()),
    ("category", StringType()),
    ("wb_percentage_remuneration", LongType()),
    ("cost", LongType()),
    ("cost_storage", DecimalType(18, 6)),
])

# item catalogue: templates, their variants and standalone items
CATALOG_ITEMS = _struct([
    ("item_code", StringType()),
    ("item_name", StringType()),
    ("stock_uom", StringType()),
    ("brand", StringType()),
    ("item_group", StringType()),
    ("variant_of", StringType()),
    ("has_variants", BooleanType()),
    ("disabled", BooleanType()),
])

# barcodes of catalogue items
ITEM_BARCODES = _struct([
    ("barcode", StringType()),
    ("parent", StringType()),
    ("barcode_type", StringType()),
    ("idx", IntegerType()),
])

# stock valuation history
VALUATION_LEDGER = _struct([
    ("name", StringType()),
    ("item_code", StringType()),
    ("warehouse", StringType()),
    ("company", StringType()),
    ("actual_qty", DecimalType(18, 6)),
    ("valuation_rate", DecimalType(18, 6)),
    ("creation", TimestampNTZType()),
    ("modified", TimestampNTZType()),
    ("is_cancelled", BooleanType()),
])

# trade documents: orders, deliveries, invoices, statements, packing slips
TRADE_HEADERS = _struct([
    ("name", StringType()),
    ("doc_type", StringType()),
    ("docstatus", IntegerType()),
    ("status", StringType()),
    ("company", StringType()),
    ("customer", StringType()),
    ("customer_name", StringType()),
    ("customer_group", StringType()),
    ("territory", StringType()),
    ("supplier", StringType()),
    ("supplier_name", StringType()),
    ("party_name", StringType()),
    ("quotation_to", StringType()),
    ("order_type", StringType()),
    ("project", StringType()),
    ("currency", StringType()),
    ("conversion_rate", DecimalType(21, 9)),
    ("agreement", StringType()),
    ("agreement_type", StringType()),
    ("transaction_date", DateType()),
    ("posting_date", DateType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("incoming_number", StringType()),
    ("base_net_total", DecimalType(18, 6)),
    ("total_qty", DecimalType(18, 6)),
    ("grand_total", DecimalType(18, 6)),
    ("rounded_total", DecimalType(18, 6)),
    ("base_grand_total", DecimalType(18, 6)),
    ("base_rounded_total", DecimalType(18, 6)),
    ("advance_paid", DecimalType(18, 6)),
    ("paid_amount", DecimalType(18, 6)),
    ("total_advance", DecimalType(18, 6)),
    ("per_billed", DecimalType(18, 6)),
    ("billing_status", StringType()),
    ("amount_storage", DecimalType(18, 6)),
    ("is_return", BooleanType()),
    ("is_pos", BooleanType()),
    ("update_stock", BooleanType()),
    ("write_off_outstanding_amount_automatically", BooleanType()),
    ("skip_delivery_note", BooleanType()),
    ("delivery_note", StringType()),
    ("from_case_no", LongType()),
    ("to_case_no", LongType()),
])

# lines of trade documents
TRADE_LINES = _struct([
    ("name", StringType()),
    ("parent", StringType()),
    ("idx", IntegerType()),
    ("item_code", StringType()),
    ("item_name", StringType()),
    ("item_group", StringType()),
    ("uom", StringType()),
    ("stock_uom", StringType()),
    ("qty", DecimalType(18, 6)),
    ("stock_qty", DecimalType(18, 6)),
    ("conversion_factor", DecimalType(18, 6)),
    ("rate", DecimalType(18, 6)),
    ("amount", DecimalType(18, 6)),
    ("base_amount", DecimalType(18, 6)),
    ("base_net_amount", DecimalType(18, 6)),
    ("billed_amt", DecimalType(18, 6)),
    ("returned_qty", DecimalType(18, 6)),
    ("award", DecimalType(18, 6)),
    ("ordered_qty", DecimalType(18, 6)),
    ("delivered_qty", DecimalType(18, 6)),
    ("delivery_date", DateType()),
    ("delivered_by_supplier", BooleanType()),
    ("project", StringType()),
    ("supplier", StringType()),
    ("warehouse", StringType()),
    ("sales_order", StringType()),
    ("delivery_note", StringType()),
])

# nested-set trees of territories, customer, item and supplier groups
GROUP_TREE = _struct([
    ("name", StringType()),
    ("tree_type", StringType()),
    ("parent", StringType()),
    ("lft", IntegerType()),
    ("rgt", IntegerType()),
    ("is_group", BooleanType()),
])

SCHEMAS = {
    "settlement_lines": SETTLEMENT_LINES,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "sale_feed": SALE_FEED,
    "order_feed": ORDER_FEED,
    "price_listings": PRICE_LISTINGS,
    "subject_tariffs": SUBJECT_TARIFFS,
    "catalog_items": CATALOG_ITEMS,
    "item_barcodes": ITEM_BARCODES,
    "valuation_ledger": VALUATION_LEDGER,
    "trade_headers": TRADE_HEADERS,
    "trade_lines": TRADE_LINES,
    "group_tree": GROUP_TREE,
}

"""Business constants. Each is the default of a keyword argument, never a hard-wired rule."""

# Settlement operation names (supplier_oper_name) that the reports tell apart.
SALE = "Продажа"
LOGISTICS = "Логистика"
RETURN = "Возврат"

# Marketplace warehouses reported as their own columns in profit and loss, as
# (warehouse name, output column), in report order.
OFFICE_COLUMNS = (
    ("Коледино", "koledino"),
    ("Подольск", "podolsk"),
    ("Пушкино", "pushkino"),
    ("Электросталь", "elektrostal"),
    ("Домодедово", "domodedovo"),
    ("Краснодар", "krasnodar"),
    ("Екатеринбург", "yekaterinburg"),
    ("Хабаровск", "khabarovsk"),
    ("Санкт-Петербург", "piter"),
    ("Казань", "kazan"),
    ("Новосибирск", "novosibirsk"),
)

# Stock valuation is read for the seller's main warehouse and company.
DEFAULT_WAREHOUSE = "Основной - СТ"
DEFAULT_COMPANY = "ТК Северная Торговля"

# Daily storage rate per unit used when a subject has no single tariff row or no rate.
DEFAULT_STORAGE_RATE = 0.03

# Rough storage estimate: (stock - units / WEEK_DAYS * HORIZON_DAYS) * RATE * WEEK_DAYS.
ESTIMATE_HORIZON_DAYS = 60
ESTIMATE_RATE = 0.5
WEEK_DAYS = 7

# Month abbreviations used in period labels.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Trade document types.
SALES_ORDER = "Sales Order"
DELIVERY_NOTE = "Delivery Note"
SALES_INVOICE = "Sales Invoice"
QUOTATION = "Quotation"
PURCHASE_ORDER = "Purchase Order"
PURCHASE_RECEIPT = "Purchase Receipt"
STATEMENT = "Commission Agent Report"
PACKING_SLIP = "Packing Slip"

# Agreement type of consignment documents.
COMMISSION = "Commission"

# Selling price list that receives a zero-rate row for each new variant item.
DEFAULT_PRICE_LIST = "Маркетплейс"

# Variant attributes filled from settlement lines: colour and size.
COLOUR_ATTRIBUTE = "Цвет"
SIZE_ATTRIBUTE = "Размер"

# Company currency.
COMPANY_CURRENCY = "RUB"

# "All" choice of the unmarketable filter of the pricing report.
ALL_CHOICE = "Все"

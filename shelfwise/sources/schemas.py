"""Explicit schemas for the input tables, so that no job relies on schema inference."""

_CUSTOM_FIELD_SCHEMA = "struct<label: string, value: string>"

INVOICE_HISTORY_SCHEMA = """
    invoice_no bigint, item string, quantity double, invoice_ts timestamp_ntz,
    customer_no bigint, memo string
"""

INVOICE_RECENT_SCHEMA = """
    invoice_no bigint, invoice_ts timestamp_ntz, customer_no bigint, item string,
    quantity double, memo string, posted_at timestamp_ntz
"""

ITEM_FIELDS_SCHEMA = f"""
    uid string, item string, item_name string, is_active boolean,
    stock double, committed double, on_order double, available double,
    custom_field1 {_CUSTOM_FIELD_SCHEMA}, custom_field2 {_CUSTOM_FIELD_SCHEMA}, custom_field3 {_CUSTOM_FIELD_SCHEMA},
    custom_list2 {_CUSTOM_FIELD_SCHEMA}, custom_list3 {_CUSTOM_FIELD_SCHEMA}
"""

PURCHASE_ORDERS_SCHEMA = """
    uid string, po_number string, supplier string, comment string, promised_date string,
    memo string, ship_via string,
    order_lines array<struct<line_type: string, item: struct<number: string>, quantity: double>>
"""

PAGES_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, body string"

QUOTE_REPORT_WIDTH = 11
QUOTE_REPORT_SCHEMA = "source_file string, row_no bigint, " + ", ".join(
    f"c{index} string" for index in range(QUOTE_REPORT_WIDTH)
)

TABLE_SCHEMAS = {
    "invoice_history": INVOICE_HISTORY_SCHEMA,
    "invoice_recent": INVOICE_RECENT_SCHEMA,
    "report_window": "start_ts timestamp_ntz, end_ts timestamp_ntz",
    "item_records": f"record_no bigint, {ITEM_FIELDS_SCHEMA}",
    "item_pages": PAGES_SCHEMA,
    "purchase_orders": PURCHASE_ORDERS_SCHEMA,
    "order_pages": PAGES_SCHEMA,
    "selected_orders": "po_number string",
    "quote_report": QUOTE_REPORT_SCHEMA,
    "reject_list": "item string",
    "workbook_files": "source_file string, landed_at timestamp_ntz, content binary",
}

# Mappings from column name to header text in the sales and control workbooks.
SALES_HEADERS = {"item": "Item", "quantity": "Quantity", "invoice_ts": "Invoice Date"}
CONTROL_TABLES = ("report_window", "selected_orders", "reject_list")
WORKBOOK_HEADERS = {
    "invoice_history": SALES_HEADERS,
    "invoice_recent": SALES_HEADERS,
    "report_window": {
        "start_ts": "StartDate YYYY-MM-DD",
        "end_ts": "EndDate YYYY-MM-DD",
    },
    "selected_orders": {"po_number": "PurchaseOrderNumber"},
    "reject_list": {"item": "Item"},
}

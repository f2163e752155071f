"""Factory functions for synthetic rows of each input table."""

import json
from datetime import datetime

_CUSTOM_FIELD_MAP = {
    "bin_loc": "custom_field1",
    "barcode": "custom_field2",
    "bale_qty": "custom_field3",
    "price": "custom_list2",
    "weight": "custom_list3",
}


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def window(start, end):
    return [{"start_ts": at(start), "end_ts": at(end)}]


def line(item, timestamp, quantity, **more):
    return {"item": item, "invoice_ts": at(timestamp), "quantity": quantity, **more}


def record(item, item_name="Mug", stock=0.0, is_active=True, **more):
    fields = {
        "uid": f"uid-{item}",
        "item_name": item_name,
        "stock": stock,
        "is_active": is_active,
    }
    for name, value in more.items():
        fields[_CUSTOM_FIELD_MAP.get(name, name)] = (
            {"value": value} if name in _CUSTOM_FIELD_MAP else value
        )
    return {"item": item, **fields}


def catalogue(*records):
    return [
        {"record_no": record_no, **fields}
        for record_no, fields in enumerate(records, 1)
    ]


def order(uid, po_number, *line_items, **more):
    lines = [{"line_type": "Header"}] + [
        {"line_type": "Transaction", "item": {"number": item}, "quantity": quantity}
        for item, quantity in line_items
    ]
    return {"uid": uid, "po_number": po_number, "order_lines": lines, **more}


def page(page_id, fetched_at, *records):
    return {
        "page_id": page_id,
        "fetched_at": at(fetched_at),
        "body": json.dumps({"Items": records}),
    }


def band(item):
    return [None, item]


def detail(quote_no, quantity, memo="m", promised="d"):
    return [
        None,
        "Supplier",
        "1",
        "date",
        quantity,
        "Quote",
        promised,
        quote_no,
        memo,
        "c",
        "20ft",
    ]


def subtotal(quantity):
    return [None, None, None, "Total:", quantity]


def make_quote_file(source_file, *rows):
    """Build a quote report with eleven preamble rows that all look like detail rows."""
    sheet = [detail("preamble", "1")] * 11 + list(rows)
    return [
        {
            "source_file": source_file,
            "row_no": row_no,
            **{f"c{i}": cell for i, cell in enumerate(row)},
        }
        for row_no, row in enumerate(sheet, 1)
    ]

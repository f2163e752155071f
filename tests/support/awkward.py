"""Small synthetic input tables with many edge-case values and duplicate keys.

All values, including the malformed responses, are synthetic. Values are sampled from short lists
so that ties, duplicates and collisions are common. The data is skewed: the first item accounts for
a third of all rows.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.rows import band, subtotal, window

NAN, INF = float("nan"), float("inf")

ITEMS = [
    "23-1",
    "23-a",
    "23-A",
    "23-A ",
    "23-X1",
    "23-x1",
    "23-PACK P2",
    "24-1",
    "x23-1",
    "230-1",
]
ITEMS += [
    "23-é",
    "23-e\u0301",
    "23-ß",
    "23-SS",
    "23-\U0001f4e6",
    "23-Ａ",
    "",
    "FREIGHT",
]
ITEMS += [f"23-{number}" for number in range(10, 24)]
UNMATCHED_ITEMS = [None, "23-unknown", " 23-1", "23-pack p2"]
NAMES = [
    "Mug",
    "Mug",
    "Standard Lamp",
    "lamp stand",
    "",
    None,
    'Tray, "large"\nblue',
    " 箱\r\n",
]
QUANTITIES = [
    1.0,
    2.0,
    3.0,
    5.0,
    12.0,
    0.1,
    0.2,
    0.7,
    2.5,
    0.000001,
    300.0,
    -1.0,
    -0.3,
    -40.0,
]
QUANTITIES += [0.0, -0.0, None, NAN, INF, -INF]
PRICES = [
    "$12.50 ea",
    "10.02",
    "10.02",
    "$5",
    "POA",
    "0.75",
    "$1,250.00",
    ".50",
    "",
    None,
]
PRICES += ["2 for 15.00", "123456.78", "9876543210", "12.34567", "١٢"]
BIN_LOCATIONS = ["A01-1", "a2", "b7", "O/S", "o/s", "", " ", "é1", "straße", None]
BARCODES = [
    "12345678",
    "12345678\n",
    "00000000",
    "1234567",
    "N/A",
    "",
    None,
    None,
    None,
]
BALE_QUANTITIES = [
    "12",
    " 6 ",
    "0",
    "24 pcs",
    "12/48",
    "2.5",
    "-4",
    "1234567890",
    "6\n",
    "",
    None,
]
FREE_TEXT_DATES = [
    "01/08/24",
    "15/09/2024",
    "16/09/24",
    "01/12/24",
    "29/02/23",
    "31/04/24",
    "1/8/24",
]
FREE_TEXT_DATES += [
    "01/08/24 ",
    "01/08/24\n",
    "01/08/0000",
    "05/06/23",
    "TBA",
    "",
    None,
]
PROMISED_DATES = [
    "2024-09-15T23:00:00",
    "2024-09-16T00:00:00",
    "2024-10-15",
    "2024-10-16T00:00:00",
]
PROMISED_DATES += [
    "2025-03-15",
    "2025-03-16",
    "2023-08-01",
    "2024-02-30",
    "2024-9-20",
    "soon",
    None,
]
SHIPPING_METHODS = ["20ft", "20FT ", "Air", " ", "", None]
PO_NUMBERS = ["P1", "p1", "P.1", "P/1", "P 1", "P2", "item", "P3 "]
QUOTE_QUANTITIES = ["10", "15.9", " 7 ", "-3.9", "0", "0.99999999999999999999"]
QUOTE_QUANTITIES += ["1,200", "TBA", "5.", "5\n", ""]
MALFORMED_BODIES = [
    None,
    "",
    "<html>Too slow</html>",
    '{"Errors": []}',
    '{"Items": "none"}',
    "null",
]
MALFORMED_BODIES += [
    '{"Items": [{"UID": "u1"}',
    '{"Items": [{"UID": "u1"}]} {',
    '[{"Items": []}]',
]
MALFORMED_BODIES += ["{'Items': [{'UID': 'u1'}]}", '{"Items": []}']
MALFORMED_BODIES += ['{"Items": [null, 5, {"UID": "u2"}]}']


def make_edge_case_tables(seed):
    """Return rows for every input table except the workbooks, keyed by table name."""
    generator = _TestDataGenerator(seed)
    history = [generator.line(datetime(2021, 7, 1), 1000) for _ in range(1500)]
    recent = [generator.line(datetime(2024, 3, 10), 190) for _ in range(300)]
    recent += [
        row for row in history if row["invoice_ts"] and row["invoice_ts"].year == 2024
    ][::2]
    records = [generator.record() for _ in range(90)]
    return {
        "report_window": window("2021-09-10 12:00", "2024-08-20"),
        "invoice_history": history + history[::9],
        "invoice_recent": recent + recent[::7],
        "item_records": [
            {**row, "record_no": 3 * i}
            for i, row in enumerate(records + records[::5], -10)
        ],
        "item_pages": generator.pages(generator.page_item),
        "purchase_orders": [generator.order(f"u{i}") for i in range(60)],
        "order_pages": generator.pages(generator.page_order),
        "selected_orders": [
            {"po_number": po_number}
            for po_number in [*PO_NUMBERS[:-1], "P1", "P3", None]
        ],
        "quote_report": generator.quotes("big", 260)
        + generator.quotes("BIG", 60)
        + generator.quotes("no", 5),
        "reject_list": [
            {"item": item}
            for item in ["23-a", "23-a", "23-11", "23-12 ", *UNMATCHED_ITEMS]
        ],
    }


class _TestDataGenerator(Random):
    def item(self, strays=UNMATCHED_ITEMS):
        return ITEMS[0] if self.random() < 1 / 3 else self.choice(ITEMS + strays)

    def line(self, start_date, num_days):
        day = self.randrange(num_days)
        seconds = self.choice([0, 0, 9000, 86399.999999])
        invoice_ts = start_date + timedelta(day, seconds)
        return {
            "invoice_no": self.choice([None, *range(40)]),
            "item": self.item(),
            "quantity": self.choice(QUANTITIES),
            "invoice_ts": invoice_ts if self.random() < 0.97 else None,
            "customer_no": self.choice([None, 1]),
            "memo": self.choice([None, None, "\\N", *NAMES]),
            "posted_at": self.choice([None, invoice_ts, invoice_ts + timedelta(100)]),
        }

    def wrapper(self, values, value_key="value", label_key="label"):
        if self.random() < 0.2:
            return None
        return {label_key: self.choice("ab"), value_key: self.choice(values)}

    def record(self):
        item = self.item(strays=[])
        return {
            "uid": f"u{ITEMS.index(item) + (self.random() < 0.05)}",
            "item": item,
            "item_name": self.choice(NAMES),
            "is_active": self.choice([True] * 6 + [False, None]),
            "stock": self.choice([*QUANTITIES, 25.0, 900.0, 900.0]),
            **{
                name: self.choice(QUANTITIES)
                for name in ("committed", "on_order", "available")
            },
            "custom_field1": self.wrapper(BIN_LOCATIONS),
            "custom_field2": self.wrapper(BARCODES),
            "custom_field3": self.wrapper(BALE_QUANTITIES),
            "custom_list2": self.wrapper(PRICES),
            "custom_list3": self.wrapper([*BALE_QUANTITIES, "3kg"]),
        }

    def goods(self):
        line_types = ["Transaction"] * 6 + ["Header", "transaction", None]
        count = self.choice([0, 1, 3, 8])
        return [
            (self.choice(line_types), self.item(), self.choice(QUANTITIES))
            for _ in range(count)
        ]

    def order(self, uid):
        lines = [
            {
                "line_type": line_type,
                "item": self.choice([{"number": item}] * 9 + [None]),
                "quantity": qty,
            }
            for line_type, item, qty in self.goods()
        ]
        return {
            "uid": uid,
            "po_number": self.choice(PO_NUMBERS),
            "supplier": self.choice(["North", "North", "north", None]),
            "comment": self.choice(FREE_TEXT_DATES),
            "promised_date": self.choice(PROMISED_DATES),
            "memo": self.choice(FREE_TEXT_DATES),
            "ship_via": self.choice(SHIPPING_METHODS),
            "order_lines": self.choice([lines] * 6 + [[None, *lines], None]),
        }

    def page_item(self):
        quantity_fields = (
            "QuantityOnHand",
            "QuantityCommitted",
            "QuantityOnOrder",
            "QuantityAvailable",
        )
        return {
            "Number": self.item(),
            "Name": self.choice(NAMES),
            "IsActive": self.choice([True, True, False, None]),
            **{
                name: self.choice([0, 0.0, -2, 1, 7.5, None])
                for name in quantity_fields
            },
            "CustomField1": self.wrapper(BIN_LOCATIONS, "Value", "Label"),
            "CustomField2": self.wrapper(BARCODES, "Value", "Label"),
            "CustomField3": self.wrapper(BALE_QUANTITIES, "Value", "Label"),
            "CustomList2": self.wrapper(PRICES[:5], "Value", "Label"),
            "CustomList3": self.wrapper(BALE_QUANTITIES, "Value", "Label"),
        }

    def page_order(self):
        lines = [
            {
                "Type": line_type,
                "Item": {"Number": item},
                "BillQuantity": self.choice([1, 0.1, -2, None]),
            }
            for line_type, item, _ in self.goods()
        ]
        return {
            "Number": self.choice(PO_NUMBERS),
            "Comment": self.choice(FREE_TEXT_DATES),
            "PromisedDate": self.choice(PROMISED_DATES),
            "JournalMemo": self.choice(FREE_TEXT_DATES),
            "ShippingMethod": self.choice(SHIPPING_METHODS),
            "Lines": self.choice([lines] * 6 + [[None, *lines], None]),
        }

    def pages(self, make_record):
        def make_api_record():
            uid = self.choice(
                ["u0"] * 6 + [f"u{i}" for i in range(1, 10)] + ["new", None]
            )
            fields = {"UID": uid, **make_record(), "Unknown": [1]}
            return {
                name: value for name, value in fields.items() if self.random() < 0.93
            }

        bodies = [
            json.dumps(
                {"Items": [make_api_record() for _ in range(4)]},
                indent=self.choice([None, 1]),
            )
            for _ in range(40)
        ]
        offsets = [
            timedelta(day, seconds)
            for day in range(4)
            for seconds in (0, 1, 2, 61, 9000)
        ]
        start_date = datetime(2024, 9, 27)
        responses = [
            (start_date + self.choice(offsets), body)
            for body in bodies + MALFORMED_BODIES
        ]
        responses += responses[::4] + responses[:1]
        self.shuffle(responses)
        return [
            {"page_id": i * i, "fetched_at": fetched_at, "body": body}
            for i, (fetched_at, body) in enumerate(responses)
        ]

    def quotes(self, source_file, length):
        def make_row():
            sample = self.random()
            if sample < 0.25:
                return band(self.item())
            if sample < 0.4:
                return subtotal(self.choice(QUOTE_QUANTITIES))
            row_item = self.choice([None] * 9 + ["23-10"])
            quantity = self.choice([*QUOTE_QUANTITIES, None])
            status = self.choice(["Quote"] * 8 + ["", None])
            promised = self.choice(FREE_TEXT_DATES[1:5])
            quote_no = self.choice(["Q1", "q1", "Q1", None])
            return [
                row_item,
                "S",
                "1",
                "d",
                quantity,
                status,
                promised,
                quote_no,
                "m",
                "c",
                "20ft ",
            ]

        return [
            {
                "source_file": source_file,
                "row_no": row_no,
                **{f"c{i}": cell for i, cell in enumerate(make_row())},
            }
            for row_no in self.sample(range(1, 2 * length), length)
        ]

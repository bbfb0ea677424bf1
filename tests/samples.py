"""Builders for small test input tables. All names, addresses, IDs and text are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.feeds import FEEDS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float32())
_SCHEMA_EVOLUTION_COLUMNS = {
    "loyalty_tier",
    "sales_channel",
    "coupon_code",
    "drop_off",
    "material",
}
_EXTRACT_COLUMNS = (
    "outlet",
    "outlet_code",
    "takings",
    "units",
    "margin_pct",
    "period_epoch",
    "remark",
)

SCHEMAS = {
    **{
        f"raw_{feed.name}": {
            **{
                name: pa.string()
                for name in feed.columns
                if name not in _SCHEMA_EVOLUTION_COLUMNS
            },
            "source_file": pa.string(),
            "ingested_at": _TIMESTAMP_TYPE,
        }
        for feed in FEEDS.values()
    },
    "landing_files": {
        "file_path": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "file_text": pa.string(),
    },
    "analyst_questions": {
        "question_id": pa.int64(),
        "question": pa.string(),
        "submitted_at": _TIMESTAMP_TYPE,
        "embedding": _VECTOR_TYPE,
    },
    "indexed_notes": {
        "doc_id": pa.int64(),
        "doc_text": pa.string(),
        "embedding": _VECTOR_TYPE,
    },
    "model_responses": {"response_id": pa.int64(), "raw_content": pa.string()},
    "adhoc_extract": {
        "row_no": pa.int64(),
        **dict.fromkeys(_EXTRACT_COLUMNS, pa.string()),
    },
}


def table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def write_dataset(data_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_customer(customer_id: str | None = "C1", **changes) -> dict:
    """Build a bronze customer record with valid defaults."""
    defaults = {"customer_id": customer_id, "segment": "Consumer", "region": "East"}
    return {**defaults, **_make_lineage("customers_1.csv"), **changes}


def order(
    order_id: str | None = "O1", customer_id: str | None = "C1", **changes
) -> dict:
    """Build a bronze order record with valid defaults."""
    defaults = {
        "vendor_id": "VEN01",
        "ship_mode": "std",
        "order_purchase_date": "2024-03-05 10:00",
    }
    ids = {"order_id": order_id, "customer_id": customer_id}
    return {**ids, **defaults, **_make_lineage("orders_1.csv"), **changes}


def line(order_id: str | None = "O1", sales: str | None = "10", **changes) -> dict:
    """Build a bronze line item record with valid defaults."""
    defaults = {
        "product_id": "P1",
        "sales": sales,
        "quantity": "1",
        "payment_type": "card",
    }
    return {
        "order_id": order_id,
        **defaults,
        **_make_lineage("transactions_1.csv"),
        **changes,
    }


def make_return(
    order_id: str | None = "O1", refund_amount: str | None = "5", **changes
) -> dict:
    """Build a bronze return record with valid defaults."""
    defaults = {
        "return_reason": "Too small",
        "return_date": "2024-03-09",
        "return_status": "APPROVED",
    }
    fields = {"order_id": order_id, "refund_amount": refund_amount}
    return {**fields, **defaults, **_make_lineage("returns_1.json"), **changes}


def make_product(
    product_id: str | None = "P1", product_name: str | None = "Kettle", **changes
) -> dict:
    """Build a bronze product record with valid defaults."""
    defaults = {"product_id": product_id, "product_name": product_name}
    return {**defaults, **_make_lineage("products.json"), **changes}


def make_vendor(
    vendor_id: str | None = "VEN01", vendor_name: str | None = "Alder Works"
) -> dict:
    """Build a bronze vendor record."""
    return {
        "vendor_id": vendor_id,
        "vendor_name": vendor_name,
        **_make_lineage("vendors.csv"),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, blanks, malformed values, ties, duplicates and a hot key (1/3 of rows)."""
    rng = random.Random(seed)

    def pick(values: Sequence, edge_cases: Sequence = (), edge_case_rate: float = 0.12):
        return rng.choice(
            edge_cases if edge_cases and rng.random() < edge_case_rate else values
        )

    def make_key(prefix: str, cardinality: int, hot_key_rate: float = 0.0):
        number = 0 if rng.random() < hot_key_rate else rng.randrange(cardinality)
        return pick(
            [f"{prefix}{number}"], [None, "", " ", "?", f" {prefix}1", "a|b"], 0.05
        )

    def make_random_lineage(*file_names: str) -> dict:
        ingested_at = START_TIME + timedelta(
            days=rng.randrange(0, 400, 50), hours=rng.choice([0, 23])
        )
        return {
            "source_file": f"Region X/{pick(file_names)}",
            "ingested_at": ingested_at,
        }

    def make_raw_timestamp():
        year = pick([2023, 2024])
        month = rng.randint(1, 12)
        day = pick([1, 9, 28])
        values = [f"{month}/{day}/{year} 0:05", f"{year}-{month:02}-{day:02} 23:59:59"]
        edge_cases = [
            None,
            "2024-02-30 1:00",
            "2024-02-03",
            "1/2/2024 24:00",
            " 1/2/2024 3:04",
        ]
        return pick(
            values,
            edge_cases + ["001/2/2024 3:04", "2024-2-03 1:00", "2024-02-29 1:00"],
        )

    def make_raw_date():
        month = f"{rng.randint(1, 12):02}"
        day = pick(["02", "07", "25"])
        values = [f"2023-{month}-{day}", f"{day}-{month}-2024", f"{day}/{month}/2024"]
        return pick(
            values, [None, "", "3/4/2024", "2023-02-30", " 04/13/2024 ", "0000-01-01"]
        )

    def make_raw_amount():
        values = [
            "0.1",
            "0.2",
            "0.3",
            "$1.005",
            "2.675",
            "$199.995",
            "$1,000",
            "0",
            " 40 ",
            "2.5e1",
        ]
        edge_cases = [
            None,
            "",
            "?",
            "-$5",
            "$-5",
            "NaN",
            "5d",
            "1e999",
            "12500000",
            "0.0001",
            "\t7\n",
        ]
        return pick(values, edge_cases)

    def make_embedding():
        values = [[rng.choice([-0.125, 0.125]) for _ in range(64)]]
        edge_cases = [
            None,
            [0.125] * 63,
            [float("nan")] * 64,
            [None] * 64,
            [0.125] * 64,
            [0.0] * 64,
        ]
        return pick(values, edge_cases, 0.3)

    names = [
        "Ada Ørn",
        'Bo "B", Jr',
        "{name} 100%",
        "Čeněk",
        " ",
        None,
        "Eli",
        "Fay",
        "Gus",
    ]
    emails = [f"user{number}@mail.test" for number in range(60)]
    edge_case_emails = [None, " ", "USER1@mail.test "]
    vendor_ids = [f"VEN0{number}" for number in range(8)]
    timestamp_columns = [
        name for name in FEEDS["orders"].columns if name.endswith(("_date", "_at"))
    ]
    reasons = [
        "Broken",
        " broken ",
        "ÉTROIT",
        "étroit",
        "Late",
        "",
        'Said "no",\r\nthen left\\',
    ]
    reasons += [f"Reason {number}" for number in range(6)]
    customers = [
        make_customer("C0"),
        make_customer("C0", region="w"),
        make_customer("C0", region="N"),
    ] + [
        {
            pick(
                ["customer_id", "customerid", "cust_id", "customer_identifier"]
            ): make_key("C", 45),
            pick(["customer_email", "email_address"]): pick(emails, edge_case_emails),
            pick(["customer_name", "full_name"]): pick(names),
            "segment": pick(
                ["cons", "CORP", " ho ", "Cosumer"], [None, "", "non-profit CLUB"]
            ),
            "country": pick(
                ["United States", " United States ", None], ["Elsewhere", ""], 0.05
            ),
            "city": pick(["Ashby", None]),
            "state": "Westmark",
            "postal_code": pick(["0123", "77", "901", "55", "31", " ", None]),
            "region": pick(
                ["E", "w", " North", "SOUTH", "c"], [None, "", "isles", "Åland"], 0.25
            ),
            **make_random_lineage("customers_1.csv", "CUSTOMERS_4.csv"),
        }
        for _ in range(70)
    ]
    orders = [order("O0", "C0")] + [
        {
            "order_id": make_key("O", 150),
            "customer_id": make_key("C", 48, hot_key_rate=1 / 3),
            "vendor_id": pick(vendor_ids, [None, "", "VEN01 ", "ven02", "VEN1"]),
            "ship_mode": pick(
                ["1st", "std (2nd try)", "same-day", "by MULE"], [None, " "]
            ),
            "order_status": pick(["delivered", None]),
            **{name: make_raw_timestamp() for name in timestamp_columns},
            **make_random_lineage("orders_1.csv", "orders_2.csv"),
        }
        for _ in range(220)
    ]
    line_items = [
        {
            "order_id": make_key("O", 130, hot_key_rate=1 / 3),
            "product_id": make_key("P", 25, hot_key_rate=1 / 3),
            "sales": make_raw_amount(),
            "quantity": pick(["1", "2", "0.1", "0.7"], [None, "0", "-1", "?", "1,0"]),
            "discount": pick(["0", "0.2", "20%", " 5 % "], [None, "%", "?", "2%0"]),
            "profit": pick(["0.005", "-0.015", "1.1", None], ["$1", "x"]),
            "payment_type": pick(["card", ""], [None], 0.03),
            "payment_installments": pick(["1", None]),
            **make_random_lineage("transactions_1.csv", "transactions_2.csv"),
        }
        for _ in range(500)
    ]
    returns = [
        {
            pick(["order_id", "orderid"]): make_key("O", 150, hot_key_rate=1 / 3),
            pick(["return_reason", "reason"]): pick(reasons, [None, "?", " ?"]),
            pick(["refund_amount", "amount"]): make_raw_amount(),
            pick(["return_date", "date_of_return"]): make_raw_date(),
            "return_status": pick(["approved", "RJCTD", " Pending", None], ["lost"]),
            "status": pick([None], ["Rejected", ""]),
            **make_random_lineage("returns_1.json"),
        }
        for _ in range(300)
    ]
    products = [
        make_product(
            make_key("P", 28),
            pick(["Kettle", " Lamp {x} ", "Säge"], [None, " "]),
            categories=pick([None, "Tools", "Home,Light"], [""]),
            category=pick([None, "Tools", "Home,Light"], [""]),
        )
        for _ in range(35)
    ]
    vendors = [
        make_vendor(f"VEN0{n}", f" Supplier {n // 2} ") for n in (0, 1, 2, 3, 4, 5, 9)
    ]
    vendors += [
        make_vendor(" VEN01", "Second Name"),
        make_vendor(None),
        make_vendor(" VEN06 ", " "),
    ]
    extract = [
        {
            "row_no": number,
            "outlet": pick(["North kiosk", "7", None]),
            "outlet_code": "07B" if number == 17 else f"00{number}",
            "takings": pick(["1.5e3", " 40 ", "-4.80", ".5"], [None, ""]),
            "units": pick(["5", "-2"], [None]),
            "margin_pct": pick(["1", " "]),
            "period_epoch": pick(["1700000000", "1700000000123", "5"]),
        }
        for number in range(40)
    ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    return {
        "raw_customers": add_duplicates(customers),
        "raw_orders": add_duplicates(orders),
        "raw_transactions": add_duplicates(line_items),
        "raw_returns": add_duplicates(returns),
        "raw_products": add_duplicates(products),
        "raw_vendors": add_duplicates(vendors),
        "analyst_questions": [
            {
                "question_id": number,
                "question": text,
                "submitted_at": START_TIME,
                "embedding": make_embedding(),
            }
            for number, text in enumerate(
                ["How did the kettle do in East?", "", "{x} 靴'"] * 3
            )
        ],
        "indexed_notes": [
            {
                "doc_id": number,
                "doc_text": pick(["", " Note ", "𝄞 é"]),
                "embedding": make_embedding(),
            }
            for number in range(100, 40, -1)
        ],
        "adhoc_extract": extract,
    }


def _make_lineage(file_name: str) -> dict:
    return {"source_file": file_name, "ingested_at": START_TIME}

"""A small synthetic export in which nearly every row is an edge case.

Each column is sampled from a small set of values, so that ties, duplicates, nulls and conflicts
are common.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from tests.samples import CSV_HEADER, march, make_order, make_payload, write_export

_RUNS = ["good", "failed", "hung", "unlogged"]
_TEXT = [
    None,
    "",
    " ",
    "Rake",
    "rake\t",
    "\u00a0Hoe",
    "Été",
    "🛒",
    "Unknown",
    "Uncategorized",
]
_IDS = [1, 2, 3, 4, 5, 0, -1, 2**63 - 1]
_CURRENCIES = ["EUR", "EUR", "eur", " EUR", "USD", "XTS", ""]
_TIMES = [
    None,
    march(1).replace(year=1969),
    march(1, 0).replace(month=1),
    march(17),
    march(24, 6),
    march(24, 6) + timedelta(microseconds=1),
    march(30, 0),
    march(31, 0) + timedelta(days=1),
]
_TIME_TEXT = [
    "2026-03-17",
    "2026-03-24T06:00:00.5+01:00",
    "2026-04-02 00:00:00",
    "2026-02-30",
    "",
]
_ARRIVALS = [march(4), march(18, 0), march(31, 23)]


def write_edge_case_export(export_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, **column_values: list) -> list[dict]:
        sampled = [
            {name: rng.choice(column_values[name]) for name in column_values}
            for _ in range(count)
        ]
        return sampled + sampled[::7]

    def add_record_ids(records: list[dict]) -> list[dict]:
        return [
            record | {"record_id": record_id}
            for record_id, record in enumerate(records)
        ]

    product_values = dict.fromkeys(("product_name", "category", "subcategory"), _TEXT)
    customer_values = {
        **dict.fromkeys(("name", "city", "customer_segment"), _TEXT),
        "email": [
            None,
            "n/a",
            " A@shop.example",
            *(f"{c}@shop.example" for c in "abcdefghijkl"),
        ],
        "country": [None, "XA", "XA", "xa ", "XB", "XZ"],
        "signup_date": [None, "2025-01-01", "2025-02-30", "soon"],
    }
    integer_strings = [
        "1",
        "2",
        "3",
        "1",
        "2",
        "3",
        " +2.0 ",
        "9223372036854",
        "0",
        None,
    ]
    cdc_rows = generate_rows(
        400,
        order_id=[*_IDS, *range(6, 150)],
        customer_id=[None, 77, *_IDS],
        product_id=[None, 77, *_IDS],
        **product_values,
        quantity=[None, 0, -1, 1, 3],
        unit_price_local=[None, 0.0, -2.5, 10.25, 1e9],
        currency_code=[None, *_CURRENCIES],
        store_key=_TEXT,
        order_date=_TIMES,
        updated_at=_TIMES,
        cdc_operation=[None, "I", "U", "U", "D", "d", ""],
        pipeline_run_id=_RUNS,
    )
    csv_contents = [
        "",
        CSV_HEADER,
        f'{CSV_HEADER}\r\n1,"a,\r\n""b""",c,d, ,7,0\r\n\r\n1,z,c,d,e,7,1e1\r\n2,short\r\n',
        f"{CSV_HEADER},product_id\n9,a,b,c,d,7,1,1\n9,a,b,c,d,7,1\n9,a,b,c,d,7,1,3,surplus",
        f"\n{CSV_HEADER}\n4,a,b,c,d,7,1\n",
        CSV_HEADER.replace(",", ";") + "\n5;a;b;c;d;7;1\n",
    ]
    payload_bodies = [
        None,
        '{"rates": {"EUR": 2, "EUR": "0.5", "usd": 1, "XTS": -1, "GBP": null}, "base": null}',
        '{"timestamp": 1774828800, "base": "", "rates": {"XTS": 4e0}}',
        '{"timestamp": 1.5, "rates": {"EUR": 2}}',
        '{"rates": {"EUR": 2',
    ]
    return write_export(
        export_dir,
        raw_orders=[*cdc_rows, make_order(999)],
        raw_customers=generate_rows(
            16, customer_id=[*_IDS, 88], **customer_values, pipeline_run_id=_RUNS
        ),
        raw_exchange_rates=generate_rows(
            40,
            currency_code=_CURRENCIES,
            rate_to_usd=[None, 0.0, -1.0, 2.0, 4.0],
            base_currency=[None, "usd "],
            rate_date=[
                "2026-01-01",
                "2026-03-17",
                "2026-03-24",
                "2026-3-30",
                "2026-04-01",
                "",
            ],
            fetched_at=[None, *_TIME_TEXT],
            pipeline_run_id=_RUNS,
        ),
        raw_supplier_catalog=generate_rows(
            20,
            product_id=[None, 88, *_IDS],
            **product_values,
            brand=_TEXT,
            supplier_id=[None, 1, 2],
            unit_cost=[None, 0.0, 1.5],
            source_file=[None, "a.csv", "b.csv"],
            pipeline_run_id=_RUNS,
        ),
        order_feed=add_record_ids(
            generate_rows(
                400,
                received_at=_ARRIVALS,
                **dict.fromkeys(
                    ("order_id", "customer_id", "product_id"), integer_strings
                ),
                **product_values,
                quantity=["1", "2", "3.0", "3.5"],
                unit_price_local=[".5", "2e0", "7", "NaN"],
                currency_code=_CURRENCIES,
                store_key=_TEXT,
                order_date=_TIME_TEXT,
                updated_at=[None, *_TIME_TEXT],
                cdc_operation=[None, "I", "D"],
                till_note=[None, "", 'said "no"\r\n\u2028\\🛒'],
            )
        ),
        customer_feed=add_record_ids(
            generate_rows(
                30,
                received_at=_ARRIVALS,
                customer_id=integer_strings,
                **customer_values,
            )
        ),
        fx_payloads=[
            make_payload(payload_id, body)
            for payload_id, body in enumerate(payload_bodies)
        ],
        supplier_files=[
            {
                "file_name": f"{prefix}{n}.csv",
                "received_at": march(4 + 5 * n),
                "content": content,
            }
            for prefix in ("supplier_catalog_", "Supplier_catalog_")
            for n, content in enumerate(csv_contents)
        ],
        file_manifest=[
            {"file_name": "supplier_catalog_3.csv"},
            {"file_name": "gone.csv"},
        ],
        load_runs=[
            {
                "run_id": "good",
                "start_time": march(2),
                "end_time": march(1),
                "status": "SUCCESS",
            },
            {"run_id": "failed", "start_time": march(2), "status": "success"},
            {"run_id": "hung", "start_time": march(25), "status": "RUNNING"},
        ],
        etl_watermarks=[{"table_name": "fact_orders", "last_loaded_at": march(24, 6)}],
        country_regions=[
            {"country_code": "XA", "country_name": "Marn", "region": "Coast"},
            {"country_code": "XB", "country_name": "Unknown", "region": "Unknown"},
        ],
    )

"""Small CRM test tables covering edge cases. All names, notes and corrupted text are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from patronage.sources.schemas import CUSTOMERS, ORDERS, TRANSACTIONS, USAGE, Schema

HOT_CUSTOMER_ID = 17
CUSTOMER_IDS = [None, -3, 0, 2**62, *range(1, 60), *[HOT_CUSTOMER_ID] * 30]

NUMERIC_STRINGS = [
    "12.5",
    " 12.50 ",
    "+480",
    "1.25e3",
    "1250",
    "75.",
    ".5",
    "-0",
    "0",
    "-19.99",
    "3",
    "1E-2",
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "1,250.00",
    "10%",
    "NaN",
    "inf",
    "30d",
    "1e999",
    "0x1p3",
    "1-2",
    ".",
    "-",
    "١٢",
    "12\n",
]
QUARTERS = [
    f"Q{quarter}-{year}" for year in (2022, 2023, 2024) for quarter in (1, 2, 4)
]
MALFORMED_QUARTERS = [
    None,
    "",
    " ",
    "q1-2023",
    "TBD",
    "FY2023",
    "2024-Q1",
    "Q5-2023",
    "Q1-2023 ",
    "Q1-2023\n",
    "Q",
]
DATES = [
    "2023-01-31",
    "2023-01-31 00:00:00",
    "2023-03-12 02:30:00",
    "2024-02-29",
    "2022-12-02 23:59:59",
    "1500-06-01",
]
MALFORMED_DATES = [
    None,
    "",
    "unknown",
    "2023-02-30",
    "31/12/2024",
    "2023",
    "2023-1-5",
    "2023-01-31 24:00:00",
    " 2023-01-31",
]
TEXTS = [
    None,
    "",
    " ",
    "multi-year",
    "\tMULTI-YEAR\xa0",
    "Multi-Year",
    "d'av 3x",
    "ÉCOLE",
    "a.b`c",
    "Ａ",
    "😀",
]
NOTES = [
    None,
    "",
    "null",
    "#1",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb\r",
    " pad ",
    "x" * 30_000,
]
EVENT_TYPES = [
    None,
    "",
    "login",
    "support_ticket",
    "\xa0Support_Ticket\t",
    "support ticket",
]
TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 2, 29),
]

_VALUES_BY_TYPE = {
    "bigint": [None, 0, 0, 1, 2, 3, 7, 19, 20, 45, 300, 9_000],
    "int": [None, 0, 1, 2, 3, 4],
    "double": [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        0.25,
        0.5,
        1.0,
        12.5,
        25.0,
        30.0,
        50.0,
        75.0,
        100.0,
        640.0,
    ],
    "string": TEXTS,
}

EXPORTS = {
    "billing/transactions.csv": [
        "\ufeff Customer ID ,Fiscal_Quarter,Transaction_Amount_Local,FX_Rate_To_USD,Discount_Pct",
        "7,Q1-2023,100,1.1,5",
        "7,Q1-2023,100,1.1,5",
        "",
        '224.0,"Q2-2023","1,250.00", 1e0 ,""',
        "12.5,Q3-2023,.5",
        "C-104,Q4-2023,1,1,1",
        "9223372036854775807,,1,1,1",
        "9223372036854775808,Q1-2024,1,1,1",
        "1,Q1-2024,1,1,1,",
        '2,"Q1-2024,1,1,1',
        '3,Q1"x,1,1,1',
        "  ",
    ],
    "billing/old/transactions partner.csv": [
        'Discount_Pct,CustomerID,"FX_Rate_To_USD",Transaction_Amount_Local,Fiscal_Quarter,Discount_Pct',
        "10,1.5e1,2,3,Q1-2022,99",
    ],
    "billing/transactions_short.csv": ["Customer_ID,Fiscal_Quarter", "1,Q1-2023"],
    "billing/transactions_broken.csv": [
        'Customer_ID,"Fiscal_Quarter',
        "1,Q1-2023",
        "",
        "2,Q1-2023",
    ],
    "crm/customers.csv": [
        "Customer_ID,CustomerID,Account_Tier,Price_Sensitivity,CSAT_Score,Churn,Active,Unused",
        '1,2,"Gold, ""plus""", low ,4.5,1.0,TRUE,',
        "2,3, bronze,High,n/a,0,false,",
        ",x,,,,yes,,",
    ],
    "crm/customers_empty.csv": ["Customer_ID,Churn"],
    "crm/customers.csv.bak": ["Customer_ID", "1"],
    "crm/CUSTOMERS.CSV": ["Customer_ID", "1"],
    "usage.csv": ["customer_id,Daily_Active_Users", "5,10", "6", "+7, 8 "],
    "lookup/campaigns.csv": ["Name,Budget", "Spring,1e3", "Autumn,12"],
}


def _generate_rows(
    rng: random.Random, schema: Schema, n_rows: int, **choices: Sequence
) -> list[dict]:
    """Generate rows by sampling each column from ``choices``, or from its type's defaults. ``row_no`` is unique."""
    pools = (
        {name: _VALUES_BY_TYPE.get(dtype) for name, dtype in schema.items()}
        | {"customer_id": CUSTOMER_IDS}
        | choices
    )
    row_numbers = rng.sample(range(10 * n_rows), n_rows)
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} | {"row_no": row_no}
        for row_no in row_numbers
    ]


def _with_duplicates(rows: list[dict], **overrides: object) -> list[dict]:
    """Return the rows plus a duplicate of every fifth row, with a higher ``row_no`` and ``overrides`` applied."""
    return rows + [
        row | {"row_no": row["row_no"] + 1_000_000} | overrides for row in rows[::5]
    ]


def export_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Convert export files to landing table rows, one per line."""
    return [
        {"file_path": path, "line_no": line_no, "content": content}
        for path, lines in files.items()
        for line_no, content in enumerate(lines, 1)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    numbers = NUMERIC_STRINGS * 6 + MALFORMED_NUMBERS
    dates = DATES * 4 + MALFORMED_DATES
    ratings = [None, "Low", "Medium", "High", "high "]
    transactions = _generate_rows(
        rng,
        TRANSACTIONS,
        900,
        transaction_id=range(500),
        fiscal_quarter=QUARTERS * 4 + MALFORMED_QUARTERS,
        transaction_amount_local=numbers,
        fx_rate_to_usd=numbers,
        discount_pct=numbers,
        loaded_at=TIMESTAMPS,
    )
    customers = _generate_rows(
        rng,
        CUSTOMERS,
        260,
        churn=[None, 0, 0, 0, 0, 0, 1, 1, 2],
        renewal_risk_flag=[None, 0, 0, 1, 1, 2],
        nps_score=[None, None, None, None, 10.0],
        mobile_users_pct=[None, None, None, 10.0, 20.0],
        acv_local=[0.1],
        account_tier=[None, "Bronze", "Silver", "Gold", "Platinum", " gold", "GOLD\t"],
        price_sensitivity=ratings,
        health_score=ratings,
        hq_vs_billing=["Same"],
        csm_assigned=[None],
    )
    events = [
        {
            "event_id": event_id,
            "customer_id": rng.choice(CUSTOMER_IDS),
            "event_time": rng.choice([None, *TIMESTAMPS]),
            "received_at": rng.choice(TIMESTAMPS),
            "event_type": rng.choice(EVENT_TYPES),
            "channel": None,
            "duration_minutes": rng.choice(
                [*_VALUES_BY_TYPE["double"], 1e-300, 0.1 + 0.2]
            ),
            "note": rng.choice(NOTES),
        }
        for event_id in range(200)
    ]
    months = [
        None,
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
    return {
        "fact_transactions": _with_duplicates(
            transactions, loaded_at=datetime(2026, 1, 1), product_id=1
        ),
        "transaction_history": _with_duplicates(
            _generate_rows(
                rng, ORDERS, 400, transaction_date=dates, customer_since=dates
            )
        ),
        "fact_customers": _with_duplicates(customers),
        "fact_usage_monthly": _with_duplicates(
            _generate_rows(
                rng,
                USAGE,
                300,
                usage_month=months,
                support_tickets=[None],
                monthly_active_users=[None, 4],
            )
        ),
        "fact_engagement_events": events + events[::3],
        "export_lines": export_lines(EXPORTS),
        "dim_geography": [
            {"geo_id": 0, "region": "North"},
            {"geo_id": 1, "region": "north"},
            {"geo_id": 2},
        ],
        "dim_industry": [
            {"industry_id": 0, "sector": "Retail"},
            {"industry_id": 7, "sector": "Unknown"},
        ],
        "dim_product": [
            {"product_id": 0, "category": "Core"},
            {"product_id": 1, "category": ""},
            {"product_id": 3},
        ],
    }

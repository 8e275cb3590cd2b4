"""Schema definitions for the CRM tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Alternative column names, used only when the canonical column is missing.
ALIASES = {"customer_id": ("customerid",)}

TRANSACTIONS = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "fiscal_quarter": "string",
    "currency": "string",
    "transaction_amount_local": "string",
    "fx_rate_to_usd": "string",
    "discount_pct": "string",
    "memo": "string",
    "loaded_at": "timestamp_ntz",
}

ORDERS = {
    "row_no": "bigint",
    "customer_id": "bigint",
    "transaction_date": "string",
    "fiscal_year": "int",
    "fiscal_quarter": "int",
    "quantity": "bigint",
    "unit_price": "double",
    "customer_since": "string",
    "customer_segment": "string",
    "region": "string",
}

CUSTOMER_IDENTITY = {
    "row_no": "bigint",
    "customer_id": "bigint",
    "company_name": "string",
    "geo_id": "bigint",
    "industry_id": "bigint",
    "product_id": "bigint",
    "segment_code": "int",
}

# Customer value, product usage, risk and account columns, in CRM export order.
CUSTOMER_VALUE = {
    "last_invoice_amount_usd": "double",
    "lifetime_revenue_usd": "double",
    "add_on_revenue_usd": "double",
    "next_quarter_revenue_usd": "double",
    "acv_local": "double",
    "acv_usd": "double",
    "subscription_value_local": "double",
}
CUSTOMER_USAGE = {
    "daily_active_users": "bigint",
    "feature_adoption_pct": "double",
    "sessions_per_user_day": "double",
    "avg_session_minutes": "double",
    "integrations_count": "bigint",
    "custom_reports_count": "bigint",
    "automations_active": "bigint",
    "api_calls_monthly": "bigint",
    "mobile_users_pct": "double",
}
CUSTOMER_RISK = {
    "support_tickets": "bigint",
    "csat_score": "double",
    "nps_score": "double",
    "renewal_probability": "double",
    "price_sensitivity": "string",
    "renewal_risk_flag": "bigint",
    "churn": "bigint",
}
CUSTOMER_ACCOUNT = {
    "monthly_active_users": "bigint",
    "tenure_months": "bigint",
    "account_tier": "string",
    "health_score": "string",
    "contract_type": "string",
    "legal_entity_type": "string",
    "hq_vs_billing": "string",
    "csm_assigned": "string",
    "onboarding_completed": "string",
    "qbr_completed_last_6m": "string",
}
CUSTOMER_MEASURES = CUSTOMER_VALUE | CUSTOMER_USAGE | CUSTOMER_RISK | CUSTOMER_ACCOUNT
CUSTOMERS = CUSTOMER_IDENTITY | CUSTOMER_MEASURES

# Customer columns used as features for churn prediction.
CHURN_FEATURES = {
    "tenure_months": "double",
    "account_tier": "string",
    "contract_type": "string",
    "renewal_probability": "double",
    "daily_active_users": "double",
    "feature_adoption_pct": "double",
    "support_tickets": "double",
    "csat_score": "double",
    "nps_score": "double",
}
CHURN_RECORDS = {"customer_id": "bigint"} | CHURN_FEATURES | {"churn": "bigint"}

USAGE_MEASURES = {
    "daily_active_users": "bigint",
    "monthly_active_users": "bigint",
    "feature_adoption_pct": "double",
    "avg_session_minutes": "double",
    "api_calls_monthly": "bigint",
    "support_tickets": "bigint",
}
USAGE = {
    "row_no": "bigint",
    "customer_id": "bigint",
    "usage_month": "date",
} | USAGE_MEASURES

EVENTS = {
    "event_id": "bigint",
    "customer_id": "bigint",
    "event_time": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "event_type": "string",
    "channel": "string",
    "duration_minutes": "double",
    "note": "string",
}

EXPORT_LINES = {"file_path": "string", "line_no": "bigint", "content": "string"}

GEOGRAPHIES = {
    "geo_id": "bigint",
    "city": "string",
    "country": "string",
    "region": "string",
    "currency": "string",
}
INDUSTRIES = {"industry_id": "bigint", "industry": "string", "sector": "string"}
PRODUCTS = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "list_price_usd": "double",
}

TABLES = {
    "fact_transactions": TRANSACTIONS,
    "transaction_history": ORDERS,
    "fact_customers": CUSTOMERS,
    "fact_usage_monthly": USAGE,
    "fact_engagement_events": EVENTS,
    "export_lines": EXPORT_LINES,
    "dim_geography": GEOGRAPHIES,
    "dim_industry": INDUSTRIES,
    "dim_product": PRODUCTS,
}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def widen_integers_to_double(schema: Schema) -> dict[str, str]:
    """Return the schema with integer types widened to double, for measures that may be exported with decimals."""
    return {
        name: "double" if data_type in ("int", "bigint") else data_type
        for name, data_type in schema.items()
    }

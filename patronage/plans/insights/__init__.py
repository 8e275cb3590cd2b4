"""The customer insights table (revenue, churn risk and segment per customer) and the reports built on it."""

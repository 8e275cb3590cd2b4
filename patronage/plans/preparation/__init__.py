"""Standalone preparation steps for the CRM tables: deduplication, imputation, reshaping, encoding and scaling."""

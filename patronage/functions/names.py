"""Column name normalization and quoting."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

NameCase = Literal["lower", "title", "keep"]


def normalize_name(name: str, case: NameCase = "lower") -> str:
    """Trim a column name and join its words with underscores: `` Customer ID `` becomes ``customer_id``."""
    normalized = name.removeprefix("\ufeff").strip().replace(" ", "_")
    return {
        "lower": normalized.lower(),
        "title": normalized.title(),
        "keep": normalized,
    }[case]


def quoted(name: str) -> str:
    """Quote a SQL identifier. Names derived from data may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quoted(name))

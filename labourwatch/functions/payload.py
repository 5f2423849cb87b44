"""Reading vacancy documents stored as JSON text.

The payload is parsed once per row with a fixed schema that lists only the
paths the jobs read (column pruning at the JSON level). Every leaf is read as a
string: Spark keeps string values as sent and prints numbers as their JSON
digits. A parent that is not an object, or a leaf that is absent or JSON null,
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = (
    "id string, date_modify string, status string, `job-name` string, "
    "region struct<region_code: string, name: string>, "
    "company struct<inn: string, companycode: string, id: string, name: string>, "
    "category struct<specialisation: string>, "
    "salary string, salary_min string, salary_max string, "
    "currency string, currencyCode string"
)


def parse_payload(payload="payload") -> Column:
    """Payload JSON text -> struct of the fields the jobs use."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(col, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})


def field(doc: str, path: str) -> Column:
    """Leaf of a parsed payload struct column ``doc`` at a dotted ``path``."""
    parts = path.split(".")
    c = F.col(doc)
    for part in parts:
        c = c.getField(part)
    return c


def with_doc(df, payload="payload", name: str = "doc"):
    """Add the parsed payload struct as column ``name``."""
    return df.withColumn(name, parse_payload(payload))

"""Declared schemas of the operational source tables.

Every table is read with these types. ``timestamp`` columns carry no zone
(``TIMESTAMP_NTZ``, microseconds) and money is ``DECIMAL(18,2)``. Readers
tolerate extra columns; a declared column that is absent, or present with
another type, fails the load before anything is written.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}
_COLUMN = re.compile(r"\s*(\w+)\s+([A-Za-z_]+)(?:\((\d+)\s*,\s*(\d+)\))?\s*(?:,|$)")


def schema_of(columns: str) -> StructType:
    """A nullable ``StructType`` from a ``"name TYPE, ..."`` column list.

    Works without a running session, so schemas can be module constants.
    Types: BIGINT, INT, STRING, BOOLEAN, DOUBLE, DATE, TIMESTAMP_NTZ and
    DECIMAL(p,s).
    """
    fields = []
    pos = 0
    text = columns.strip()
    while pos < len(text):
        m = _COLUMN.match(text, pos)
        if m is None:
            raise ValueError(f"bad column list near: {text[pos:pos + 30]!r}")
        name, tname, p, sc = m.groups()
        tname = tname.upper()
        dtype = DecimalType(int(p), int(sc)) if tname == "DECIMAL" else _SIMPLE_TYPES[tname]
        fields.append(StructField(name, dtype, True))
        pos = m.end()
    return StructType(fields)

# Source table name -> Spark DDL of its declared columns, in source order.
SOURCE_DDL: dict[str, str] = {
    "users": (
        "id BIGINT, username STRING, email STRING, name STRING, address STRING, "
        "phone_number STRING, gender STRING, age BIGINT, points BIGINT, "
        "created_at TIMESTAMP_NTZ"
    ),
    "doctors": (
        "id BIGINT, username STRING, email STRING, name STRING, address STRING, "
        "phone_number STRING, gender STRING, is_available BOOLEAN, balance DECIMAL(18,2), "
        "experience BIGINT, practice_location STRING, practice_city STRING, "
        "fee DECIMAL(18,2), specialist STRING, created_at TIMESTAMP_NTZ"
    ),
    "articles": (
        "id BIGINT, doctor_id BIGINT, title STRING, content STRING, date TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ"
    ),
    "stories": (
        "id BIGINT, doctor_id BIGINT, title STRING, content STRING, date TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ"
    ),
    "musics": (
        "id BIGINT, doctor_id BIGINT, title STRING, singer STRING, created_at TIMESTAMP_NTZ"
    ),
    "posts": (
        "id BIGINT, user_id BIGINT, forum_id BIGINT, content STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "moods": (
        "id BIGINT, user_id BIGINT, mood_type_id BIGINT, date DATE, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ"
    ),
    "mood_types": (
        "id BIGINT, name STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
        "deleted_at TIMESTAMP_NTZ"
    ),
    "consultations": (
        "id BIGINT, doctor_id BIGINT, user_id BIGINT, complaint_id BIGINT, "
        "payment_status STRING, is_accepted BOOLEAN, is_active BOOLEAN, status STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "transactions": (
        "id BIGINT, consultation_id BIGINT, price DECIMAL(18,2), payment_type STRING, "
        "bank STRING, payment_link STRING, status STRING, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "ratings": (
        "id BIGINT, user_id BIGINT, doctor_id BIGINT, rate BIGINT, message STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "reactions": (
        "id BIGINT, content_type STRING, content_id BIGINT, action STRING, user_id BIGINT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Tables the load uses when the source has them; their dimensions are skipped
# otherwise.
OPTIONAL_SOURCE_DDL: dict[str, str] = {
    "forums": (
        "id BIGINT, doctor_id BIGINT, name STRING, description STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "complaints": (
        "id BIGINT, name STRING, age BIGINT, gender STRING, message STRING, "
        "medical_history STRING"
    ),
}

# Content tables that reactions point at, keyed by reactions.content_type.
CONTENT_TABLES: dict[str, str] = {
    "article": "articles",
    "music": "musics",
    "story": "stories",
    "post": "posts",
}


def source_schema(name: str) -> StructType:
    """The declared ``StructType`` of one source table."""
    ddl = SOURCE_DDL.get(name) or OPTIONAL_SOURCE_DDL[name]
    return schema_of(ddl)


def declared(name: str) -> bool:
    return name in SOURCE_DDL or name in OPTIONAL_SOURCE_DDL

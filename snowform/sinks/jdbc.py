"""Loading the seven tables into a relational database over JDBC.

``replace_statements`` drops the tables children first and creates them
parents first with their primary and six foreign keys; run them in one
transaction before ``jdbc_load``.  The load then appends each table parents
first, so every reference finds its parent, with a capped number of
connections per table.  Empty text is written as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowform.model import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_COLUMNS, TABLE_ORDER
from snowform.sinks.table_set import as_loaded

# Column types of the target tables.
COLUMN_TYPES = {
    "gender": "VARCHAR(50)", "title": "VARCHAR(50)", "country": "VARCHAR(50)",
    "state": "VARCHAR(50)", "city": "VARCHAR(50)", "street_number": "INT",
    "street_name": "VARCHAR(250)", "postcode": "VARCHAR(100)",
    "first_name": "VARCHAR(200)", "last_name": "VARCHAR(200)", "email": "VARCHAR(200)",
    "phone": "VARCHAR(200)", "cell_phone": "VARCHAR(200)",
    "login_username": "VARCHAR(300)", "login_password": "VARCHAR(300)",
    "dob_date": "DATE", "registered_date": "DATE",
}


def create_statement(table: str) -> str:
    cols = []
    for c in TABLE_COLUMNS[table]:
        ctype = COLUMN_TYPES.get(c, "INT")
        cols.append(f"{c} {ctype}" + (" PRIMARY KEY" if c == PRIMARY_KEYS[table] else ""))
    for child, fk, parent in FOREIGN_KEYS:
        if child == table:
            cols.append(f"FOREIGN KEY ({fk}) REFERENCES {parent}({PRIMARY_KEYS[parent]})")
    return f"CREATE TABLE {table} ({', '.join(cols)})"


def replace_statements() -> list[str]:
    """Drop children first, then create parents first."""
    drops = [f"DROP TABLE IF EXISTS {t}" for t in reversed(TABLE_ORDER)]
    return drops + [create_statement(t) for t in TABLE_ORDER]


def jdbc_load(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    max_connections: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Append the seven tables, parents first, into tables made by ``replace_statements``."""
    for t in TABLE_ORDER:
        props = dict(properties, numPartitions=str(max_connections), batchsize=str(batch_size))
        as_loaded(tables[t]).write.jdbc(url, t, mode="append", properties=props)

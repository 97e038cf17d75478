"""Column names of the till extract and the stored warehouse schema with its key graph."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the till extract.
SRC_POS = "SRC_POS"
CLI_ID = "CLI_ID"
TICKET_ID = "TICKET_ID"
MOIS_VENTE = "MOIS_VENTE"
FAMILLE = "FAMILLE"
LIBELLE = "LIBELLE"
PRIX_NET = "PRIX_NET"
EXTRACTED_AT = "EXTRACTED_AT"

SALE_COLUMNS = (CLI_ID, TICKET_ID, MOIS_VENTE, FAMILLE, LIBELLE, PRIX_NET)
RECEIPT_KEY = (CLI_ID, MOIS_VENTE, TICKET_ID)
PRODUCT_KEY = (FAMILLE, LIBELLE)
TEXT_COLUMNS = (FAMILLE, LIBELLE)

REQUIRED_INPUT = {
    SRC_POS: T.LongType(),
    CLI_ID: T.LongType(),
    TICKET_ID: T.LongType(),
    MOIS_VENTE: T.IntegerType(),
    FAMILLE: T.StringType(),
    LIBELLE: T.StringType(),
    PRIX_NET: T.DoubleType(),
}
OPTIONAL_INPUT = {EXTRACTED_AT: T.TimestampType()}

RECEIPT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in {**REQUIRED_INPUT, **OPTIONAL_INPUT}.items()]
)

# Longest text the stored varchar columns accept.
MAX_TEXT = 255
PRICE_TYPE = T.DecimalType(38, 18)

# Stored tables, in load order (parents first), with their columns and types.
STORED_TABLES: dict[str, T.StructType] = {
    "famille": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
    ]),
    "libelle": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("family_id", T.LongType(), False),
    ]),
    "client": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("client_number", T.StringType(), False),
    ]),
    "ticket": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("ticket_number", T.StringType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("client_id", T.LongType(), False),
    ]),
    "transaction": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("libelle_id", T.LongType(), False),
        T.StructField("ticket_id", T.LongType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("price", PRICE_TYPE, False),
    ]),
}
LOAD_ORDER = tuple(STORED_TABLES)
REPORT_ORDER = ("client", "famille", "libelle", "ticket", "transaction")

# Nullable stored columns; every other stored column is required.
NULLABLE = {("famille", "name")}
# Stored text columns limited to MAX_TEXT characters.
TEXT_LIMITED = (("client", "client_number"), ("famille", "name"), ("libelle", "name"), ("ticket", "ticket_number"))

# Foreign keys: (child table, child column, parent table). Parents are keyed by id.
FOREIGN_KEYS = (
    ("ticket", "client_id", "client"),
    ("libelle", "family_id", "famille"),
    ("transaction", "libelle_id", "libelle"),
    ("transaction", "ticket_id", "ticket"),
)

# Largest insert batch per table; the extract job batches client, ticket and transaction.
BATCH_LIMITS = {"famille": 500_000, "libelle": 500_000, "client": 500_000, "ticket": 500_000, "transaction": 1_000_000}


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in STORED_TABLES[table].fields if (table, f.name) not in NULLABLE]


def referencing(table: str) -> list[tuple[str, str]]:
    """Tables and columns whose foreign key points at ``table``."""
    return [(child, col) for child, col, parent in FOREIGN_KEYS if parent == table]

# Quarantine of raw lines set aside by strict normalisation, with the offending columns.
REJECTED_SCHEMA = T.StructType(
    [T.StructField(SRC_POS, T.LongType(), False)]
    + [T.StructField(c, REQUIRED_INPUT[c], True) for c in SALE_COLUMNS]
    + [T.StructField("reason", T.StringType(), False)]
)
QUARANTINE = "rejected"

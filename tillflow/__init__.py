"""tillflow: normalise retail till extracts into a keyed snowflake warehouse with Spark.

The package turns flat sale lines (one row per unit sold) into five linked tables -
client, famille, libelle, ticket and transaction - with dense, repeatable surrogate keys,
checks them against the stored rules, loads them in bounded batches and reports on them.

Subpackages:
    sources    reading the extract and stored tables; table operations, JDBC and SQL export
    functions  column expressions (acceptance rules, text forms, stored price conversion)
    operators  reusable DataFrame operators (dense ids, key lookup, integrity checks, itemsets)
    plans      the jobs: normalisation, loads, merges, reports and data-quality profiles
    streaming  Structured Streaming ingestion and live revenue report
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

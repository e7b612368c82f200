"""loomwork: a Spark-native catalog warehouse.

Raw, all-text ERP snapshots and per-store catalog JSON go in; a versioned
desired-state table per store catalog comes out, together with the price
rules, stock, product mix, content, logo overlay, change feeds and operations
reports that surround it. Every operator is a DataFrame function, so the work
is planned by Catalyst and runs distributed.
"""

__all__ = ["session", "tables"]

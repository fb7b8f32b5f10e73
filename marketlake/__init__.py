"""marketlake: a Spark-native market-data lake.

Raw vendor responses (daily prices and balance sheets) land in an append-only
Bronze table, are classified, flattened, typed and validated as DataFrame
expressions, merged by version into the Silver fact tables, and published as
Gold snapshots and read views. Every job runs over all tickers at once.
"""

from marketlake.session import configure, resolve_root

__all__ = ["configure", "resolve_root"]

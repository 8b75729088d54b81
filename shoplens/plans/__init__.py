"""The queries, grouped by subject, each beside its reference SQL (``*_sql.py``)."""

"""shoplens: commerce analytics on Apache Spark.

Queries are lazy DataFrame functions over the six shop tables (see
:mod:`shoplens.tables`); :mod:`shoplens.jobs` runs each one from a folder.
"""

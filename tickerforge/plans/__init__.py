"""Query-level jobs.

Every public function in ``screening``, ``master``, ``rotation``, ``ledger``,
``orders`` and ``jobs`` that takes ``(spark, data_dir)`` returns the lazy
DataFrame of one query over the tables in ``data_dir``; the ``*_job``
functions in ``jobs`` also write the next state of the tables they change.
``sql`` holds independent DuckDB formulations used to test them.
"""

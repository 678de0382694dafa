"""DataFrame-in, DataFrame-out building blocks.

``keyed`` holds the keyed-write shapes (upsert, insert-if-absent, ordered
dedupe) the other modules share; ``fundamentals``, ``returns``, ``screener``,
``rotation``, ``prices``, ``universe``, ``ledger`` and ``orders`` hold the
domain operators.  None of them reads or writes storage.
"""

"""DataFrame operators over the long response table.

- ``runs``: run lengths, rises, neighbours, fills, run boundaries, top hits
- ``profile``: every per-case start/stop measure in one aggregation
- ``scoring``: basal and ceiling points, rescoring, totals, agreement
- ``frequency``: count / percent / cumulative percent tables
- ``design``: choosing run lengths and band start items, and their effects
"""

"""Readers that turn stored inputs into the canonical long response table.

- ``catalog``: the item catalogue (items of each scale in difficulty order)
- ``paper``: keyed paper sheets, one wide row per sheet
- ``uploads``: uploaded sheet files stored one row per text line
- ``csv_files``: headed CSV response files on storage
- ``tablet``: the tablet answer event feed
- ``unified``: all of them as one long table
"""

"""rotapanel: pool, check and publish rotating household panel surveys with PySpark.

A rotating panel survey publishes overlapping multi-year releases ("waves"), each
as four files: person survey (f), person roster (fk), household survey (h) and
household roster (hk). This package types and joins them into one person-year
table, works out how long each person was followed, renames columns from a
codebook, checks the result and publishes it as annotated Parquet with a manifest.
"""

__version__ = "0.1.0"

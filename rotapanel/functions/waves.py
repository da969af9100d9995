"""Wave labels: four two-digit years, e.g. ``21222324`` covers 2021-2024."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wave_first_year(wave: Column, century: int = 2000) -> Column:
    """Calendar year named by the label's first two digits."""
    return (F.substring(wave, 1, 2).cast("int") + F.lit(century)).cast("int")


def wave_last_year(wave: Column, century: int = 2000) -> Column:
    """Calendar year named by the label's last two digits."""
    return (F.substring(wave, 7, 2).cast("int") + F.lit(century)).cast("int")

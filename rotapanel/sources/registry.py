"""Wave registry: which files make up each release and how they are separated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotapanel.functions.waves import wave_first_year, wave_last_year
from rotapanel.spec import ROLES


def release_file_paths(registry: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """One row per registry wave and role: the file path, separator and covered years.

    ``path = folder/<file_prefix><wave>_<role>.csv`` built from the registry text
    unchanged (no trimming, case change or Unicode normalisation). The roles are
    exploded from a literal array, so this stays a narrow projection of the registry.
    """
    role = F.explode(F.array(*[F.lit(r) for r in roles])).alias("role")
    return registry.select("wave", "folder", "file_prefix", "separator", role).select(
        "wave",
        "role",
        F.concat(
            F.col("folder"), F.lit("/"), F.col("file_prefix"), F.col("wave"), F.lit("_"), F.col("role"), F.lit(".csv")
        ).alias("path"),
        "separator",
        wave_first_year(F.col("wave")).alias("first_year"),
        wave_last_year(F.col("wave")).alias("last_year"),
    )

"""Column layouts of the release files: presence per wave, join names, drift between waves.

Pooling waves before joining hides one difference between waves: a column that
sits in two files of the same wave must keep both copies apart (``_x`` from the
person side, ``_y`` from the household roster), while a column that only moves
from one file to another between waves pools into a single column. Which case
applies is decided per wave from the files' headers, which are schema-level
metadata: a few booleans per wave, collected once before the lazy join plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.spec import JOIN_KEY_CODES, ROLES, WAVE

# Merge order of the join chain: ((f, fk), h), hk.
_JOIN_ORDER = ("f", "fk", "h", "hk")


def shared_codes(tables: Mapping[str, DataFrame], keys: Sequence[str] = JOIN_KEY_CODES) -> list[str]:
    """Non-key codes that appear in the schemas of two or more role tables."""
    seen: dict[str, int] = {}
    for df in tables.values():
        for c in df.columns:
            if c != WAVE and c not in keys:
                seen[c] = seen.get(c, 0) + 1
    return sorted(c for c, n in seen.items() if n > 1)


def column_presence(tables: Mapping[str, DataFrame], codes: Sequence[str]) -> dict[str, dict[str, set[str]]]:
    """``{wave: {role: codes present}}`` for the given codes.

    A release table holds a Parquet null in every row of a wave whose file lacks
    the column, so a code is present when any of the wave's rows is non-null. The
    scan reads only ``wave`` and those codes, and the aggregate is partial, so this
    costs one narrow pass per role, all in one job, returning one row per wave and role.
    """
    parts = []
    for role, df in tables.items():
        mine = [c for c in codes if c in df.columns]
        if not mine:
            continue
        seen = df.groupBy(WAVE).agg(*[F.bool_or(F.col(c).isNotNull()).alias(c) for c in mine])
        parts.append(
            seen.select(
                WAVE,
                F.lit(role).alias("role"),
                F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in mine]), lambda x: x.isNotNull()).alias("codes"),
            )
        )
    presence: dict[str, dict[str, set[str]]] = {}
    if not parts:
        return presence
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    for row in union.collect():
        presence.setdefault(row[WAVE], {})[row["role"]] = set(row["codes"])
    return presence


def _merge(left: dict[str, tuple[str, str]], right: dict[str, tuple[str, str]]) -> dict[str, tuple[str, str]]:
    """Names after one merge: overlapping non-key names get ``_x`` (left) and ``_y`` (right)."""
    overlap = set(left) & set(right)
    pairs = [(n + "_x" if n in overlap else n, src) for n, src in left.items()]
    pairs += [(n + "_y" if n in overlap else n, src) for n, src in right.items()]
    names = [n for n, _ in pairs]
    clashing = sorted({n for n in names if names.count(n) > 1})
    if clashing:
        raise ValueError(f"joining would create duplicate columns {clashing}")
    return dict(pairs)


def join_names(presence: Mapping[str, Mapping[str, set[str]]], roles: Sequence[str] = _JOIN_ORDER) -> dict[tuple[str, str], dict[str, str]]:
    """For each ``(role, code)`` among the shared codes: ``{wave: output name}``.

    Simulates the merge chain ((f ⋈ fk) ⋈ h) ⋈ hk on each wave's headers, so a code
    in two files of one wave is suffixed and a code in one file keeps its name.
    """
    names: dict[tuple[str, str], dict[str, str]] = {}
    for wave, by_role in presence.items():
        result: dict[str, tuple[str, str]] = {}
        for i, role in enumerate(roles):
            cols = {c: (role, c) for c in sorted(by_role.get(role, set()))}
            result = cols if i == 0 else _merge(result, cols)
        for name, src in result.items():
            names.setdefault(src, {})[wave] = name
    return names


def schema_drift(layouts: DataFrame) -> DataFrame:
    """Columns added and removed, and whether common columns were reordered, per role and wave pair.

    The layout table holds one row per header field (a few hundred rows in all),
    so the per-file headers are gathered into arrays and compared with ``lag``.
    """
    headers = (
        layouts.select(WAVE, "role", "position", "column_code")
        .distinct()
        .groupBy(WAVE, "role")
        .agg(F.array_sort(F.collect_list(F.struct("position", "column_code"))).alias("fields"))
        .select(WAVE, "role", F.transform("fields", lambda f: f["column_code"]).alias("codes"))
    )
    w = Window.partitionBy("role").orderBy(WAVE)
    paired = headers.select(
        "role",
        F.lag(WAVE).over(w).alias("from_wave"),
        F.col(WAVE).alias("to_wave"),
        F.lag("codes").over(w).alias("before"),
        F.col("codes").alias("after"),
    ).where(F.col("from_wave").isNotNull())
    common_before = F.filter("before", lambda c: F.array_contains(F.col("after"), c))
    common_after = F.filter("after", lambda c: F.array_contains(F.col("before"), c))
    return paired.select(
        "role",
        "from_wave",
        "to_wave",
        F.array_sort(F.array_except("after", "before")).alias("added"),
        F.array_sort(F.array_except("before", "after")).alias("removed"),
        (common_before != common_after).alias("reordered"),
    )


def column_clashes(layouts: DataFrame, keys: Sequence[str] = JOIN_KEY_CODES) -> DataFrame:
    """``(wave, column_code, roles)`` for non-key codes in the headers of two or more files of a wave."""
    return (
        layouts.where(~F.col("column_code").isin(list(keys)))
        .select(WAVE, "column_code", "role")
        .distinct()
        .groupBy(WAVE, "column_code")
        .agg(F.array_sort(F.collect_list("role")).alias("roles"))
        .where(F.size("roles") >= 2)
    )


__all__ = [
    "ROLES",
    "column_clashes",
    "column_presence",
    "join_names",
    "schema_drift",
    "shared_codes",
]

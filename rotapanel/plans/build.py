"""Raw release tables to the cleaned pooled panel.

Building the panel runs a pass over the keys, which finds panel lengths and the
duplicate flag; the wide joins run when the panel is read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotapanel.operators.assemble import align_year, assemble_panel, panel_columns, panel_keys
from rotapanel.operators.layout import column_presence, shared_codes
from rotapanel.operators.rename import apply_rename, collect_rename_map
from rotapanel.operators.typing import type_release_table
from rotapanel.spec import DECLARED_TYPES, DUPLICATE, JOIN_KEY_CODES, LENGTH, NULL_TOKENS, WAVE


def type_releases(
    raw: Mapping[str, DataFrame],
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> dict[str, DataFrame]:
    """Each raw role table with null tokens parsed and declared types applied."""
    return {role: type_release_table(df, role, types, tokens) for role, df in raw.items()}


def raw_presence(raw: Mapping[str, DataFrame]) -> dict[str, dict[str, set[str]]]:
    """Which shared codes each wave's files carry, by their raw text.

    A column that holds only null tokens is still in its file, so it is looked up before they are parsed.
    """
    tables = {role: align_year(df, role) for role, df in raw.items()}
    return column_presence(tables, shared_codes(tables))


def _only_for(raw: Mapping[str, DataFrame], mapping: Mapping[str, str | None], columns: Sequence[str]) -> dict[str, DataFrame]:
    """The raw tables with their keys and the codes that the panel's ``columns`` come from."""

    def needed(code: str) -> bool:
        # A code that sits in two files of a wave is told apart by a suffix.
        names = [code + suffix for suffix in ("", "_x", "_y")]
        return code == WAVE or code in JOIN_KEY_CODES or any((mapping.get(n) or n) in columns for n in names)

    return {role: df.select(*[c for c in df.columns if needed(c)]) for role, df in raw.items()}


def build_panel(
    raw: Mapping[str, DataFrame],
    codebook_names: DataFrame,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
    last_join: str = "right",
    lengths: bool = True,
    whole: bool = False,
) -> DataFrame:
    """The pooled person-year panel with analysis names and the duplicate flag.

    Columns: ``wave``, ``individual_id``, ``household_id``, ``survey_year``,
    ``max_panel_length``, ``is_duplicate`` (with the codebook's names for the
    identifiers and year), then every other source column renamed from the
    codebook. Household-only rows (null ``individual_id``) are kept; filter them
    out for person-level analysis.

    The duplicate flag marks every row, in every wave, of an id (the null id being
    one id) that has a repeated logical key ``(wave, max_panel_length,
    survey_year, individual_id)``. Only two small things reach the driver: which
    shared columns each wave's files carry, and the rename map. Without ``lengths``
    panel length and flag are left out, with the pass that finds them. ``whole`` suits
    readers of all columns, such as a write: see :func:`assemble_panel`.
    """
    typed = type_releases(raw, types, tokens)
    assembled = assemble_panel(typed, raw_presence(raw), last_join=last_join, flag=DUPLICATE, lengths=lengths, whole=whole)
    return apply_rename(assembled, collect_rename_map(codebook_names), keep=(WAVE, LENGTH, DUPLICATE))


def build_panel_rows(raw: Mapping[str, DataFrame], codebook_names: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`build_panel` with ``columns`` only, which must not include panel length or duplicate flag.

    Only the codes behind those columns are read, and each table's rows are moved once.
    """
    needed = _only_for(raw, collect_rename_map(codebook_names), columns)
    return build_panel(needed, codebook_names, lengths=False, whole=True).select(*columns)


def build_panel_keys(
    raw: Mapping[str, DataFrame],
    codebook_names: DataFrame,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """The rows of :func:`build_panel` with their ids, year, panel length and duplicate flag only."""
    keys = panel_keys(type_releases(raw, types, tokens))
    return apply_rename(keys, collect_rename_map(codebook_names), keep=(WAVE, LENGTH, DUPLICATE))


def build_panel_columns(
    raw: Mapping[str, DataFrame],
    codebook_names: DataFrame,
    types: Mapping[str, T.DataType] = DECLARED_TYPES,
    tokens: Sequence[str] = NULL_TOKENS,
) -> list[str]:
    """The column names :func:`build_panel` returns, derived from schemas and the codebook only."""
    mapping = collect_rename_map(codebook_names)
    keep = (WAVE, LENGTH, DUPLICATE)
    names = [c if c in keep or mapping.get(c) is None else mapping[c] for c in panel_columns(type_releases(raw, types, tokens), raw_presence(raw))]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"renaming gives several columns the same name: {dupes}")
    return names


def person_rows(panel: DataFrame, id_col: str = "individual_id") -> DataFrame:
    """The panel without household-only rows, for person-level analysis.

    Household-roster entries that no person matched appear in the panel with a null
    person id; they carry household information only.
    """
    return panel.where(F.col(id_col).isNotNull())

"""Join each wave's four files and pool the waves: the person-year panel in source codes.

Per wave the panel is ``((f RIGHT fk) LEFT h) RIGHT hk``:

* every person-roster row is kept, with its survey answers where they exist;
* household answers are copied onto each member;
* only household-years listed in the household roster survive, and each roster
  household-year no member matched adds one row with null person fields.

Instead of looping over waves, each role is pooled first and ``wave`` joins the
key, so the whole panel is three joins in one plan. Null keys match each other
(``<=>``), and repeated keys multiply rows, as a relational join does.

Two per-person facts depend on the joined rows: the panel length (the highest
weight tier over the person's panel rows in a wave) and the duplicate flag (the
person has a repeated logical key somewhere). Both are computed first on a
*key skeleton*: the same join chain over the key columns and the tier only, a
few bytes per row. They are then attached to the person roster before the wide
join, so the wide rows go through the three join exchanges and nothing else;
no window or join-back re-shuffles the wide panel afterwards, and the null
person id of household-only rows (one hot key) never becomes a shuffle key.

Readers of whole rows get them another way, which moves each table's rows once: see
:func:`_gathered`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotapanel.operators.layout import column_presence, join_names, shared_codes
from rotapanel.session import reliable_checkpoint
from rotapanel.spec import (
    DUPLICATE,
    HOUSEHOLD_ID,
    LENGTH,
    PANEL_TIERS,
    PERSON_ID,
    ROLE_YEAR,
    WAVE,
    YEAR,
)

PERSON_KEY = (PERSON_ID, HOUSEHOLD_ID, YEAR)
HOUSEHOLD_KEY = (HOUSEHOLD_ID, YEAR)


def align_year(df: DataFrame, role: str) -> DataFrame:
    """Rename the role's year column to ``FB010`` so all four files share the key."""
    year = ROLE_YEAR[role]
    return df.withColumnRenamed(year, YEAR) if year != YEAR and year in df.columns else df


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str], lp: str = "", rp: str = "") -> Column:
    """``wave = wave AND k <=> k ...``: null keys match each other; wave is never null."""
    cond = left[lp + WAVE] == right[rp + WAVE]
    for k in keys:
        cond = cond & left[lp + k].eqNullSafe(right[rp + k])
    return cond


def panel_tier(tiers: Sequence[tuple[int, str]] = PANEL_TIERS) -> Column:
    """Per row: the highest length whose panel weight is present (a zero weight counts)."""
    expr = None
    for length, weight in tiers:
        expr = F.when(F.col(weight).isNotNull(), F.lit(length)) if expr is None else expr.when(
            F.col(weight).isNotNull(), F.lit(length)
        )
    return expr.cast("tinyint")


def _chain(f: DataFrame, fk: DataFrame, h: DataFrame, hk: DataFrame, last_join: str) -> DataFrame:
    """``((f RIGHT fk) LEFT h) <last_join> hk`` on role-prefixed columns.

    The right join to the household roster is written as its two parts: members
    joined to their household-year (an inner join), plus household-years that no
    roster row names (an anti-join against the roster's distinct household keys,
    a narrow partial aggregate). The two household tables are joined first, so
    people take part in one household join only. A key of its own, a hash of the
    household, keeps that join from sharing the exchange of the household tables' join,
    which lets skew handling split a household key held by many people over many tasks.
    """
    j1 = f.join(fk, _on(f, fk, PERSON_KEY, "f__", "fk__"), "right")
    if last_join != "right":
        j2 = j1.join(h, _on(j1, h, HOUSEHOLD_KEY, "fk__", "h__"), "left")
        return j2.join(hk, _on(j2, hk, HOUSEHOLD_KEY, "fk__", "hk__"), last_join)
    homes = hk.join(h, _on(hk, h, HOUSEHOLD_KEY, "hk__", "h__"), "left")
    of_person, of_home = (F.xxhash64(f"{role}__{WAVE}", F.col(f"{role}__{HOUSEHOLD_ID}").cast("string")) for role in ("fk", "hk"))
    members = j1.join(homes, _on(j1, homes, HOUSEHOLD_KEY, "fk__", "hk__") & (of_person == of_home), "inner")
    named = fk.select(*[f"fk__{c}" for c in (WAVE, *HOUSEHOLD_KEY)]).distinct()
    memberless = hk.join(named, _on(hk, named, HOUSEHOLD_KEY, "hk__", "fk__"), "left_anti")
    return members.unionByName(memberless, allowMissingColumns=True)


def _prefixed(df: DataFrame, role: str, columns: Sequence[str] | None = None) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{role}__{c}") for c in (columns if columns is not None else df.columns)])


def _packed(df: DataFrame, role: str, codes: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with its small numbers in one array for each type, and where to find each code's value afterwards.

    A row takes eight bytes for every column of its own, but one or two for a small number in an array.
    """
    types = dict(df.dtypes)
    found = {code: F.col(f"{role}__{code}") for code in codes}
    arrays = []
    for kind in ("tinyint", "smallint", "float"):
        own = [code for code in codes if types[f"{role}__{code}"] == kind]
        if own:
            arrays.append(F.array(*[found[code] for code in own]).alias(f"{role}__of_{kind}"))
            found |= {code: F.col(f"{role}__of_{kind}")[i] for i, code in enumerate(own)}
    moved = {f"{role}__{code}" for code in codes if types[f"{role}__{code}"] in ("tinyint", "smallint", "float")}
    return df.select(*[c for c in df.columns if c not in moved], *arrays), found


def key_skeleton(
    tables: Mapping[str, DataFrame], tiers: Sequence[tuple[int, str]] = PANEL_TIERS, last_join: str = "right"
) -> DataFrame:
    """One row per panel row: ``wave, FKIMLIK, HKIMLIK, FB010`` and the row's weight tier.

    The join chain of :func:`assemble_panel` over key columns only, so its rows
    (and their repetitions) are exactly the panel's.
    """
    f = _prefixed(tables["f"].select(WAVE, *PERSON_KEY), "f")
    fk = _prefixed(tables["fk"].select(WAVE, *PERSON_KEY, panel_tier(tiers).alias("_tier")), "fk")
    h = _prefixed(tables["h"].select(WAVE, *HOUSEHOLD_KEY), "h")
    hk = _prefixed(tables["hk"].select(WAVE, *HOUSEHOLD_KEY), "hk")
    side = "hk" if last_join == "right" else "fk"
    return _chain(f, fk, h, hk, last_join).select(
        F.col(f"{side}__{WAVE}").alias(WAVE),
        F.col(f"fk__{PERSON_ID}").alias(PERSON_ID),
        F.col(f"{side}__{HOUSEHOLD_ID}").alias(HOUSEHOLD_ID),
        F.col(f"{side}__{YEAR}").alias(YEAR),
        F.col("fk___tier").alias("_tier"),
    )


def person_attributes(skeleton: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per-person panel length and duplicate flag, and the same flag for the null id.

    Returns ``(persons, null_flag)``:

    * ``persons``: ``(wave, FKIMLIK, max_panel_length, _dup)`` for every non-null
      id of the skeleton; the length is the highest tier over the person's rows in
      the wave (null if none), ``_dup`` is true when any of the id's logical keys
      ``(wave, max_panel_length, FB010, FKIMLIK)`` occurs more than once, in any wave;
    * ``null_flag``: ``(wave, _null_dup)``, the flag of the null id (household-only
      rows and roster rows without an id form one id over all waves), one row per
      wave that has such rows.

    The length is constant per (wave, person), so a logical key repeats exactly
    when a (wave, person, year) has two or more rows. Hence three aggregates: rows
    per (wave, person, year), then per (wave, person), then the flag over a
    person's waves as a window partitioned by person. Each input is already
    aggregated, so the null id is one row per wave by then, not a hot key.

    Three parts of the panel plan read this table, so by default it is written
    once to the shared checkpoint folder (one narrow row per person and wave)
    rather than re-deriving the skeleton's joins for each reader.
    """
    person_years = skeleton.groupBy(WAVE, PERSON_ID, YEAR).agg(
        F.count("*").alias("_rows"), F.max("_tier").alias("_tier")
    )
    # Placed by person once, for the next aggregate and for the window.
    per_wave = person_years.repartition(PERSON_ID).groupBy(WAVE, PERSON_ID).agg(
        F.max("_tier").cast("tinyint").alias(LENGTH), F.max(F.col("_rows") > 1).alias("_dup_here")
    )
    flagged = per_wave.select(
        WAVE, PERSON_ID, LENGTH, F.max("_dup_here").over(Window.partitionBy(PERSON_ID)).alias("_dup")
    )
    if materialize:
        flagged = reliable_checkpoint(flagged)
    persons = flagged.where(F.col(PERSON_ID).isNotNull())
    null_flag = flagged.where(F.col(PERSON_ID).isNull()).select(WAVE, F.col("_dup").alias("_null_dup"))
    return persons, null_flag


def _row_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Panel length and duplicate flag on the rows of a key skeleton, which are moved once, by person.

    Returns the rows with a person id, and one row with the flag of the null id: those
    without an id, in all waves, count as one person.
    """
    repeated = F.count("*").over(Window.partitionBy(PERSON_ID, WAVE, YEAR)) > 1
    known = (
        rows.where(F.col(PERSON_ID).isNotNull())
        .repartition(PERSON_ID)
        .withColumn("_repeated", repeated)
        .withColumn(LENGTH, F.max("_tier").over(Window.partitionBy(PERSON_ID, WAVE)).cast("tinyint"))
        .withColumn("_dup", F.max("_repeated").over(Window.partitionBy(PERSON_ID)))
    )
    years = rows.where(F.col(PERSON_ID).isNull()).groupBy(WAVE, YEAR).count()
    null_flag = years.agg(F.coalesce(F.max(F.col("count") > 1), F.lit(False)).alias("_null_dup"))
    return known.select(WAVE, PERSON_ID, HOUSEHOLD_ID, YEAR, LENGTH, "_dup"), null_flag


def panel_keys(typed: Mapping[str, DataFrame], tiers: Sequence[tuple[int, str]] = PANEL_TIERS) -> DataFrame:
    """The panel's rows reduced to their keys: ``wave, FKIMLIK, HKIMLIK, FB010, max_panel_length, is_duplicate``.

    The join chain runs once, over key columns, and its rows are written; lengths and
    flags come from those rows. Rows without a person id have no length, and take the
    flag of the null id.
    """
    rows = reliable_checkpoint(key_skeleton({role: align_year(df, role) for role, df in typed.items()}, tiers))
    known, null_flag = _row_keys(rows)
    unknown = rows.where(F.col(PERSON_ID).isNull()).crossJoin(F.broadcast(null_flag))
    unknown = unknown.withColumn(LENGTH, F.lit(None).cast("tinyint")).withColumnRenamed("_null_dup", "_dup")
    return known.unionByName(unknown.select(known.columns)).withColumnRenamed("_dup", DUPLICATE)


def _gathered(sides: Mapping[str, DataFrame], keys: DataFrame | None) -> DataFrame:
    """The rows of ``((f RIGHT fk) LEFT h) RIGHT hk`` with all their columns, each table's rows moved once.

    Everything about a household's year is brought together: its people, their survey
    answers, ``keys`` with their panel lengths and flags, and the household's own rows.
    A person's answers are then found among the rows beside theirs, not by a join of its
    own, which would move people by person first and by household afterwards. The
    household is one key, a struct, in which nulls equal each other.
    """

    def home(role: str) -> Column:
        return F.struct(*[F.col(f"{role}__{c}").alias(c) for c in (WAVE, *HOUSEHOLD_KEY)])

    def payload(role: str) -> list[str]:
        return [c for c in sides[role].columns if c not in {f"{role}__{k}" for k in (WAVE, *PERSON_KEY)}]

    person = f"fk__{PERSON_ID}"
    people = sides["fk"].select(home("fk").alias("_home"), person, F.lit(True).alias("_listed"), *payload("fk"))
    answers = sides["f"].select(
        home("f").alias("_home"), F.col(f"f__{PERSON_ID}").alias(person), F.struct(F.lit(True).alias("_asked"), *payload("f")).alias("_answers")
    )
    found = people.unionByName(answers, allowMissingColumns=True)
    facts = []
    if keys is not None:
        facts = [f"fk__{LENGTH}", "fk___dup"]
        known = _prefixed(keys, "fk")
        found = found.unionByName(known.select(home("fk").alias("_home"), person, *facts), allowMissingColumns=True)
    beside = Window.partitionBy("_home", person)
    members = (
        found.repartition("_home")
        .select(
            "_home", person, "_listed", *payload("fk"),
            F.collect_list("_answers").over(beside).alias("_answers"),
            *[F.max(c).over(beside).alias(c) for c in facts],
        )
        .where("_listed")
    )
    h, hk = (sides[role].withColumn(f"_{role}_home", home(role)) for role in ("h", "hk"))
    rows = members.join(h.select("_h_home", *payload("h")), F.col("_home") == F.col("_h_home"), "left")
    rows = rows.join(hk, F.col("_home") == F.col("_hk_home"), "right")
    return rows.withColumn("_answers", F.explode_outer("_answers")).select("*", "_answers.*")


def assemble_panel(
    typed: Mapping[str, DataFrame],
    presence: Mapping[str, Mapping[str, set[str]]] | None = None,
    tiers: Sequence[tuple[int, str]] = PANEL_TIERS,
    last_join: str = "right",
    flag: str | None = DUPLICATE,
    lengths: bool = True,
    whole: bool = False,
) -> DataFrame:
    """The pooled panel in source codes.

    Columns: ``wave, FKIMLIK, HKIMLIK, FB010, max_panel_length``, the duplicate
    flag (when ``flag`` names it), then every other source column. ``typed`` maps
    roles f, fk, h, hk to typed tables with a ``wave`` column. ``presence`` gives,
    per wave, which shared codes each file carries (computed from the data when
    omitted). ``last_join`` may be ``"left"`` to drop household-only rows instead
    of adding them. Without ``lengths`` the panel has neither panel length nor flag,
    and the pass over the keys that finds them is left out. ``whole`` is for readers of
    all columns: rows are packed and moved once, which takes far fewer bytes, but every
    column is read even where few are asked for, and one task handles a household's year.
    """
    tables = {role: align_year(df, role) for role, df in typed.items()}
    if presence is None:
        presence = column_presence(tables, shared_codes(tables))
    names = join_names(presence)
    whole = whole and last_join == "right"

    cols = {role: df.columns for role, df in tables.items()}
    sources = _column_sources(cols, names)
    sides = {role: _prefixed(tables[role], role) for role in ("f", "fk", "h", "hk")}
    cells = {role: {code: F.col(f"{role}__{code}") for code in cols[role]} for role in sides}
    if whole:
        for role in sides:
            used = dict.fromkeys(code for srcs in sources.values() for r, code, _ in srcs if r == role)
            sides[role], cells[role] = _packed(sides[role], role, list(used))
    if whole:
        keys = None
        if lengths:
            keys, null_flag = _row_keys(reliable_checkpoint(key_skeleton(tables, tiers)))
            sides["hk"] = sides["hk"].crossJoin(F.broadcast(_prefixed(null_flag, "hk")))
        j3 = _gathered(sides, keys)
    else:
        if lengths:
            persons, null_flag = person_attributes(key_skeleton(tables, tiers, last_join))
            sides["fk"] = sides["fk"].join(_prefixed(persons, "fk"), [f"fk__{WAVE}", f"fk__{PERSON_ID}"], "left")
            for role in ("fk", "hk"):
                sides[role] = sides[role].join(F.broadcast(_prefixed(null_flag, role)), f"{role}__{WAVE}", "left")
        j3 = _chain(*sides.values(), last_join)

    key_side = "hk" if last_join == "right" else "fk"
    out: list[Column] = [
        F.col(f"{key_side}__{WAVE}").alias(WAVE),
        F.col(f"fk__{PERSON_ID}").alias(PERSON_ID),
        F.col(f"{key_side}__{HOUSEHOLD_ID}").alias(HOUSEHOLD_ID),
        F.col(f"{key_side}__{YEAR}").alias(YEAR),
    ]
    if lengths:
        out.append(F.col(f"fk__{LENGTH}").alias(LENGTH))
    if lengths and flag:
        null_dup = F.coalesce(*[F.col(f"{role}___null_dup") for role in (("hk",) if whole else ("fk", "hk"))], F.lit(False))
        out.append(
            F.when(F.col(f"fk__{PERSON_ID}").isNull(), null_dup)
            .otherwise(F.coalesce(F.col("fk___dup"), F.lit(False)))
            .alias(flag)
        )
    wave_col = F.col(f"{key_side}__{WAVE}")
    for name, srcs in sources.items():
        parts = [
            cells[role][code] if waves is None else F.when(wave_col.isin(waves), cells[role][code])
            for role, code, waves in srcs
        ]
        out.append((parts[0] if len(parts) == 1 else F.coalesce(*parts)).alias(name))
    return j3.select(*out)


def _column_sources(
    cols: Mapping[str, Sequence[str]], names: Mapping[tuple[str, str], Mapping[str, str]]
) -> dict[str, list[tuple[str, str, list[str] | None]]]:
    """Output name -> ``(role, code, waves)`` sources; ``waves`` is None when the source applies to all."""
    keyed = {WAVE, PERSON_ID, HOUSEHOLD_ID, YEAR, LENGTH}
    sources: dict[str, list[tuple[str, str, list[str] | None]]] = {}
    for role in ("f", "fk", "h", "hk"):
        for code in cols[role]:
            if code in keyed:
                continue
            by_wave = names.get((role, code))
            if by_wave is None:
                sources.setdefault(code, []).append((role, code, None))
                continue
            for name in dict.fromkeys(by_wave.values()):
                waves = sorted(w for w, n in by_wave.items() if n == name)
                uniform = set(by_wave.values()) == {name}
                sources.setdefault(name, []).append((role, code, None if uniform else waves))
    return sources


def panel_columns(
    typed: Mapping[str, DataFrame],
    presence: Mapping[str, Mapping[str, set[str]]] | None = None,
    flag: str | None = DUPLICATE,
) -> list[str]:
    """The columns :func:`assemble_panel` returns, without building the panel."""
    tables = {role: align_year(df, role) for role, df in typed.items()}
    if presence is None:
        presence = column_presence(tables, shared_codes(tables))
    cols = {role: df.columns for role, df in tables.items()}
    head = [WAVE, PERSON_ID, HOUSEHOLD_ID, YEAR, LENGTH] + ([flag] if flag else [])
    return head + list(_column_sources(cols, join_names(presence)))


def assembly_losses(typed: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows the joins drop or cannot attach, per wave and reason (0 when none).

    * ``survey_without_roster``: survey rows with no roster row on the person key;
    * ``roster_without_household``: roster rows whose household-year is not in the household roster;
    * ``household_unattached``: household-survey rows whose household-year has no roster member.

    Each is an anti-join of one table against the other's narrow key projection.
    """
    t = {role: align_year(df, role) for role, df in typed.items()}
    f = t["f"].select(WAVE, *PERSON_KEY)
    fk_person = t["fk"].select(WAVE, *PERSON_KEY)
    fk_house = t["fk"].select(WAVE, *HOUSEHOLD_KEY)
    h = t["h"].select(WAVE, *HOUSEHOLD_KEY)
    hk = t["hk"].select(WAVE, *HOUSEHOLD_KEY)

    def lost(left: DataFrame, right: DataFrame, keys: Sequence[str], reason: str) -> DataFrame:
        return (
            left.join(right, _on(left, right, keys), "left_anti")
            .groupBy(WAVE)
            .count()
            .withColumn("reason", F.lit(reason))
        )

    counts = (
        lost(f, fk_person, PERSON_KEY, "survey_without_roster")
        .unionByName(lost(fk_house, hk, HOUSEHOLD_KEY, "roster_without_household"))
        .unionByName(lost(h, fk_house, HOUSEHOLD_KEY, "household_unattached"))
    )
    reasons = F.array(*[F.lit(r) for r in ("survey_without_roster", "roster_without_household", "household_unattached")])
    waves = (
        t["f"].select(WAVE).unionByName(t["fk"].select(WAVE)).unionByName(t["h"].select(WAVE)).unionByName(t["hk"].select(WAVE))
        .distinct()
        .select(WAVE, F.explode(reasons).alias("reason"))
    )
    return waves.join(counts, [WAVE, "reason"], "left").select(
        WAVE, "reason", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_rows")
    )

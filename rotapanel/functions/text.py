"""Codebook text: cell cleaning, value-label maps and the per-column JSON annotation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from codebook cells: ASCII space and controls \t \n \v \f \r,
# the information separators \x1c-\x1f, and the Unicode space characters
# (NEL, NBSP, ogham space, en quad..hair space, line and paragraph separators,
# narrow NBSP, medium mathematical space, ideographic space).
_SPACE_CLASS = (
    r"[\x{20}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"
# A value-label code: optional sign and ASCII digits.
_CODE_TEXT = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    """Text without leading and trailing white space (Unicode spaces and tabs included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_text(col: Column) -> Column:
    """Stripped text; null or empty becomes null."""
    stripped = strip_space(col.cast("string"))
    return F.when(stripped != "", stripped)


def _integer_code(code: Column) -> Column:
    """``'01'`` -> ``'1'``, ``'+7'`` -> ``'7'``, ``'-0'`` -> ``'0'``: the integer's canonical text."""
    negative = code.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(code, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    return F.when(negative & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def value_label_entries(raw: Column) -> Column:
    """Parse ``'1 = Male | 2 = Female'`` into an array of ``struct(code, label)``.

    Pieces are split on ``|``; a piece without ``=`` is skipped; the code is the
    stripped text before the first ``=`` and is kept only when it is an integer,
    written canonically; the label is the stripped rest (possibly empty). When a
    code repeats, the last piece wins and the earlier ones are dropped. Null when
    the text is null, has no ``=`` or yields no pair.
    """
    pieces = F.split(raw, r"\|")
    with_eq = F.filter(pieces, lambda p: F.instr(p, "=") > 0)
    pairs = F.transform(
        with_eq,
        lambda p: F.struct(
            strip_space(F.substring_index(p, "=", 1)).alias("code"),
            strip_space(F.substr(p, F.instr(p, "=") + 1)).alias("label"),
        ),
    )
    coded = F.transform(
        F.filter(pairs, lambda e: e["code"].rlike(_CODE_TEXT)),
        lambda e: F.struct(_integer_code(e["code"]).alias("code"), e["label"].alias("label")),
    )
    # Keep an entry only if no later entry carries the same code.
    last_wins = F.filter(
        coded,
        lambda e, i: ~F.exists(F.slice(coded, i + 2, 1 << 30), lambda later: later["code"] == e["code"]),
    )
    return F.when(raw.isNotNull() & (F.instr(raw, "=") > 0) & (F.size(last_wins) > 0), last_wins)


def value_label_map(raw: Column) -> Column:
    """The value labels as ``map<string, string>`` (see :func:`value_label_entries`)."""
    return F.map_from_entries(value_label_entries(raw))


def codebook_json(label: Column, topic: Column, source_code: Column, value_labels: Column) -> Column:
    """Compact JSON object with keys label, topic, source_code, value_labels, in that order.

    Null and empty members are omitted; non-ASCII text is written as is. Null
    when no member is left.
    """
    members = F.struct(
        F.when(label != "", label).alias("label"),
        F.when(topic != "", topic).alias("topic"),
        F.when(source_code != "", source_code).alias("source_code"),
        F.when(F.size(value_labels) > 0, value_labels).alias("value_labels"),
    )
    text = F.to_json(members)
    return F.when(text != "{}", text)

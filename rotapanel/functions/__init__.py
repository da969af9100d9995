"""Column expressions: null tokens, typed parsing, wave labels, codebook text."""

from rotapanel.functions.casting import is_valid_text, lenient_integer, strict_cast, strict_cast_sql, valid_text_sql
from rotapanel.functions.text import clean_text, codebook_json, value_label_entries
from rotapanel.functions.waves import wave_first_year, wave_last_year

__all__ = [
    "clean_text",
    "codebook_json",
    "is_valid_text",
    "lenient_integer",
    "strict_cast",
    "strict_cast_sql",
    "valid_text_sql",
    "value_label_entries",
    "wave_first_year",
    "wave_last_year",
]

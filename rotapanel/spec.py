"""Fixed vocabulary of the rotating panel: file roles, keys, null tokens and declared types.

Everything here is a default. The functions that use these values take them as
arguments, so a different survey (other roles, keys, tokens or types) can reuse
the pipeline without editing this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Release file roles and the table that holds each role's raw lines.
ROLES = ("f", "fk", "h", "hk")
ROLE_TABLES = {
    "f": "person_survey",
    "fk": "person_roster",
    "h": "household_survey",
    "hk": "household_roster",
}

PERSON_ID = "FKIMLIK"
HOUSEHOLD_ID = "HKIMLIK"
YEAR = "FB010"
# The year column of each role; all are aligned to FB010 before joining.
ROLE_YEAR = {"f": "FB010", "fk": "FK010", "h": "HB010", "hk": "HK010"}
# Columns that are join keys, never clashes.
JOIN_KEY_CODES = ("FKIMLIK", "HKIMLIK", "FB010", "FK010", "HB010", "HK010")

# Panel weights that mark membership of the four-, three- and two-year balanced
# panels, highest length first.
PANEL_TIERS = ((4, "FK060_4"), (3, "FK060_3"), (2, "FK060_2"))

WAVE = "wave"
LENGTH = "max_panel_length"
DUPLICATE = "is_duplicate"

# Logical key of the pooled panel after renaming.
KEY_COLUMNS = ("wave", "max_panel_length", "survey_year", "individual_id")
INDIVIDUAL = "individual_id"
HOUSEHOLD = "household_id"
SURVEY_YEAR = "survey_year"

# Cell texts read as missing: '.' plus the default missing-value tokens of the
# common CSV readers the releases were published for. Matched exactly, no trimming.
NULL_TOKENS = (
    ".", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Declared types of the source codes, grouped by type, in the order the survey's
# codebook lists them. Codes not listed stay text.
_SMALLINT_CODES = "FB010 FK010 HB010 HK010 FK080 FK150 FK190 HH030 HH070"
_FLOAT_CODES = "FK250"
_DOUBLE_CODES = (
    "FK060 FK060_2 FK060_3 FK060_4 HH040 HH050 HE050 HG010 HG020 HG030A HG030N HG040 "
    "HG050A HG050N HG060A HG060N HG065 HG065N HG070 HG080 HG085 HG090A HG090N HG095 "
    "HG095N HG100 HG103 HG105 HG110 HG120 HG130 FG010 FG020 FG030 FG040 FG070 FG080 "
    "FG085 FG090 FG100 FG110 FG120 FG125 FG130 FG140 FI110 FI250"
)
_TINYINT_CODES = (
    "ALTORN HK110 HK120 HK130 FK070 FK075 FK090 FK095 FK100 FK110 FK120 FK140 FK160 "
    "FK170 FK180 FK210 HB020 HB050 HH010 HH020 HH060 HH080 HH090 HH100 HH110 HH120 "
    "HH130 HH140 HH150 HH160 HH170 HH180 HH190 HH200 HH210 HH220 HH230 HH240 HS010 "
    "HS020 HE010 HE020 HE030 HE040 HE060 HE070 HE080 HE090 HE100 HE110 HE120 HE130 "
    "FB100 FB110 FE030 FI010 FI020 FI030 FI040 FI050 FI070 FI080 FI085 FI100 FI120 "
    "FI130 FI140 FI145 FI150 FI180 FI190 FI210 FI240 FI255 FI256 FI320 FI330 FI340A "
    "FI340B FI340C FI340D FI340E FI340F FI340G FI340H FI340I FI340J FI340K FI340L "
    "FM010 FS010 FS020 FS030"
)


def _type_map() -> dict[str, T.DataType]:
    out: dict[str, T.DataType] = {}
    for codes, dtype in (
        (_SMALLINT_CODES, T.ShortType()),
        (_FLOAT_CODES, T.FloatType()),
        (_DOUBLE_CODES, T.DoubleType()),
        (_TINYINT_CODES, T.ByteType()),
    ):
        for code in codes.split():
            out[code] = dtype
    return out


DECLARED_TYPES: dict[str, T.DataType] = _type_map()

# Waves whose age column holds five-year bands rather than years.
BANDED_AGE_WAVES = ("06070809",)

# Default limits of the drift checks.
SHARE_DRIFT_LIMIT = 10.0
METRIC_DRIFT_LIMITS = (("pct_female", 2.0), ("mean_age", 1.0), ("pct_urban", 3.0))

# Metric inputs after renaming: sex (2 = female), age, urban code (1 = urban), income.
SEX = "sex"
AGE = "age"
URBAN = "urban_rural"
INCOME = "hh_total_disposable_income"

# Survey weights, by analysis name: of a person in the yearly sample, in the four-year
# panel, and of a member in the household's equivalised size.
CROSS_WEIGHT = "cross_weight"
PANEL_WEIGHT_4Y = "panel_weight_4y"
EQUIVALENCE = "equivalence_weight"
# Main activity in January to December.
CALENDAR = tuple(f"FI340{month}" for month in "ABCDEFGHIJKL")
# Sub-sample of the rotating design, by source code.
SUB_SAMPLE = "ALTORN"
# Traits that should not change over a life: sex, year and month of birth, mother and father.
LASTING_TRAITS = ("FK090", "FK080", "FK075", "FK220", "FK230")

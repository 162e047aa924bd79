"""Text normalisation and list counting as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` / ``str.split()`` treat as whitespace:
# ASCII controls and space, NEL, no-break space, and the Unicode space separators
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x20\x85\xA0" + chr(0x1680) + chr(0x2000) + "-" + chr(0x200A)
            + chr(0x2028) + chr(0x2029) + chr(0x202F) + chr(0x205F) + chr(0x3000))
WS = f"[{WS_CHARS}]"

# Licence prefixes removed in this order (Thai abbreviation with and without a dot).
LICENCE_PREFIXES = ("ท.", "ท")

# Keywords naming a complex procedure (older feature), matched as substrings of
# the lower-cased treatment text.
COMPLEX_KEYWORDS = ("root", "endo", "รากฟัน", "crown", "ครอบ", "bridge", "สะพาน",
                    "implant", "ฝัง", "extract", "ถอน", "ผ่าตัด", "surgery")

# Keyword groups kept from free-text notes before the notes are dropped.
NOTES_KEYWORD_GROUPS = {
    "has_surgical_kw": ("ผ่า", "ผ่าตัด", "surgery", "extraction complex"),
    "has_difficult_kw": ("ยาก", "ซับซ้อน", "ลึก", "คุด"),
    "has_anxiety_kw": ("กลัว", "คลายกังวล", "sedation"),
    "has_retry_kw": ("ซ้ำ", "repeat", "rework"),
}

# Tooth-number texts that mean a whole area rather than listed teeth.
AREA_LABELS = ("full mouth", "upper", "lower")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    return F.regexp_replace(_col(c), f"{WS}+", " ")


def normalize_clinic(c) -> Column:
    """Lower-case, collapse whitespace runs to one space, strip; null stays null."""
    return strip_ws(collapse_ws(F.lower(_col(c))))


def normalize_licence(c) -> Column:
    """Strip, upper-case, drop the Thai prefixes, strip leading zeros; '' -> '0'."""
    value = F.upper(strip_ws(_col(c)))
    for prefix in LICENCE_PREFIXES:
        value = F.replace(value, F.lit(prefix), F.lit(""))
    value = F.regexp_replace(value, "^0+", "")
    return F.when(value == "", F.lit("0")).otherwise(value)


def comma_pieces(c, null_value: int) -> Column:
    """Number of comma-separated pieces, blank pieces included; null -> ``null_value``."""
    return F.coalesce(F.size(F.split(_col(c), ",", -1)), F.lit(null_value)).cast("int")


def non_blank_items(c) -> Column:
    """Number of comma-separated items with a non-whitespace character."""
    return F.regexp_count(_col(c), F.lit(f"(?:^|,){WS}*[^,{WS_CHARS}]")).cast("int")


def contains_any(c, keywords) -> Column:
    """1 when the lower-cased text contains any keyword, else 0 (null -> 0)."""
    lowered = F.lower(_col(c))
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | lowered.contains(kw)
    return F.coalesce(hit.cast("int"), F.lit(0))

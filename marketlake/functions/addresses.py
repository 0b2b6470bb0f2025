"""Normalization of zip codes and place names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName
from marketlake.functions.parsing import is_full_match

ZIP_DIGITS = 5

_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x100))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def is_standard_zip(zip_code: ColumnOrName) -> Column:
    """Return whether the zip code is exactly five ASCII digits."""
    return is_full_match(zip_code, f"[0-9]{{{ZIP_DIGITS}}}")


def normalize_zip(zip_code: ColumnOrName) -> Column:
    """Strip a zip code's suffix and zero-pad it to five digits. Return null if it is invalid."""
    digits = F.substring_index(F.trim(zip_code), "-", 1)
    return F.when(
        is_full_match(digits, f"[0-9]{{1,{ZIP_DIGITS}}}"),
        F.lpad(digits, ZIP_DIGITS, "0"),
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Strip Latin-1 accents, composed or decomposed, and trim leading and trailing spaces."""
    # ``translate`` deletes characters that have no replacement, which removes the combining marks.
    return F.trim(
        F.translate(
            text,
            "".join(_BASE_LETTERS) + _COMBINING_MARKS,
            "".join(_BASE_LETTERS.values()),
        )
    )

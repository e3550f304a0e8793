"""Expressions for diagnosis codes, concept IDs and age bands. Columns are passed by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretier.functions.sql import quoted
from caretier.vocabulary import AGE_BAND_ENDS, AGE_BANDS


def code_prefix(code_col: str) -> Column:
    """Extract the three-digit ICD-9 category, e.g. 250 from ``25000`` or ``250.00``.

    Leading whitespace is ignored. V codes, E codes and short codes return null.
    """
    # Fast path: most codes start with three digits and need no regex extraction.
    return F.expr(
        rf"""int(CASE WHEN {code_col} RLIKE r'^\d\d\d' THEN left({code_col}, 3)
                      ELSE regexp_substr({code_col}, r'^\s+\d\d\d') END)"""
    )


def disease_family_flags(
    category_col: str, families: Mapping[str, tuple[int, int]]
) -> dict[str, Column]:
    """Build a 0/1 flag per disease family indicating whether ``category_col`` is in its range."""
    return {
        family: F.expr(f"if({category_col} BETWEEN {first} AND {last}, 1L, 0L)")
        for family, (first, last) in families.items()
    }


def decode(
    code_col: str, labels: Mapping[int, str], fallback: str | None = None
) -> Column:
    """Map codes to labels. Unmapped codes use ``fallback``, or are cast to string if it is None."""
    cases = " ".join(
        f"WHEN {key} THEN {quoted(label)}" for key, label in labels.items()
    )
    otherwise = f"string({code_col})" if fallback is None else quoted(fallback)
    return F.expr(f"CASE {code_col} {cases} ELSE {otherwise} END")


def bucketize(
    value_col: str, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Assign bucket labels using inclusive ``upper_bounds``. The last bucket is unbounded."""
    *bounded_labels, last_label = map(quoted, labels)
    cases = (
        f"WHEN {value_col} <= {bound} THEN {label}"
        for bound, label in zip(upper_bounds, bounded_labels, strict=True)
    )
    return F.expr(
        f"CASE {' '.join(cases)} WHEN {value_col} IS NOT NULL THEN {last_label} END"
    )


def age_band(age_col: str) -> Column:
    """Map an age to its Medicare age band."""
    return bucketize(age_col, AGE_BAND_ENDS, AGE_BANDS)

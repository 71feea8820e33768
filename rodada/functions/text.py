"""Text cleaning as native column expressions.

Everything here compiles to built-in Spark SQL functions (``translate``,
``encode``/``decode``, ``rlike``, map lookups), so cleaning stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodada.functions.columns import as_col, ColumnOrName

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "ÁÀÂÄÃÅáàâäãåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÖÕØóòôöõøÚÙÛÜúùûüÑñÇçÝýÿ"
UNACCENTED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOOooooooUUUUuuuuNnCcYyy"

# Characters that Windows-1252 shows for the bytes 0x80-0x9F, and those bytes as
# the Latin-1 control characters U+0080-U+009F. (0x81, 0x8D, 0x8F, 0x90 and 0x9D
# are unassigned in Windows-1252.)
CP1252_HIGH = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
LATIN1_C1 = "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"

# A string whose characters, read as bytes, form valid UTF-8.
_UTF8_AS_LATIN1 = r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})*$"

assert len(ACCENTED) == len(UNACCENTED)
assert len(CP1252_HIGH) == len(LATIN1_C1)


# Latin letters and symbols that fold to more than one character.
MULTI_CHAR_FOLDS = [("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"), ("ß", "ss"), ("©", "(c)"), ("®", "(r)")]


def fold_accents(col: ColumnOrName) -> Column:
    """Remove accents from Latin letters (``é`` to ``e``, ``Ñ`` to ``N``); case is kept."""
    return F.translate(as_col(col), ACCENTED, UNACCENTED)


def fold_ascii(col: ColumnOrName) -> Column:
    """Fold accented Latin letters and common symbols to ASCII (``é`` to ``e``, ``©`` to ``(c)``)."""
    out = fold_accents(col)
    for src, dst in MULTI_CHAR_FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def repair_mojibake(col: ColumnOrName) -> Column:
    """Undo UTF-8 text that was decoded as Windows-1252 (``miÃ©rcoles`` to ``miércoles``).

    Only text holding ``Ã`` is touched, and only when its characters map back to
    bytes that are valid UTF-8; anything else is returned unchanged.
    """
    c = as_col(col)
    as_bytes = F.translate(c, CP1252_HIGH, LATIN1_C1)
    repairable = c.contains("Ã") & as_bytes.rlike(_UTF8_AS_LATIN1)
    return F.when(repairable, F.decode(F.encode(as_bytes, "ISO-8859-1"), "UTF-8")).otherwise(c)


def clean_text(col: ColumnOrName) -> Column:
    """Repair garbled encoding, fold accents and trim surrounding space; null stays null."""
    return F.trim(fold_accents(repair_mojibake(col)))


def match_key(col: ColumnOrName) -> Column:
    """Upper-case, accent-free, trimmed form used to match names across sources."""
    return F.upper(F.trim(fold_accents(as_col(col))))


def map_literal(mapping: dict) -> Column:
    """A ``MapType`` literal from a Python dict."""
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.create_map(*pairs)


def compose_rewrites(steps: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Fold ordered whole-value rewrites into one lookup table.

    Applying the steps one after another to a value is the same as one lookup in
    the result: a later step that rewrites an earlier step's output is followed.
    """
    table: dict[str, str] = {}
    for source, target in steps:
        for key, value in list(table.items()):
            if value == source:
                table[key] = target
        table.setdefault(source, target)
    return table


def canonicalize(col: ColumnOrName, steps: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered whole-value rewrites as a single map lookup."""
    c = as_col(col)
    table = compose_rewrites(steps)
    if not table:
        return c
    return F.coalesce(F.try_element_at(map_literal(table), c), c)


def classify_keywords(col: ColumnOrName, rules: Iterable[tuple[Sequence[str], str]]) -> Column:
    """First matching rule wins: a rule matches when the text contains any of its keywords.

    Matching is case-sensitive substring search. Text that matches no rule is
    kept as it is; null stays null.
    """
    c = as_col(col)
    result = None
    for keywords, label in rules:
        cond = None
        for keyword in keywords:
            hit = c.contains(keyword)
            cond = hit if cond is None else (cond | hit)
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    return c if result is None else result.otherwise(c)


def recode_strict(col: ColumnOrName, mapping: dict[str, str], what: str = "value") -> Column:
    """Map values through ``mapping``; an unknown non-null value fails the job."""
    c = as_col(col)
    looked_up = F.try_element_at(map_literal(mapping), c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        looked_up.isNull(), F.raise_error(F.concat(F.lit(f"unknown {what}: "), c))
    ).otherwise(looked_up)


def digits_to_long(col: ColumnOrName) -> Column:
    """Text made only of digits read as a number (leading zeros ignored); otherwise null."""
    c = F.trim(as_col(col))
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def regex_search(col: ColumnOrName, pattern: str) -> Column:
    """Case-insensitive, Unicode-aware regular-expression search; null never matches."""
    c = as_col(col)
    return F.coalesce(c.rlike(f"(?iu){pattern}"), F.lit(False))

"""Header and table naming rules, as Spark column expressions.

Source headers drift between releases (``Código Postal``, ``codigo_postal``,
``CodigoDeActividad``).  They are snake-cased, optionally accent-folded, and
looked up in the contract's alias table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 letters with a diacritic and their base ASCII letters, upper then lower case.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöøùúûüý"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUYaaaaaaceeeeiiiinoooooouuuuy"

def fold_accents_col(col: Column) -> Column:
    return F.translate(col, ACCENTED, UNACCENTED)


def snake_case_col(col: Column, fold: bool = False) -> Column:
    if fold:
        col = fold_accents_col(col)
    cleaned = F.regexp_replace(col, r"[^a-zA-Z0-9]+", "_")
    return F.lower(F.regexp_replace(cleaned, r"^_+|_+$", ""))


def alias_col(snake: Column, aliases: dict[str, str]) -> Column:
    """Canonical name of a snake-cased header, or the header itself."""
    if not aliases:
        return snake
    lookup = F.create_map(*[F.lit(x) for kv in sorted(aliases.items()) for x in kv])
    return F.coalesce(lookup[snake], snake)


def table_slug_col(period: Column, prefix: str) -> Column:
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(period), r"[^a-z0-9_]+", "_"), r"^_+|_+$", "")
    return F.concat(F.lit(prefix), F.when(cleaned == "", F.lit("unknown")).otherwise(cleaned))

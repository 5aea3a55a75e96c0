"""Deterministic hashing for surrogate keys and data masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5, sha1, sha2

from tablewright.expressions import Expression, as_column

NULL_MARKER = "_surrogate_key_null_"

_HASH_FUNCTIONS = {
    "md5": md5,
    "sha1": sha1,
    "sha256": lambda text: sha2(text, 256),
    "sha512": lambda text: sha2(text, 512),
}


def _digest(text: Column, algorithm: str) -> Column:
    if algorithm not in _HASH_FUNCTIONS:
        raise ValueError(
            f"The algorithm must be one of {sorted(_HASH_FUNCTIONS)}, not {algorithm!r}"
        )
    return _HASH_FUNCTIONS[algorithm](text)


def surrogate_key(
    *fields: Expression, algorithm: str = "md5", null_marker: str = NULL_MARKER
) -> Column:
    """Return the hex digest of the fields, cast to strings and joined with ``|``.

    Nulls are replaced with ``null_marker`` to distinguish them from empty strings. Pass another
    tool's marker to reproduce its keys.
    """
    parts = [
        coalesce(as_column(field).cast("string"), lit(null_marker)) for field in fields
    ]
    return _digest(concat_ws("|", *parts), algorithm)


def mask(value: Expression, algorithm: str = "md5", salt: str = "") -> Column:
    """Replace a sensitive value with a hash that is still usable as a join key. Nulls stay null.

    Without a secret ``salt``, short values such as phone numbers can be recovered by brute force.
    """
    text = as_column(value).cast("string")
    return _digest(concat(lit(salt), text) if salt else text, algorithm)

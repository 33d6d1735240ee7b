"""Event content hashes, so that comparisons shuffle a few bytes instead of 31 columns.

Content means every event column except the id. Columns are hashed as separate inputs, so
text that moves from one column to the next is detected as a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.schema import CONTENT_COLUMNS, EVENT_COLUMNS, EVENT_TYPES, STRING


def fingerprint() -> Column:
    """Return a 64-bit content hash for per-event change detection. Nulls and empty strings hash the same."""
    return F.expr(f"xxhash64({_hash_inputs(CONTENT_COLUMNS, empty_is_null=True)})")


def content_key() -> Column:
    """Return a wider `fingerprint` for identifying distinct content across a whole table.

    Uses 124 bits because a 64-bit hash risks collisions at a few billion rows.
    """
    return _hash_124_bit(_hash_inputs(CONTENT_COLUMNS, empty_is_null=True))


def revision_key() -> Column:
    """Return a hash like `content_key` that includes the id and distinguishes nulls from empty strings."""
    return _hash_124_bit(_hash_inputs(EVENT_COLUMNS, empty_is_null=False))


def rows_digest() -> Column:
    """Aggregate a group's event rows, including duplicates, into an order-independent 64-bit checksum."""
    return F.expr(
        f"xxhash64(sum(cast(xxhash64({_hash_inputs(EVENT_COLUMNS, empty_is_null=False)}) as decimal(28))))"
    )


def unique_fingerprint(hash_col: str) -> Column:
    """Aggregate a group to its only distinct fingerprint, or null if it has several or none."""
    return F.when(F.min(hash_col) == F.max(hash_col), F.min(hash_col))


def _hash_inputs(columns: Sequence[str], empty_is_null: bool) -> str:
    # xxhash64 skips null arguments, so add a flag to record which columns were null.
    return ", ".join(
        (
            f"coalesce({name}, '')"
            if empty_is_null and EVENT_TYPES[name] == STRING
            else f"isnull({name}), {name}"
        )
        for name in columns
    )


def _hash_124_bit(inputs: str) -> Column:
    # Pack both hashes into one decimal: unlike a struct, it allows prefix comparison in sorts and joins.
    high = f"cast(xxhash64({inputs}) as decimal(19, 0))"
    low = f"shiftrightunsigned(xxhash64('low', {inputs}), 4)"
    return F.expr(f"{high} * {2**60} + {low}")

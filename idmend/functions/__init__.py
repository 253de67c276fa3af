"""Column expressions shared by every job. All are built-in Spark expressions."""

from idmend.functions.columns import (
    MIN_ID_LENGTH,
    domestic,
    fold_letters,
    id_status,
    name_key,
    qualifies,
    usable,
    utc_day,
)

__all__ = [
    "MIN_ID_LENGTH",
    "domestic",
    "fold_letters",
    "id_status",
    "name_key",
    "qualifies",
    "usable",
    "utc_day",
]

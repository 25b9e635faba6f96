"""Column expressions used by the models: stamps, JSON fields and strict casts."""

from marketlake.functions.casts import (
    is_integer_text,
    is_number_text,
    is_date_text,
    strict_bigint,
    strict_decimal,
    strict_date,
    PRICE_TYPE,
)
from marketlake.functions.payloads import (
    is_json,
    read_fields,
    read_object,
    require_json,
    object_entries,
    has_key,
    object_keys,
    object_structs,
)
from marketlake.functions.stamps import (
    COMPACT_STAMP,
    compact_time,
    pull_time,
    stamp_form,
    format_compact,
)

__all__ = [
    "is_integer_text",
    "is_number_text",
    "is_date_text",
    "strict_bigint",
    "strict_decimal",
    "strict_date",
    "PRICE_TYPE",
    "is_json",
    "read_fields",
    "read_object",
    "require_json",
    "object_entries",
    "has_key",
    "object_keys",
    "object_structs",
    "COMPACT_STAMP",
    "compact_time",
    "pull_time",
    "stamp_form",
    "format_compact",
]

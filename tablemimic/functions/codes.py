"""SQL expressions that summarize a record's numbered code columns (slots), such as diagnosis codes."""

from collections.abc import Sequence

from tablemimic.functions.sql import Sql, array_of, is_in

# Placeholder values that mean "not known" or "not applicable" and are not real codes.
PLACEHOLDER_CODES = ("&", "-")


def slot_column_names(prefix: str, n_slots: int) -> list[str]:
    """Return the column names ``<prefix>_01`` through ``<prefix>_<n_slots>``."""
    return [f"{prefix}_{slot:02d}" for slot in range(1, n_slots + 1)]


def concat_codes(codes: Sequence[Sql]) -> Sql:
    """Concatenate the codes with commas. Empty slots keep their position, except trailing ones, which are dropped."""
    return f"trim(TRAILING ',' FROM array_join({array_of(codes)}, ',', ''))"


def count_codes(codes: Sequence[Sql]) -> Sql:
    """Count the non-null, non-placeholder codes, returning null if there are none."""
    valid_codes = (
        f"filter({array_of(codes)}, code -> NOT {is_in('code', PLACEHOLDER_CODES)})"
    )
    return f"get(sequence(1, {len(codes)}), size({valid_codes}) - 1)"

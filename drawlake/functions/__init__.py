"""Column expressions shared by the campaign's plans (all built-in, JVM-side)."""

from drawlake.functions.columns import (
    ascii_trim, half_up_ratio, seconds_between, is_usable_state, month_key, normalized_mobile, to_int,
    utc_date, utc_hour, valid_quantity, zone_override, ZONE_OVERRIDES, QUANTITY_BOUNDS,
)

"""Column expressions shared by the operators; all are built-in Spark functions."""

from citypicks.functions.columns import (
    csv_fields,
    day_name,
    is_rain,
    label_categories,
    local_date,
    local_hour,
    maps_url,
    normalize_header,
    null_if_token,
    place_label,
    serve_order_key,
    split_labels,
    strip_ws,
    tag_value,
    temp_label,
    tie_key,
    title_case,
    unwrap_quoted,
)

__all__ = [
    "csv_fields", "day_name", "is_rain", "label_categories", "local_date", "local_hour", "maps_url",
    "normalize_header", "null_if_token", "place_label", "serve_order_key", "split_labels", "strip_ws",
    "tag_value", "temp_label", "tie_key", "title_case", "unwrap_quoted",
]

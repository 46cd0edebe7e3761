"""Built-in column expressions for parsing the raw line and message formats."""

from .access_log import (
    ACCESS_LOG_PATTERN,
    INVALID,
    field,
    ip_or_label,
    is_valid_line,
    request_is_bad,
    request_time,
    url_of_request,
    url_or_label,
)
from .messages import (
    ADD_TO_CART,
    COMMERCE_FIELDS,
    PAGE_VIEW,
    SALE,
    action_counts,
    commerce_columns,
    commerce_field_count,
    commerce_fields,
    decode,
    page_view_field_count,
    page_view_fields,
    producer_time,
    producer_time_text,
    strip_one_newline,
)
from .split import field_count, split_fields

__all__ = [
    "ACCESS_LOG_PATTERN",
    "ADD_TO_CART",
    "COMMERCE_FIELDS",
    "INVALID",
    "PAGE_VIEW",
    "SALE",
    "action_counts",
    "commerce_columns",
    "commerce_field_count",
    "commerce_fields",
    "decode",
    "field",
    "field_count",
    "ip_or_label",
    "is_valid_line",
    "page_view_field_count",
    "page_view_fields",
    "producer_time",
    "producer_time_text",
    "request_is_bad",
    "request_time",
    "split_fields",
    "strip_one_newline",
    "url_of_request",
    "url_or_label",
]

"""Column expressions: JSON decoding and encoding, message keys, UTC time maths."""

from millstream.functions.json import (
    decode_payload,
    encode_record,
    is_json_object,
    json_field_text,
    JSON_READ_OPTIONS,
    JSON_WRITE_OPTIONS,
)
from millstream.functions.time import (
    DAY_US,
    day_index,
    epoch_micros,
    band_bounds,
    micros_to_timestamp,
    utc_instant,
)

__all__ = [
    "decode_payload",
    "encode_record",
    "is_json_object",
    "json_field_text",
    "JSON_READ_OPTIONS",
    "JSON_WRITE_OPTIONS",
    "DAY_US",
    "day_index",
    "epoch_micros",
    "band_bounds",
    "micros_to_timestamp",
    "utc_instant",
]

"""Column expressions shared by the operators: time, text, bits, JSON."""

from cumulus.functions.bits import any_bit, day_bit, mask_bits, window_mask
from cumulus.functions.json import json_object
from cumulus.functions.text import clock_minutes, contains_marker, marker_flags
from cumulus.functions.time import event_day, local_timestamp, month_start

__all__ = [
    "any_bit", "clock_minutes", "contains_marker", "day_bit", "event_day",
    "json_object", "local_timestamp", "marker_flags", "mask_bits", "month_start",
    "window_mask",
]

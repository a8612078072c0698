"""Small input tables built inside tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

PAYLOADS = ("store_prefix string, run_id bigint, page_no int, position int, fetched_at timestamp_ntz, "
            "http_status int, payload string")
BLANKS = ("blank_id bigint, blank_name string, garment_type string, color string, size string, "
          "current_stock bigint, reorder_level bigint, lead_time_days int, min_batch_size int, "
          "safety_buffer_days int, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
RULES = "rule_id bigint, rule_set string, priority int, label string, keyword string, match_kind string"
MAPPINGS = "product string, brand string, size string, blank_id bigint, created_at timestamp_ntz"
UPLOADS = "upload_id bigint, form string, file_name string, uploaded_at timestamp_ntz, content string"
CELLS = "sheet_id string, pulled_at timestamp_ntz, row_no int, cells array<string>"

T0 = dt.datetime(2025, 3, 1)


def order_json(order_id: int, **fields) -> str:
    doc = {"id": order_id}
    doc.update(fields)
    return json.dumps(doc)


def payload_rows(docs: list[tuple[str, str]], start: dt.datetime = T0) -> list[tuple]:
    """``(store, json)`` pairs as successful fetches, one hour apart in list order."""
    return [(store, 1, 0, i, start + dt.timedelta(hours=i), 200, doc) for i, (store, doc) in enumerate(docs)]


def blank(blank_id, name, garment, color, size, stock, active=True):
    return (blank_id, name, garment, color, size, stock, None, 28, None, 7, active, T0, T0)


def rule(rule_id, rule_set, priority, label, keyword, kind="substring"):
    return (rule_id, rule_set, priority, label, keyword, kind)

"""Constraint checks against a plain-Python scan of the same rows."""

import os
from collections import Counter

import pytest

from loomledger.operators.quality import LENGTH_LIMITS, NOT_NULL, ROW_KEY, UNIQUE
from loomledger.plans import demand as plans
from tests import brute_force


def _expected(folder):
    blanks = brute_force.load(folder, "blanks")
    mappings = brute_force.load(folder, "sku_mappings")
    demand = brute_force.import_uploads(folder)["demand"]
    tables = {"blanks": blanks, "sku_mappings": mappings, "demand": demand}
    known = {b["blank_id"] for b in blanks}
    out = []
    for name, rows in tables.items():
        def key(r, cols):
            return "|".join("" if r.get(c) is None else str(r[c]) for c in cols)
        for r in rows:
            for c in NOT_NULL[name]:
                if r.get(c) is None:
                    out.append((name, "not_null", c, key(r, ROW_KEY[name])))
            for c, limit in LENGTH_LIMITS[name].items():
                if r.get(c) is not None and len(r[c]) > limit:
                    out.append((name, "length", c, key(r, ROW_KEY[name])))
            if name != "blanks" and r.get("blank_id") is not None and r["blank_id"] not in known:
                out.append((name, "foreign_key", "blank_id", key(r, ROW_KEY[name])))
        counts = Counter(tuple(r.get(c) for c in UNIQUE[name]) for r in rows
                         if all(r.get(c) is not None for c in UNIQUE[name]))
        for k, n in counts.items():
            if n > 1:
                out.append((name, "unique", ",".join(UNIQUE[name]), "|".join(str(x) for x in k)))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_violations_match_a_row_scan(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(tuple(r) for r in plans.validate_tables(spark, folder).collect())
    assert got == _expected(folder)

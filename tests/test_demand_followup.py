"""Mapping suggestions and stock corrections after the import, against plain versions. Rows built here are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

from loomledger.functions.staging import staged
from loomledger.operators import mapping_suggestions
from loomledger.plans import demand, jobs
from tests.builders import BLANKS, MAPPINGS, RULES, T0, UPLOADS, blank
from tests.test_movements import EVENTS

PAIR = "product string, size string"


def words(title):
    return set(title.lower().split())


def plain_suggestions(pairs, mappings):
    found = {}
    for product, size in set(pairs):
        options = []
        for other, other_size, blank_id in mappings:
            if size.strip().lower() == other_size.strip().lower() and words(product) & words(other):
                share = len(words(product) & words(other)) / len(words(product) | words(other))
                options.append((-share, other.encode(), other_size.encode(), other, blank_id))
        best = min(options, default=None)
        found[product, size] = (best[3], -best[0], best[4]) if best else (None, 0.0, None)
    return found


def suggested(spark, pairs, mappings):
    rows = mapping_suggestions.suggest_mappings(
        spark.createDataFrame(pairs, PAIR), spark.createDataFrame(mappings, PAIR + ", blank_id bigint")).collect()
    assert len(rows) == len(set(pairs))
    return {(r.product, r.size): (r.similar_product, r.similarity, r.blank_id) for r in rows}


def test_suggestions_equal_comparing_all_titles(spark, monkeypatch):
    monkeypatch.setattr(mapping_suggestions, "SLICE_TITLES", 7)   # common words are split into several slices
    draw = random.Random(5)
    vocabulary = [f"w{int(draw.paretovariate(0.7)) % 60}" for _ in range(300)]
    title = lambda: draw.choice([" ", " ", "  "]).join(draw.choice(vocabulary + ["Shirt"] * 200) for _ in range(draw.randint(1, 7)))
    sizes = ["M", " m", "L", ""]
    pairs = [(title(), draw.choice(sizes)) for _ in range(150)] + [("", "M"), ("unheard of", "M"), ("Shirt", "5XL"), ("Ärmel SHIRT", "M")]
    mappings = [(title(), draw.choice(sizes), n) for n in range(300)] + [("", "M", 900), ("ärmel", "M ", 901)]
    mappings = list({m[:2]: m for m in mappings}.values())
    assert suggested(spark, pairs + pairs[:9], mappings) == plain_suggestions(pairs, mappings)


def test_suggestions_without_mappings(spark):
    assert suggested(spark, [("Fox", "M")], []) == {("Fox", "M"): (None, 0.0, None)}
    assert suggested(spark, [], [("Fox", "M", 1)]) == {}


def test_suggestions_for_the_whole_queue(spark, odd):
    queue = {(r.product, r.size) for r in demand.unmapped_queue(spark, odd).collect()}
    got = demand.suggest_mappings(spark, odd).collect()
    assert len(got) == len(queue) and {(r.product, r.size) for r in got} == queue


def write_inputs(spark, folder):
    head = "Order ID,Product,Size,Status\n"
    files = [head + "a,Fox,M,new\nb,Fox,M,new\nc,Owl,M,new\nd,Owl,M,new\ne,Elk,M,new\nf,Fox,M,new\n",
             head + "a,Fox,M, CANCELLED \nb,Fox,M,cancelled\nd,Owl,M,Cancelled\nx,Fox,M,cancelled\n",
             head + "b,Fox,M,sent\nc,Owl,M,sent\n"]
    files.append(files[1])                                       # the same bytes again: skipped, so b stays sent
    tables = {
        "csv_uploads": ([(i, "demand", f"{i}.csv", T0 + dt.timedelta(days=i), text) for i, text in enumerate(files)], UPLOADS),
        "blanks": ([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 10), blank(2, "RED Tee", "Tee", "Red", "M", 5)], BLANKS),
        "sku_mappings": ([("Fox", None, "M", 1, T0)], MAPPINGS), "keyword_rules": ([], RULES),
        "inventory_events": ([(1, "map", T0, 2, None, None, None, "Owl", None)], EVENTS.replace("notes string", "product string"))}
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "inventory_events":
            df = df.selectExpr("*", "'M' AS size")
        df.write.parquet(f"{folder}/{name}.parquet")


def test_corrections_follow_each_orders_last_status(spark, scratch):
    write_inputs(spark, scratch)
    got = {tuple(r) for r in demand.demand_stock_corrections(spark, scratch).collect()}
    assert got == {("a", "return", 1, 1), ("c", "late_deduction", 2, -1)}
    for _ in range(2):                                           # running again corrects nothing twice
        tables = jobs.run_demand_corrections(spark, scratch, f"{scratch}/out")
        assert {r.blank_id: r.current_stock for r in tables["corrected_blanks"].collect()} == {1: 8, 2: 4}
        assert {(r.order_id, r.movement_type, r.balance_after) for r in tables["correction_movements"].collect()} == {
            ("a", "CSV_RETURN", 8), ("c", "CSV_DEDUCTION", 4)}


def test_corrections_equal_a_walk_over_all_rows(spark, odd):
    imp = demand._import(spark, odd)
    times = {r.upload_id: r.uploaded_at for r in imp.fingerprints.where("NOT duplicate").collect()}
    last = {}
    for r in sorted(staged(imp.listed).collect(), key=lambda r: (times[r.upload_id], r.upload_id, r.row_no)):
        last[r.order_id] = r.status
    mapped = defaultdict(lambda: None, {(r.product, r.size): r.mapped_blank_id for r in demand.triage_unmapped(spark, odd).collect()
                                        if r.mapped_rows > 0})
    expected = set()
    for r in imp.demand().collect():
        if r.blank_id is not None and last[r.order_id] == "cancelled":
            expected.add((r.order_id, "return", r.blank_id, 1))
        if r.blank_id is None and last[r.order_id] != "cancelled" and mapped[r.product, r.size] is not None:
            expected.add((r.order_id, "late_deduction", mapped[r.product, r.size], -1))
    assert {tuple(r) for r in demand.demand_stock_corrections(spark, odd).collect()} == expected

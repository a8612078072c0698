"""Sheet imports, the unmatched queue and planning on hand-worked rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loomledger.operators import catalog, demand, forecast, stock_sheet_sync, title_model, triage
from loomledger.operators.sheet_import import SheetImport
from loomledger.sources.demand_sheets import parse_demand_sheets
from tests.builders import BLANKS, CELLS, MAPPINGS, RULES, T0, UPLOADS, blank, rule

GRID = "tab string, pulled_on date, row_no int, cells array<string>"
DAY1, DAY2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def catalog_tables(spark):
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "BLACK", "M", 10),
                                    blank(2, "WHITE Tee", "Tee", "WHITE", "M", 5)], BLANKS)
    mappings = spark.createDataFrame([("Moon Print", "x", "M", 2, T0)], MAPPINGS)
    rules = spark.createDataFrame([rule(1, "garment", 1, "Hoodie", "hoodie"), rule(2, "color", 1, "BLACK", "black")], RULES)
    return mappings, blanks, rules


@pytest.fixture(scope="module")
def cells(spark):
    head = ["Order ID", "Product Name", "Size", "Status"]
    return spark.createDataFrame([
        ("x", DAY1, 0, head), ("x", DAY1, 1, [" o1 ", "Moon Print", "M", "PAID"]), ("x", DAY1, 1, [" o1 ", "Moon Print", "M", "PAID"]),
        ("x", DAY1, 2, ["o2", "Keychain", "M", "Paid"]), ("x", DAY1, 3, ["o3", "Moon Print", "M", "Cancelled"]),
        ("x", DAY1, 4, ["", "Moon Print", "M", "Paid"]),
        ("y", DAY2, 0, ["Product", "Order Id"]), ("y", DAY2, 1, ["Moon Print", "o1"]), ("y", DAY2, 2, ["Keychain"]),
        ("z", DAY2, 0, ["Name", "Size"]), ("z", DAY2, 1, ["a", "M"]),
    ], GRID)


def test_columns_are_found_by_their_headers(cells):
    got = sorted(tuple(r) for r in parse_demand_sheets(cells).collect())
    assert got == [("x", DAY1, 1, "o1", "Moon Print", "M", "paid"), ("x", DAY1, 2, "o2", "Keychain", "M", "paid"),
                   ("y", DAY2, 1, "o1", "Moon Print", "", "paid")]


def test_sheet_import_counts_each_order_once(cells, catalog_tables):
    imp = SheetImport(cells, *catalog_tables)
    assert {r.order_id: r.blank_id for r in imp.demand().collect()} == {"o1": 2, "o2": None}
    got = {(r.tab, r.pulled_on): tuple(r)[2:] for r in imp.summary().collect()}
    assert got == {("x", DAY1): ("x_auto_2025-03-01", 4, 1, 1, 0), ("y", DAY2): ("y_auto_2025-03-02", 2, 0, 0, 1),
                   ("ALL", DAY1): (None, 4, 1, 1, 0), ("ALL", DAY2): (None, 2, 0, 0, 1)}
    assert {r.blank_id: r.current_stock for r in imp.closing_stock().collect()} == {1: 10, 2: 4}


def test_orders_of_earlier_imports_are_skipped(cells, catalog_tables):
    seen = parse_demand_sheets(cells.filter(F.col("pulled_on") < F.lit(DAY2)))
    imp = SheetImport(cells.filter(F.col("pulled_on") == F.lit(DAY2)), *catalog_tables, seen)
    assert imp.demand().isEmpty() and imp.rows.count() == 1


def test_repeated_files_and_pulls(spark, cells):
    uploads = spark.createDataFrame([(i, "demand", f"{i}.csv", T0 + dt.timedelta(hours=h), text)
                                     for i, h, text in ((1, 2, "a"), (2, 1, "a"), (3, 3, "b"))], UPLOADS)
    got = demand.dedupe_batches(uploads, cells).collect()
    assert {r.upload_id: r.duplicate for r in got if r.kind == "upload"} == {1: True, 2: False, 3: False}
    assert sorted((r.tab, r.duplicate) for r in got if r.kind == "sheet") == [("x", False), ("y", False), ("z", False)]


@pytest.fixture(scope="module")
def imported(spark, catalog_tables):
    text = ("Order ID,Product,Size,Status\na,Moon Print,M,Paid\nb,Black Hoodie,M,Paid\nc,Keychain,M,Paid\n"
            "d,Keychain,M,Paid\ne,Mug,L,Paid\n")
    return demand.DemandImport(spark.createDataFrame([(1, "demand", "a.csv", T0, text)], UPLOADS), *catalog_tables)


def test_matches_of_a_day_and_learned_mappings(imported):
    assert [tuple(r) for r in imported.match_rate_by_day().collect()] == [(T0.date(), 5, 1, 1, 0, 0, 3)]
    assert [(r.product, r.size, r.blank_id) for r in imported.learned_mappings().collect()] == [("Black Hoodie", "M", 1)]


def test_queue_lists_pairs_in_order(spark, imported, catalog_tables):
    page = '<meta property="og:image" content="https://a.example/mug.jpg">'
    pages = spark.createDataFrame([(1, "Mug", T0, 200, page)],
                                  "page_id bigint, product string, fetched_at timestamp_ntz, status_code int, html string")
    got = [tuple(r) for r in demand.unmapped_queue(imported.unmapped_rows(), catalog_tables[2], pages).collect()]
    assert got == [("Keychain", "M", 2, None, None, None), ("Mug", "L", 1, None, None, "https://a.example/mug.jpg")]


def test_the_first_effective_decision_counts(spark, imported, catalog_tables):
    events = spark.createDataFrame(
        [(1, "map", "Keychain", "M", 1), (2, "map", "Keychain", "M", 2), (3, "skip", "Mug", "L", None),
         (4, "map", "Mug", "L", 2), (5, "map", "Moon Print", "M", 1)],
        "seq bigint, event_type string, product string, size string, blank_id bigint")
    got = sorted(tuple(r) for r in triage.triage_unmapped(imported.unmapped_rows(), events, catalog_tables[0]).collect())
    assert got == [("Keychain", "M", 0, 2, 0, 1), ("Mug", "L", 0, 0, 1, 2)]
    rejected = triage.rejected_mappings(triage.decisions(events, catalog_tables[0])).collect()
    assert sorted(r.seq for r in rejected) == [2, 5]


def test_mappings_grouped_by_blank(spark, catalog_tables):
    more = spark.createDataFrame([("Sun Print", "x", "L", 2, T0), ("Moon Print", "x", "L", 2, T0)], MAPPINGS)
    row = catalog.mapping_groups(catalog_tables[0].unionByName(more), catalog_tables[1]).first()
    assert (row.group_key, row.mapping_count, row.size_count) == ("Tee - WHITE", 3, 2)
    assert [(p.product, p.sizes) for p in row.products] == [("Moon Print", ["L", "M"]), ("Sun Print", ["L"])]


def test_stock_sheet_sets_known_blanks_and_adds_others(spark):
    blanks = spark.createDataFrame([blank(1, "HOODIE - BLACK", "Hoodie", "BLACK", "S", 3),
                                    blank(2, "HOODIE - BLACK", "Hoodie", "BLACK", "M", 9),
                                    blank(3, "TEE - RED", "Tee", "RED", "M", 7)], BLANKS)
    sheet = spark.createDataFrame([("s", T0, 0, ["Garment", "Color", "S", "M"]), ("s", T0, 1, ["Hoodie", "BLACK", "3", "4"]),
                                   ("s", T0, 2, ["", "WHITE", "1", "2"])], CELLS)
    summary = stock_sheet_sync.stock_sheet_summary(sheet, blanks).first()
    assert tuple(summary) == ("s", 2, 4, 2, 1, 1)
    got = {(r.blank_name, r.size): (r.blank_id, r.current_stock) for r in
           stock_sheet_sync.sync_stock_sheet(sheet, blanks).collect()}
    assert got == {("HOODIE - BLACK", "S"): (1, 3), ("HOODIE - BLACK", "M"): (2, 4), ("TEE - RED", "M"): (3, 7),
                   ("HOODIE - WHITE", "S"): (None, 1), ("HOODIE - WHITE", "M"): (None, 2)}


def test_forecast_equals_a_day_by_day_loop(spark):
    units = {0: 3, 1: 0, 2: 1, 3: 0, 4: 2}
    rows = [(1, None, T0 + dt.timedelta(days=d)) for d, n in units.items() for _ in range(n)]
    fresh = spark.createDataFrame(rows, "blank_id bigint, order_date timestamp_ntz, uploaded_at timestamp_ntz")
    level = 3.0
    for n in units.values():
        level = 0.3 * n + 0.7 * level
    row = forecast.demand_forecast(fresh).first()
    assert (row.history_days, row.history_units, row.last_demand_day) == (5, 6, dt.date(2025, 3, 5))
    assert row.ewma_daily == pytest.approx(level) and row.mean_daily_28d == pytest.approx(6 / 5)
    assert row.forecast_7d == pytest.approx(7 * level)


def test_cover_and_reorder_quantity(spark, catalog_tables):
    used = spark.createDataFrame([(1, DAY1)] * 15, "blank_id bigint, movement_date date")
    closing = spark.createDataFrame([(1, 10), (2, 0)], "blank_id bigint, closing_stock bigint")
    got = {r.blank_id: (r.burn_rate, r.days_to_stockout, r.reorder_point, r.reorder_qty, r.status)
           for r in forecast.days_to_stockout(catalog_tables[1], used, closing).collect()}
    assert got == {1: (0.5, 20.0, 17.5, 8, "reorder"), 2: (0.0, 0.0, 0.0, 0, "out")}


def test_titles_held_out_from_learning_get_their_garment(spark):
    words = ["moon", "sun", "river", "stone", "cloud", "leaf", "wolf", "star", "wave", "fern"]
    kinds = {"Hoodie": "fleece", "Tee": "cotton", "Cap": "brim"}
    titles = [(f"{a} {b} {hint}", kind) for kind, hint in kinds.items() for a in words for b in words if a != b]
    df = spark.createDataFrame(titles, "title string, garment string").withColumn("held", F.crc32("title") % 4 == 0)
    model = title_model.fit_title_model(df.filter("NOT held").drop("held"))
    found = title_model.predict_garments(model, df.filter("held").select("title")).join(df, "title")
    assert found.filter("predicted_garment = garment").count() >= 0.95 * found.count() > 0

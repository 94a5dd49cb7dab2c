"""Sinks replace only their own date; plans keep the properties the run relies on at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewright.plans import queries
from pricewright.plans.weekly_run import run_pricing
from pricewright.sources import load_inputs
from pricewright import schemas
from pricewright.config import PRICE_BOOK_COLUMNS
from pricewright.operators.joins import gather_by_key, join_by_key
from pricewright.operators.price_books import widen_price_books
from pricewright.sources import (
    Publication,
    read_csv,
    read_dated,
    read_snapshot_csv,
    write_archive,
    write_reports,
    write_snapshot_csv,
)
from pricewright.sources.publishing import CSV
from tests import builders


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_partition_rerun_replaces_only_its_date(spark, scratch):
    a = spark.createDataFrame([("x", 1.0, 2.0, 3.0)], "sku string, pb_im_arc double, pb_ce_arc double, pb_xsln1_arc double")
    b = spark.createDataFrame([("y", 4.0, 5.0, 6.0)], a.schema)
    root = f"{scratch}/archive"
    write_archive(a, root, "2026-01-27")
    write_archive(b, root, "2026-02-03")
    write_archive(b, root, "2026-02-03")  # a rerun of the same week
    rows = sorted((r.sku, str(r.calc_date)) for r in read_dated(spark, root).collect())
    assert rows == [("x", "2026-01-27"), ("y", "2026-02-03")]


def test_consolidated_plan_has_no_python_or_cartesian_steps(spark, data_root):
    run = run_pricing(load_inputs(spark, f"{data_root}/sf0.001"))
    for df in (run.consolidated, run.reseller_summary):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_policy_pass_adds_no_shuffle(spark, data_root):
    run = run_pricing(load_inputs(spark, f"{data_root}/sf0.001"))
    detail = run.seasonal_detail
    # Only the protected-group lookup join may exchange data, and it is broadcast.
    text = plan_text(detail)
    assert "Exchange hashpartitioning" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = queries.price_book_dedupe(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters: [In(book" in text or "PushedFilters: [IsNotNull(sku), In(book" in text
    assert "ReadSchema: struct<book:string,sku:string,amount:double>" in text


def test_results_do_not_depend_on_partitioning(spark, data_root):
    inputs = load_inputs(spark, f"{data_root}/sf0.001")
    base = run_pricing(inputs).consolidated
    shuffled = run_pricing(inputs.replace(products=inputs.products.repartition(7),
                                          carryovers=inputs.carryovers.repartition(3))).consolidated
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_null_sku_rows_are_priced_but_never_match_lookups(spark):
    prods = builders.products(spark, {"sku": None}, {"sku": "S"})
    promos = builders.frame(spark, "promos", [{"sku": None, "max_disc_b2b": 0.3, "row_seq": 1}])
    run = run_pricing(builders.inputs(spark, products=prods, promos=promos))
    skus = sorted((r.sku or "") for r in run.summary("current").collect())
    assert skus == ["", "S"]
    assert run.summary("current").where(F.col("in_promo") == "Y").count() == 0


def test_publish_run_writes_dated_reports(spark, data_root, scratch):
    from pricewright.plans.reports import publish_run

    run = run_pricing(load_inputs(spark, f"{data_root}/sf0.001"))
    written = publish_run(run, scratch, fmt="csv")
    assert {"archive", "detail/current", "summary/all_prices", "upload/reseller"} <= set(written)
    summary = Publication(spark, f"{scratch}/reports", "csv").read("summary/current")
    assert summary.count() == run.summary("current").count() == written["summary/current"]
    # Floats are written with two decimals in CSV reports.
    values = [r.new_margin for r in summary.select("new_margin").limit(20).collect() if r.new_margin]
    assert all(len(v.split(".")[-1]) == 2 for v in values)


def test_ladder_rows_without_margin_leave_the_summary(spark):
    prods = builders.products(spark, {"sku": "ok", "season": "SS25"},
                              {"sku": "no-cost", "season": "SS25", "eur_cost_price": None},
                              {"sku": "no-cost-new", "season": "SS26", "eur_cost_price": None})
    run = run_pricing(builders.inputs(spark, products=prods))
    assert [r.sku for r in run.summary("last").collect()] == ["ok"]
    assert [r.sku for r in run.summary("new").collect()] == ["no-cost-new"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_margin_known_flag_matches_the_margin(spark, data_root, folder):
    detail = run_pricing(load_inputs(spark, f"{data_root}/{folder}")).seasonal_detail
    mismatched = detail.where(F.col("margin_known") != F.col("new_margin").isNotNull())
    assert mismatched.count() == 0
    assert detail.where(~F.col("margin_known")).count() == detail.where(F.col("new_margin").isNull()).count()


def test_margin_known_on_edge_rows(spark):
    rows = [
        {"sku": "no-im", "season": "SS25", "pb_im": None, "net_whs_value": -100.0, "available_qty": 0},
        {"sku": "zero-zero", "season": "AW23", "pb_im": 0.0, "eur_cost_price": 0.0, "net_whs_value": -5.0},
        {"sku": "no-md-edge", "season": "SS25", "season_group": "2. Seasonal no MD", "pb_im": None,
         "net_whs_value": -1000.0, "available_qty": 1},
        {"sku": "no-cost", "season": "AW23", "eur_cost_price": None},
        {"sku": "plain", "season": "SS25"},
    ]
    detail = run_pricing(builders.inputs(spark, products=builders.products(spark, *rows))).seasonal_detail
    got = {r.sku: (r.margin_known, r.new_margin is not None) for r in detail.collect()}
    assert all(known == has for known, has in got.values()), got
    assert not got["no-im"][0] and not got["zero-zero"][0]


def test_price_books_read_from_book_partitions(spark, data_root, scratch):
    from pricewright import schemas
    from pricewright.config import PRICE_BOOKS
    from pricewright.sources import read_price_books

    books = spark.read.schema(schemas.PRICE_BOOKS).parquet(f"{data_root}/sf0.001/price_books.parquet")
    books.write.partitionBy("book").parquet(f"{scratch}/books")
    df = read_price_books(spark, f"{scratch}/books")
    assert {r.book for r in df.select("book").distinct().collect()} == set(PRICE_BOOKS)
    assert df.count() == books.where(F.col("book").isin(*PRICE_BOOKS)).count()
    formatted = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [" in formatted and "PartitionFilters: []" not in formatted


def test_csv_export_is_read_by_header_not_position(spark, scratch):
    from pricewright import schemas
    from pricewright.sources import read_csv

    # Invented export with its columns in a different order than the declared schema.
    spark.createDataFrame([("0.5", "A-1", "3")], "max_disc_b2b string, sku string, row_seq string") \
        .write.option("header", True).csv(f"{scratch}/promos")
    row = read_csv(spark, f"{scratch}/promos", schemas.PROMOS).first()
    assert (row.sku, row.max_disc_b2b, row.row_seq, row.chameleon_flag) == ("A-1", 0.5, 3, None)


def test_command_line_run_publishes_everything(spark, data_root, scratch):
    from pricewright.__main__ import main

    written = main(["--tables", f"{data_root}/sf0.001", "--out", scratch, "--calc-date", "2026-02-03"])
    archive = read_dated(spark, f"{scratch}/archive")
    assert [str(r.calc_date) for r in archive.select("calc_date").distinct().collect()] == ["2026-02-03"]
    prices = Publication(spark, f"{scratch}/reports").read("summary/all_prices", ["calc_date=2026-02-03"])
    assert prices.count() == written["summary/all_prices"]
    assert prices.count() == archive.count() + prices.where(F.col("new_pb_IM") == 0).count()


def test_wide_price_table_is_aggregated_once_and_reused_by_the_join(spark, data_root):
    df = queries.reseller_summary(spark, f"{data_root}/sf0.001")
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    assert "partial_max" in text
    assert text.count("ReadSchema: struct<book:string,sku:string,amount:double>") == 1


def rows_out(plan, step):
    """Rows that the steps of an executed plan made whose text holds ``step``."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return rows_out(plan.executedPlan(), step)
    if plan.nodeName().endswith("QueryStage"):
        return rows_out(plan.plan(), step)
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("numOutputRows").value() if step in plan.simpleString(1000) else 0
    return own + sum(rows_out(p, step) for p in below)


# Made-up price-book rows: 18 for each of 200 SKUs.
BOOK_ROWS = [{"sku": f"S{i}", "book": book, "amount": float(i % 7 + n)}
             for n, (book, _) in enumerate(PRICE_BOOK_COLUMNS) for i in range(200)]


def wide_rows_held(df, step="partial_max(CASE WHEN (book"):
    """Wide price rows that the tasks of ``df`` held before they merged them; runs ``df``."""
    df.collect()
    return rows_out(df._jdf.queryExecution().executedPlan(), step)


def test_tasks_hold_one_wide_price_row_for_each_sku(spark):
    rows = BOOK_ROWS
    wide = widen_price_books(builders.frame(spark, "price_books", rows).repartition(12))
    held, found = wide_rows_held(wide), {r.sku: r for r in wide.collect()}
    assert len(found) == 200 and all(found[r["sku"]][dict(PRICE_BOOK_COLUMNS)[r["book"]]] == r["amount"] for r in rows)
    assert held == 200


def test_a_stream_holds_one_wide_price_row_for_each_sku(spark, scratch):
    from pricewright.streaming.keyed import read_stream, run_to_completion
    from pricewright.streaming.price_books import wide_book_table

    builders.frame(spark, "price_books", BOOK_ROWS).repartition(12).write.parquet(f"{scratch}/in")
    table, held = wide_book_table(f"{scratch}/wide"), []

    def watched(batch):
        held.append(wide_rows_held(out := widen_price_books(batch)))
        return out

    table.reduce_batch = watched
    run_to_completion(table.maintain(read_stream(spark, f"{scratch}/in", schemas.PRICE_BOOKS), f"{scratch}/checkpoint"))
    assert held == [200] and table.read(spark).count() == 200


def test_reading_a_streamed_table_holds_one_wide_price_row_for_each_sku(spark, scratch):
    from pricewright.streaming.price_books import wide_book_table

    table = wide_book_table(f"{scratch}/wide")
    for batch in range(3):
        table.write_batch(builders.frame(spark, "price_books", BOOK_ROWS), batch)
    assert wide_rows_held(table.read(spark), "partial_max(") == 200


@pytest.mark.parametrize("job", [
    "reseller_detail",
    "reseller_market_gaps",
    "reseller_prices_from_margin",
    "reseller_summary",
])
def test_reseller_jobs_hold_one_wide_price_row_for_each_sku(spark, monkeypatch, job):
    # Made-up catalogue rows for some of the SKUs.
    prices = [{"sku": f"S{i}", "pb_im": 100.0 + i, "eur_cost_price": 50.0, "season": "AW25"} for i in range(40)]
    tables = builders.inputs(spark, products=builders.products(spark, *prices),
                             carryovers=builders.carryovers(spark, {"sku": "S50", "season": "CO"}),
                             price_books=builders.frame(spark, "price_books", BOOK_ROWS).repartition(12))
    monkeypatch.setattr(queries, "load_inputs", lambda *_: tables)
    df = run_pricing(tables).reseller_detail if job == "reseller_detail" else getattr(queries, job)(spark, "")
    assert wide_rows_held(df) == 200


def test_a_sku_with_very_many_rows_is_spread_over_tasks(spark):
    # Made-up rows, all of one SKU.
    rows = spark.range(0, 400_000, 1, 16).selectExpr("'A' AS sku", "CAST(id AS string) AS other")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        tasks = gather_by_key(rows).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("count"), F.max("other")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 400_000


def test_rows_without_a_key_are_spread_over_the_join(spark):
    rows = spark.range(4000).selectExpr("IF(id % 2 = 0, NULL, CAST(id AS string)) AS sku", "id AS available_qty")
    lookup = spark.range(4000).selectExpr("CAST(id AS string) AS sku", "id AS n").hint("merge")
    joined = join_by_key(rows, lookup).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = joined.groupBy("task").agg(F.count("*").alias("rows"), F.count("n").alias("matched")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r.rows for r in found) == 4000 and sum(r.matched for r in found) == 2000
    assert len(found) == 8 and max(r.rows for r in found) < 1000


def test_dated_writes_replace_their_date_even_when_empty(spark, scratch):
    rows = spark.createDataFrame([("A", 1.0)], "sku string, price double")
    for write, read in ((lambda df, day: write_archive(df, f"{scratch}/t", day), lambda root: read_dated(spark, root)),
                        (lambda df, day: write_reports({"t": df}, f"{scratch}/r", day),
                         lambda root: Publication(spark, f"{scratch}/r").read("t"))):
        write(rows, "2026-01-06")
        write(rows, "2026-01-13")
        write(rows.limit(0), "2026-01-13")
        left = read(f"{scratch}/t").collect()
        assert [(r.sku, str(r.calc_date)) for r in left] == [("A", "2026-01-06")]


def test_a_failed_rerun_leaves_the_old_rows(spark, scratch):
    rows = spark.createDataFrame([("A", 1.0)], "sku string, price double")
    broken = rows.withColumn("price", F.raise_error(F.lit("made to fail")).cast("double"))
    for write, read in ((lambda df: write_archive(df, f"{scratch}/a", "2026-02-03"), lambda: read_dated(spark, f"{scratch}/a")),
                        (lambda df: write_reports({"x": rows.union(rows) if df is broken else rows, "y": df}, f"{scratch}/r"),
                         lambda: Publication(spark, f"{scratch}/r").read("x")),
                        (lambda df: write_snapshot_csv(df, f"{scratch}/c"), lambda: read_snapshot_csv(spark, f"{scratch}/c"))):
        write(rows)
        with pytest.raises(Exception, match="made to fail"):
            write(broken)
        assert [r[0] for r in read().collect()] == ["A"]


def test_publishing_again_replaces_the_date_in_one_folder(spark, data_root):
    from pricewright.plans.reports import publish_reports
    from pricewright.session import output_dir

    folder = f"{data_root}/sf0.001"
    first, second = (sorted(map(tuple, publish_reports(spark, folder).collect())) for _ in range(2))
    assert first == second and len(first) == 15
    reports = Publication(spark, f"{output_dir(spark, 'published', folder)}/reports")
    assert list(reports.versions()) == ["calc_date=2026-02-03"]
    assert ("summary", "ALL", reports.read("summary/all_prices").count()) in first


def test_csv_keeps_every_value(spark, scratch):
    rows = [('Coat "Lux", red', "a\nb", "back\\slash"), ('"', ",", "x"), (" lead and trail ", "\ttab\t", "\r\n and \r"),
            ("NA", "null", "#1"), ("Größe", "外套", "'"), (None, "\\", '\\"'), (" ", "\"\"", None)]
    frame = spark.createDataFrame(rows, "brand string, season string, subcat string")
    write_snapshot_csv(frame, f"{scratch}/c")
    assert sorted(map(tuple, read_snapshot_csv(spark, f"{scratch}/c").collect()), key=str) == sorted(rows, key=str)
    write_snapshot_csv(spark.createDataFrame([("", "a", "b")], frame.schema), f"{scratch}/c")
    assert [tuple(r) for r in read_snapshot_csv(spark, f"{scratch}/c").collect()] == [(None, "a", "b")]


def test_csv_numbers_are_exact_and_bad_ones_fail(spark, scratch):
    # Made-up exports: one in another column order, one with a number that is none.
    numbers = [("a", 0.1 + 0.2, 2 ** 60), ("b", -1e-300, -1), ("c", None, None)]
    spark.createDataFrame(numbers, "sku string, max_disc_b2b double, row_seq long").select("row_seq", "sku", "max_disc_b2b") \
        .write.options(**CSV).csv(f"{scratch}/good")
    got = read_csv(spark, f"{scratch}/good", schemas.PROMOS).select("sku", "max_disc_b2b", "row_seq").collect()
    assert sorted(map(tuple, got)) == sorted(numbers)
    spark.createDataFrame([("a", "1,5")], "sku string, max_disc_b2b string").write.options(**CSV).csv(f"{scratch}/bad")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="max_disc_b2b holds no double: 1,5"):
                read_csv(spark, f"{scratch}/bad", schemas.PROMOS).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_plain_csv_files_are_split_over_tasks(spark, scratch):
    rows = spark.range(20_000).selectExpr("CAST(id AS string) AS sku", "id AS row_seq")
    rows.coalesce(1).write.options(**CSV).csv(f"{scratch}/big")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        split, whole = (read_csv(spark, f"{scratch}/big", schemas.PROMOS, multi_line=m) for m in (False, True))
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert split.agg(F.count("*"), F.sum("row_seq")).first() == whole.agg(F.count("*"), F.sum("row_seq")).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_price_books_in_buckets_are_joined_without_a_shuffle(spark, data_root):
    import uuid

    from pricewright.sources.buckets import store_by_sku

    inputs = load_inputs(spark, f"{data_root}/sf0.001")
    table = f"price_books_{uuid.uuid4().hex}"
    stored = store_by_sku(inputs.price_books, table, 8)
    assert stored.exceptAll(inputs.price_books).count() == 0 and stored.count() == inputs.price_books.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = run_pricing(inputs.replace(price_books=stored)).reseller_summary
        lines = plan_text(summary).splitlines()
        at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        above, level = [], depth(lines[at])
        for line in reversed(lines[:at]):
            if depth(line) < level:
                above.append(line.lstrip(" :+-"))
                level = depth(line)
        join = next(i for i, line in enumerate(above) if "SortMergeJoin" in line)
        assert any("HashAggregate" in line for line in above[:join])
        assert not any("Exchange" in line for line in above[:join])
        plain = run_pricing(inputs).reseller_summary
        assert summary.exceptAll(plain).count() == 0 and plain.exceptAll(summary).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", ["reseller_summary", "reseller_prices_from_margin", "archive_ratchet", "current_season_prices"])
def test_no_task_gets_all_rows_without_a_sku(spark, monkeypatch, job):
    """Each caller's join on SKU deals rows without one over all tasks."""
    from pricewright.operators import joins, policies, price_books, promos, resellers
    from pricewright.plans import queries

    seen = []

    def watched(df, lookup, key="sku", how="left"):
        out = joins.join_by_key(df, lookup.hint("merge"), key, how)
        # Reads the lookup's columns too, or Spark leaves out the join.
        seen.append(out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max(F.hash(*out.columns))))
        return out

    for module in (policies, price_books, promos, resellers):
        monkeypatch.setattr(module, "join_by_key", watched)
    from pricewright.operators import channels
    monkeypatch.setattr(channels, "join_by_key", watched)
    # Made-up catalogues in which no row has a SKU.
    prices = [{"sku": None, "pb_im": 100.0 + i, "eur_cost_price": 50.0 + i / 7, "season": "AW25"} for i in range(800)]
    tables = builders.inputs(spark, products=builders.products(spark, *prices), carryovers=builders.carryovers(
        spark, *[p | {"season": "CO"} for p in prices]), **{name: builders.frame(spark, name, [row]) for name, row in {
            "promos": {"sku": "A", "row_seq": 1}, "promo_exclusions": {"sku": "A"},
            "price_books": {"sku": "A", "book": "09ROW1", "amount": 1.0},
            "price_archive": {"sku": "A", "pb_im_arc": 1.0, "calc_date": dt.date(2026, 1, 27)}}.items()})
    monkeypatch.setattr(queries, "load_inputs", lambda *_: tables)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        getattr(queries, job)(spark, "")
        assert seen
        for counts in seen:
            found = [r["count"] for r in counts.collect()]
            assert len(found) == 8 and max(found) < sum(found) / 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

"""Streams give the batch result for any split into files, survive restarts and replays."""

import os

from pyspark.sql import functions as F

from pricewright import schemas
from pricewright.operators.price_books import dedupe_price_book, widen_price_books
from pricewright.operators.promos import first_promo_discount
from pricewright.streaming.catalogue import start_intake
from pricewright.streaming.keyed import read_stream, run_to_completion
from pricewright.streaming.price_books import deduped_book_table, wide_book_table
from pricewright.streaming.promos import first_discount_table
from pricewright.config import RunConfig
from pricewright.operators.catalog import catalogue_intake
from tests import builders


def same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def split_into_files(df, folder, parts, key="_part"):
    """Write ``df`` as ``parts`` separate Parquet files in ``folder``, shuffled across them."""
    tagged = df.withColumn(key, (F.abs(F.hash(*df.columns)) % parts).cast("int"))
    for i in range(parts):
        (tagged.where(F.col(key) == i).drop(key).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_tmp{i}"))
        src = f"{folder}/_tmp{i}"
        part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
        os.rename(f"{src}/{part}", f"{folder}/rows-{i:03d}.parquet")


def test_price_book_stream_with_restart_and_replay(spark, data_root, scratch):
    books = spark.read.schema(schemas.PRICE_BOOKS).parquet(f"{data_root}/sf0.001/price_books.parquet")
    incoming = f"{scratch}/incoming"
    split_into_files(books, f"{scratch}/all", 6)
    os.makedirs(incoming)
    files = sorted(os.listdir(f"{scratch}/all"))
    files = [f for f in files if f.endswith(".parquet")]
    table = deduped_book_table(f"{scratch}/deduped")
    wide = wide_book_table(f"{scratch}/wide")
    # First half arrives, the streams run and stop.
    for f in files[:3]:
        os.rename(f"{scratch}/all/{f}", f"{incoming}/{f}")
    for t, name in ((table, "d"), (wide, "w")):
        run_to_completion(t.maintain(read_stream(spark, incoming, schemas.PRICE_BOOKS,
                                                 max_files_per_trigger=1), f"{scratch}/ck-{name}"))
    # The rest arrives; the streams restart from their checkpoints.
    for f in files[3:]:
        os.rename(f"{scratch}/all/{f}", f"{incoming}/{f}")
    for t, name in ((table, "d"), (wide, "w")):
        run_to_completion(t.maintain(read_stream(spark, incoming, schemas.PRICE_BOOKS,
                                                 max_files_per_trigger=2), f"{scratch}/ck-{name}"))
    everything = spark.read.schema(schemas.PRICE_BOOKS).parquet(incoming)
    assert same(table.read(spark), dedupe_price_book(everything))
    assert same(wide.read(spark), widen_price_books(everything))
    # Replaying a batch (as after a failure between write and commit) changes nothing.
    table.write_batch(everything.limit(50), 99)
    once = table.read(spark)
    once_rows = once.collect()
    table.write_batch(everything.limit(50), 99)
    assert same(table.read(spark), spark.createDataFrame(once_rows, once.schema))
    assert same(table.read(spark), dedupe_price_book(everything))


def test_late_promo_row_with_smaller_sequence_replaces_first(spark, scratch):
    # Invented promotion rows arriving out of load order.
    early = builders.frame(spark, "promos", [{"sku": "A", "max_disc_b2b": 0.3, "row_seq": 5},
                                             {"sku": None, "max_disc_b2b": 0.9, "row_seq": 6}])
    late = builders.frame(spark, "promos", [{"sku": "A", "max_disc_b2b": None, "row_seq": 2},
                                            {"sku": "B", "max_disc_b2b": 0.0, "row_seq": 7}])
    table = first_discount_table(f"{scratch}/first")
    table.write_batch(early, 0)
    table.write_batch(late, 1)
    got = {r.sku: (r.first_row_seq, r.max_disc_b2b) for r in table.read(spark).collect()}
    assert got == {"A": (2, None), "B": (7, 0.0)}
    assert same(table.read(spark), first_promo_discount(early.unionByName(late)))


def test_catalogue_stream_quarantines_bad_dates(spark, scratch):
    # Invented export rows, one with a malformed publishing date.
    rows = builders.products(spark, {"sku": "good"}, {"sku": "bad", "publishing_date": "2025-02-30"},
                             {"sku": "young", "publishing_date": "2026-02-01"}, {"sku": "good"})
    split_into_files(rows, f"{scratch}/in", 2)
    source = read_stream(spark, f"{scratch}/in", schemas.PRODUCTS, max_files_per_trigger=1)
    for q in start_intake(source, RunConfig(), f"{scratch}/intake", f"{scratch}/quarantine", f"{scratch}/ck"):
        run_to_completion(q)
    # A restart with no new files writes nothing twice.
    source = read_stream(spark, f"{scratch}/in", schemas.PRODUCTS, max_files_per_trigger=1)
    for q in start_intake(source, RunConfig(), f"{scratch}/intake", f"{scratch}/quarantine", f"{scratch}/ck"):
        run_to_completion(q)
    kept = sorted(r.sku for r in spark.read.parquet(f"{scratch}/intake").collect())
    assert kept == ["good", "good"]
    assert [r.sku for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["bad"]
    good = rows.where(F.col("sku") != "bad")
    assert catalogue_intake(good, RunConfig()).count() == 2


def test_compaction_keeps_the_table(spark, data_root, scratch):
    books = spark.read.schema(schemas.PRICE_BOOKS).parquet(f"{data_root}/sf0.001/price_books.parquet")
    first, second = books.randomSplit([0.5, 0.5], seed=7)
    table = deduped_book_table(f"{scratch}/deduped")
    assert table.read(spark).count() == 0
    table.write_batch(first, 0)
    assert table.compact(spark) == 0
    table.write_batch(second, 1)
    assert same(table.read(spark), dedupe_price_book(books))
    assert table.compact(spark) == 1
    table.write_batch(first, 2)  # a repeat of earlier rows changes nothing
    assert same(table.read(spark), dedupe_price_book(books))


def test_registered_streams_read_folders_and_files_and_resume(spark, data_root, scratch):
    from pricewright.plans import queries
    from pricewright.streaming import jobs

    rows = spark.read.parquet(f"{data_root}/sf0.001/price_books.parquet")
    rows.repartition(5).write.parquet(f"{scratch}/in/price_books.parquet")
    count = lambda: jobs.price_book_stream_dedupe(spark, f"{scratch}/in").count()
    want = queries.price_book_dedupe(spark, f"{data_root}/sf0.001").count()
    assert want == jobs.price_book_stream_dedupe(spark, f"{data_root}/sf0.001").count() == count() == count()
    rows.limit(1).selectExpr("'09ROW1' AS book", "'new-sku' AS sku", "1.5D AS amount", "currency", "brand", "updated_at") \
        .write.mode("append").parquet(f"{scratch}/in/price_books.parquet")
    assert count() == want + 1


def test_a_base_without_its_commit_is_ignored(spark, scratch):
    from pricewright.streaming.price_books import DEDUPED_SCHEMA, deduped_book_table

    table = deduped_book_table(f"{scratch}/t")
    for batch in range(3):
        spark.createDataFrame([("09ROW1", f"s{batch}", 1.0)], DEDUPED_SCHEMA).write.parquet(f"{scratch}/t/batch_id={batch}")
    spark.createDataFrame([], DEDUPED_SCHEMA).write.parquet(f"{scratch}/t/_base/upto=2")
    assert table.read(spark).count() == 3
    table.compact_if_due(spark, every=3)
    assert table._latest_base(spark) == 2 and table.read(spark).count() == 3


def test_registered_streams_start_anew_after_their_table_was_replaced(spark, data_root, scratch):
    from pricewright.plans import queries
    from pricewright.streaming import jobs

    rows = spark.read.parquet(f"{data_root}/sf0.001/price_books.parquet")
    sides = rows.where("sku < '0100'"), rows.where("sku >= '0100'").limit(500)
    for turn, side in enumerate((*sides, sides[0])):
        for name, parts in (("folder", 3), ("file", 1)):
            target = f"{scratch}/{name}/price_books.parquet"
            written = f"{scratch}/new-{name}-{turn}"
            side.repartition(parts).write.parquet(written)
            os.makedirs(f"{scratch}/{name}", exist_ok=True)
            if os.path.exists(target):
                os.rename(target, f"{scratch}/old-{name}-{turn}")
            if name == "file":
                written = next(f"{written}/{f}" for f in os.listdir(written) if f.endswith(".parquet"))
            os.rename(written, target)
            got = jobs.price_book_stream_dedupe(spark, f"{scratch}/{name}")
            assert same(got, queries.price_book_dedupe(spark, f"{scratch}/{name}"))

"""Structured Streaming versions of the run's intake and price-book maintenance.

Keyed results (deduplicated price books, the wide price table, first promotion discounts) are
kept as merge-on-read tables: each micro-batch is reduced by key and written as its own delta
partition, replaced whole if the batch is replayed after a failure, and readers reduce the
deltas by key. The reductions (max, earliest row) are associative, so arrival order and batch
split never change the result, and a replayed batch cannot double-apply. Appends (catalogue
intake, quarantine) use the file sink, whose commit log makes each row land exactly once.
"""

"""Token totals by source, language and tokenizer version, kept up to date from signed changes.

A change is a document's image with a sign: +1 for a document that came in, -1 for one that went.
A revised document is both: its old image with -1 and its new one with +1. Each batch of changes is
summed into a few signed rows and committed under its own id; the totals are the sums over all
committed batches. Committing a batch again replaces its rows, so a replay changes nothing. From time
to time the batches so far are folded into one, so that reading the totals doesn't take longer and longer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricewright.llm.tokens import VOCABULARY, vocabulary_path, with_token_counts
from pricewright.sources.publishing import Publication

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, docs long, tokens long"


def signed_totals(changes: DataFrame, path: str, tokenizer: str = VOCABULARY) -> DataFrame:
    """Sum one batch of changes (``sign``, ``source``, ``lang``, ``text``) by source and language.

    A NULL sign counts as +1 and a NULL text as a document without tokens; NULL sources and
    languages are groups of their own. A frequent source is summed in each task before the shuffle.
    """
    counted = with_token_counts(changes.select("sign", "source", "lang", "text"), path)
    sign = F.coalesce(F.col("sign").cast("long"), F.lit(1))
    return (counted.withColumn("tokenizer", F.lit(tokenizer)).groupBy(*KEYS)
            .agg(F.sum(sign).alias("docs"), F.sum(sign * F.col("n_tokens")).alias("tokens")))


@dataclass(frozen=True)
class TokenTotals:
    """The totals kept in one folder: the sums of each batch, and of all batches folded so far."""

    spark: SparkSession
    root: str

    def _batches(self) -> Publication:
        return Publication(self.spark, f"{self.root}/batches")

    def _folded(self) -> tuple[DataFrame, set[int]]:
        """The sums of the folded batches, and which these are. One table holds both, so they always agree."""
        folded = Publication(self.spark, f"{self.root}/folded")
        if not folded.versions():
            return self.spark.createDataFrame([], DELTA_SCHEMA), set()
        rows = folded.read(schema=f"{DELTA_SCHEMA}, batch long")
        ids = {r.batch for r in rows.where("batch IS NOT NULL").select("batch").collect()}
        return rows.where("batch IS NULL").drop("batch"), ids

    def _sums(self) -> tuple[DataFrame, set[int]]:
        """Totals over all committed batches, and which these are."""
        rows, folded = self._folded()
        new = {part: int(part.removeprefix("batch=")) for part in self._batches().versions()}
        new = {part: batch for part, batch in new.items() if batch not in folded}
        if new:
            rows = rows.unionByName(self._batches().read(parts=list(new), schema=DELTA_SCHEMA).drop("batch"))
        sums = rows.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        return sums.where((F.col("docs") != 0) | (F.col("tokens") != 0)), folded | set(new.values())

    def commit(self, batch_id: int, changes: DataFrame, path: str | None = None,
               tokenizer: str = VOCABULARY) -> None:
        """Commit the changes of batch ``batch_id``, or replace what it committed before.

        If the job fails, the totals stay as they were. A folded batch is final: committing it again does nothing.
        """
        if batch_id not in self._folded()[1]:
            deltas = signed_totals(changes, path or vocabulary_path(tokenizer), tokenizer)
            self._batches().publish({"": deltas}, f"batch={int(batch_id)}")

    def fold(self) -> None:
        """Sum up all batches committed so far, so that later reads start from one small table."""
        sums, batches = self._sums()
        ids = self.spark.createDataFrame([(batch,) for batch in sorted(batches)], "batch long")
        Publication(self.spark, f"{self.root}/folded").publish({"": sums.unionByName(ids, allowMissingColumns=True)})

    def totals(self) -> DataFrame:
        """Documents and tokens of each group; groups whose documents have all gone are left out."""
        return self._sums()[0]

"""An append-only pool of validation loans held out from training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions.draws import uniform
from riskloom.operators.joins import semi_join
from riskloom.sources.tables import VersionedTable


@dataclass(frozen=True)
class ValidationPool:
    """A fixed `share` of all loans, sampled by id so a redelivered loan stays in the same split."""

    table: VersionedTable
    share: float
    seed: int

    def holds(self) -> Column:
        """Return a predicate that is true for loans assigned to the pool."""
        return (
            uniform(self.seed, "validation pool", col("id").cast("bigint")) < self.share
        )

    def add(self, loans: DataFrame, tag: str) -> None:
        """Append the loans that are assigned to the pool."""
        self.table.append(loans.filter(self.holds()), tag)
        self.table.compact()

    def apart_from(self, train: DataFrame) -> DataFrame:
        """Read the pool, excluding loans that entered the training set from another source."""
        pool = self.table.read()
        leaked_ids = semi_join(
            train.select("id").filter(self.holds()), pool.select("id").distinct()
        )
        return pool.join(leaked_ids, "id", "left_anti")

"""Count and sum aggregates that are maintained incrementally from changed rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col

from dishlake.functions.expressions import present
from dishlake.functions.measures import null_to_zero
from dishlake.schema import Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of additive measures, grouped by the ``group`` columns.

    ``contribution`` returns the expressions that derive the grouping keys and measures from a
    detail row. Rows with a null grouping key are excluded. The first measure must be the row
    count; a group is deleted when it reaches 0.
    """

    table: Table
    group: list[str]
    contribution: Callable[[], dict[str, Column]]

    @property
    def totals(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.group]

    def of(self, detail_df: DataFrame) -> DataFrame:
        return self._added_up(self._contributions(detail_df))

    def difference(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return each changed group's delta when detail rows ``before`` are replaced by ``after``."""
        retractions = self._contributions(before).withColumns(
            {n: -col(n) for n in self.totals}
        )
        deltas = self._added_up(self._contributions(after).unionByName(retractions))
        return deltas.filter(
            array_max(array(*(col(name) != 0 for name in self.totals)))
        )

    def updated(self, stored: DataFrame, deltas: DataFrame) -> DataFrame:
        return self._added_up(stored.unionByName(deltas)).filter(
            col(self.totals[0]) > 0
        )

    def _contributions(self, detail_df: DataFrame) -> DataFrame:
        contributions = self.table.conform(detail_df.withColumns(self.contribution()))
        return contributions.filter(present(*self.group))

    def _added_up(self, df: DataFrame) -> DataFrame:
        sums = (null_to_zero(F.sum(name)).alias(name) for name in self.totals)
        return self.table.conform(df.groupBy(*self.group).agg(*sums))

"""Reports over decoded messages: the four live reports and custom SQL reports.

Reports include every message, even unreadable ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from primaledger.functions.money import EXACT_DECIMALS, round_money
from primaledger.operators import summaries
from primaledger.operators.ranking import Order, order_by_measure_desc
from primaledger.schema import MESSAGE_FIELDS

SummaryFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report whose per-batch partial aggregates can be merged."""

    name: str
    keys: tuple[str, ...]
    summarise: SummaryFunction
    add: SummaryFunction
    ranked_by: str | None = None
    rounded: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The message fields that must be decoded for the report."""
        return (*self.keys, "amount")

    def shown(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from one or more batches for display, sorting if ranked."""
        report_df = self.add_up(partials).drop(*summaries.PARTIAL_AGG_COLUMNS)
        return report_df.orderBy(*self.order()) if self.ranked_by else report_df

    def of(self, messages: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Aggregate messages, grouping by `extra_keys` and the report's keys."""
        return self._round(self.summarise(messages, [*extra_keys, *self.keys]))

    def add_up(self, partials: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Merge the per-batch results of `of` into the result for all those batches combined."""
        return self._round(self.add(partials, [*extra_keys, *self.keys]))

    def order(self) -> Order:
        return order_by_measure_desc(
            F.round(self.ranked_by, EXACT_DECIMALS), *self.keys
        )

    def _round(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: round_money(col(name)) for name in self.rounded})


@dataclass(frozen=True)
class SqlReport:
    """A report that runs a SQL `statement` on each batch, exposed as the temporary view `view`."""

    name: str
    view: str
    statement: str
    fields: tuple[str, ...] = MESSAGE_FIELDS

    def __call__(self, messages: DataFrame) -> DataFrame:
        unused_fields = [name for name in MESSAGE_FIELDS if name not in self.fields]
        # A micro-batch has its own session, and the view is only visible in that session.
        messages.drop(*unused_fields).createOrReplaceTempView(self.view)
        return messages.sparkSession.sql(self.statement)


BatchReport = Report | SqlReport

PAYMENT_COUNTS = Report(
    "payment_method",
    ("payment_method",),
    summaries.count_by,
    summaries.add_counts,
    ranked_by="n",
)
INSURER_AMOUNTS = Report(
    "insurer",
    ("insurer",),
    summaries.amounts_by,
    summaries.add_amounts,
    ranked_by="total",
    rounded=("mean",),
)
ADVISOR_ACTIVITY = Report(
    "advisor", ("advisor",), summaries.count_by, summaries.add_counts, ranked_by="n"
)
AMOUNT_STATS = Report(
    "amount",
    (),
    summaries.amount_stats_by,
    summaries.add_amount_stats,
    rounded=("total", "mean", "minimum", "maximum"),
)
LIVE_REPORTS = (PAYMENT_COUNTS, INSURER_AMOUNTS, ADVISOR_ACTIVITY, AMOUNT_STATS)

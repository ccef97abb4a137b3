"""The two driver loops used by the iterative operators.

Both operate on a state table with a boolean ``open`` column and run until no row is open, with no iteration
limit. The number of open rows is the only information they use about the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hopweave.frames import union_all
from hopweave.sources.scratch import ScratchTable

Step = Callable[[DataFrame], DataFrame]

# Maximum number of steps chained into one Spark job; longer plans take longer to optimize than to run.
MAX_STRIDE = 8
# Maximum number of scratch tables read by one plan before they are compacted into one.
MAX_PARTS = 16


def fixpoint(initial_state: ScratchTable, step: Step) -> DataFrame:
    """Replace the entire state with ``step(state)`` until no row is open.

    ``initial_state`` must count its open rows. It is consumed: each state is discarded once the next is written.
    """
    state = initial_state
    while state.count:
        previous = state
        state = ScratchTable(step(state.rows), counting="open")
        previous.discard()
    return state.rows.drop("open")


class PartialResults:
    """Accumulates the scratch tables written by a loop and exposes the rows matching the SQL filter ``keeping``."""

    def __init__(self, keeping: str = "true") -> None:
        self._keeping = keeping
        self._tables: list[ScratchTable] = []

    def add(self, table: ScratchTable) -> ScratchTable:
        """Take ownership of ``table``. It stays readable until the next is added; older tables may be compacted."""
        if len(self._tables) >= MAX_PARTS:
            self.merge()
        self._tables.append(table)
        return table

    def rows(self) -> DataFrame:
        """Return the accumulated rows. The result is valid until the next table is added."""
        return union_all(table.rows for table in self._tables).filter(self._keeping)

    def merge(self) -> DataFrame:
        """Compact the accumulated rows into one table, discard the old tables and return the rows."""
        if len(self._tables) > 1:
            old_tables, self._tables = self._tables, [ScratchTable(self.rows())]
            for table in old_tables:
                table.discard()
        return self.rows()


def iterate_until_closed(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is open, and return all closed rows.

    ``step`` must read its input once and pass closed rows through. Closed rows are removed from the working set
    after each job. The frontier usually shrinks, so later jobs chain more steps.
    """
    results = PartialResults(keeping="NOT open")
    stride = 2
    while True:
        for _ in range(stride):
            state = step(state)
        table = results.add(ScratchTable(state, counting="open"))
        if not table.count:
            return results.merge().drop("open")
        state = table.rows.filter("open")
        stride = min(2 * stride, MAX_STRIDE)

"""Where faulty topic messages wait until a repair leaves no fault in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.incidents import MESSAGE_KEYS
from blotter.operators.repair import REPAIRED_COLUMNS, repair_messages
from blotter.sinks.result_tables import RowTable

FAULTY_COLUMNS = "partition int, offset long, value string, faults array<string>"


class Quarantine:
    """Faulty messages as they came, and the incidents made from those that were repaired.

    Both tables only grow. A message waits as long as no repaired incident has its partition and offset.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.messages = RowTable(spark, f"{path.rstrip('/')}/messages", FAULTY_COLUMNS)
        self.repaired = RowTable(spark, f"{path.rstrip('/')}/repaired", REPAIRED_COLUMNS)

    def add(self, faulty: DataFrame, batch_id: int) -> bool:
        """Keep a batch of faulty messages, once per batch id."""
        return self.messages.deliver(faulty, batch_id)

    def waiting(self) -> DataFrame:
        return self.messages.read().join(self.repaired.read().select(*MESSAGE_KEYS), MESSAGE_KEYS, "left_anti")

    def repair(self, dimension: DataFrame) -> bool:
        """Move waiting messages that can be repaired fully to the repaired incidents; False if there were none.

        Of two repairs at once, one is kept whole; what only the other repaired goes on waiting.
        """
        whole = repair_messages(self.waiting(), dimension).where(F.size("faults") == 0)
        if whole.isEmpty():
            return False
        return self.repaired.deliver(whole, self.repaired.next_batch())

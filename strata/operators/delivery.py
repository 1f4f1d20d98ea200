"""Handing rows to a receiver outside Spark, each exactly once.

Rows are cut into named batches once, and the cut is kept, so every run and every retried
task hands over the same rows under the same name. Before a batch goes out, its task asks
the receiver whether it holds that name: an acknowledgement that got lost, a retried task
or a restarted job then repeats nothing. Finished batches are also recorded beside the
cut, which saves later runs from asking again.
"""

from __future__ import annotations

from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import dense_index
from strata.session import read_if_written

BATCH_ROWS = 10_000


class Receiver(Protocol):
    """What a receiver must be able to do. It is sent to the executors, so it must pickle."""

    def holds(self, batch: str) -> bool:
        """Whether the batch of this name has been taken."""

    def take(self, batch: str, rows: pa.Table) -> None:
        """Take a batch whole or not at all; refuse a name that is held already."""


def cut_batches(rows: DataFrame, folder: str, key: str, batch_rows: int = BATCH_ROWS) -> None:
    """Cut ``rows`` into batches in order of ``key``, a unique column, and keep the cut in ``folder``.

    Nothing is done where ``folder`` holds a cut already, so a restarted job goes on with it.
    """
    if read_if_written(rows.sparkSession, f"{folder}/batches") is None:
        placed = dense_index(rows, [key], "delivery_place")
        batch = F.floor(F.col("delivery_place") / batch_rows).alias("delivery_batch")
        placed.select(batch, *rows.columns).write.mode("append").parquet(f"{folder}/batches")


def deliver(spark: SparkSession, folder: str, receiver: Receiver, attempts: int = 3) -> int:
    """Hand over all batches of ``folder`` that the receiver lacks; returns how many were open.

    A failing ``take`` is tried again within its task, and after ``attempts`` failures the
    task fails. The next run then goes on where this one stopped.
    """
    batches, finished = spark.read.parquet(f"{folder}/batches"), read_if_written(spark, f"{folder}/finished")
    if finished is not None:
        batches = batches.join(finished, "delivery_batch", "left_anti")

    def hand_over(key: tuple, rows: pa.Table) -> pa.Table:
        name = f"{key[0].as_py():012d}"
        for left in reversed(range(attempts)):
            if receiver.holds(name):
                break
            try:
                receiver.take(name, rows.drop_columns("delivery_batch"))
                break
            except Exception:
                if not left and not receiver.holds(name):
                    raise
        return pa.table({"delivery_batch": [key[0].as_py()]})

    done = batches.groupBy("delivery_batch").applyInArrow(hand_over, "delivery_batch long")
    done.write.mode("append").parquet(f"{folder}/finished")
    after = spark.read.parquet(f"{folder}/finished").count()
    return after - (0 if finished is None else finished.count())

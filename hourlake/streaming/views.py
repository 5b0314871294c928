"""Incremental materialized views that match a batch query over a stream's full history.

Rows may arrive for any past day, so there is no watermark and executor state could never be
evicted. State is stored in a log table instead. Each micro-batch is appended to the log, and only
the days it affects are recomputed and replaced in the published table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hourlake.feeds import SITE_KEYS
from hourlake.functions.reshape import union_all
from hourlake.operators.days import DaySet
from hourlake.plans.steps import run_concurrently
from hourlake.sources.day_table import BatchLog, DayTable, expand_partitions
from hourlake.sources.lake import Lake
from hourlake.sources.table import create_empty_df
from hourlake.sources.workspace import ScratchDir
from hourlake.streaming.run import run_foreach_batch


@dataclass(frozen=True)
class DailyView:
    """A materialized view of ``derive(fold(all rows so far))``, stored at ``gold/<name>``.

    ``fold`` may deduplicate or pre-aggregate rows, and must give the same result whether or not it
    was already applied to parts of its input. It runs on each batch before the batch is logged.

    Each output day, by ``output_time``, may depend only on rows with the same ``keys`` whose
    ``input_time`` is between ``looks_back`` days before and ``looks_ahead`` days after it.
    """

    name: str
    derive: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    keys: Sequence[str] = SITE_KEYS
    input_time: str = "time"
    output_time: str = "time"
    looks_back: int = 0
    looks_ahead: int = 0

    table_type = DayTable

    def maintain(self, stream_df: DataFrame, lake: Lake) -> DayTable:
        """Update the table from the stream's available rows. Replaying a batch is idempotent."""
        spark = lake.spark
        empty_log_df = self.fold(create_empty_df(spark, stream_df.schema))
        log_path = lake.silver(f"{self.name}_log")
        path = lake.gold(self.name)
        output_schema = self.derive(empty_log_df).schema
        log = BatchLog(
            spark,
            log_path,
            empty_log_df.schema,
            lake.buckets,
            self.input_time,
            self.keys,
        )
        table = self.table_type(
            spark, path, output_schema, lake.buckets, self.output_time, self.keys
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_to_log = partial(log.append, self.fold(batch_df), batch_id)
            if not table.is_built:
                append_to_log()
                table.overwrite(self.derive(self.fold(log.read())))
                return
            recovery_partitions = expand_partitions(
                table.unfinished, self.looks_back, self.looks_ahead
            )
            recovery_df = log.read_cells(recovery_partitions)
            days = DaySet.of(
                union_all([batch_df, recovery_df]), self.keys, self.input_time
            )
            with ScratchDir(spark) as scratch:
                changed_days_df, _ = run_concurrently(
                    spark, partial(scratch.save, days.frame), append_to_log
                )
                self.update(table, log, DaySet(changed_days_df), scratch)

        run_foreach_batch(stream_df, lake.checkpoint(log.path), process_batch)
        return table

    def update(
        self, table: DayTable, log: BatchLog, changed_days: DaySet, scratch: ScratchDir
    ) -> None:
        """Recompute and replace the output days that depend on ``changed_days`` in the log."""
        affected_days = changed_days.spread(
            before=self.looks_ahead, after=self.looks_back
        )
        input_days = affected_days.spread(
            before=self.looks_back, after=self.looks_ahead
        )
        derived_df = self.derive(self.fold(log.read_days(input_days)))
        table.replace_days(
            affected_days, affected_days.keep(derived_df, self.output_time)
        )

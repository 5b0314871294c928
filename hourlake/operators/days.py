"""Set operations on days, the granularity at which data is revised and republished."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import cached_property
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    pmod,
    sequence,
    to_date,
)

from hourlake.feeds import SITE_KEYS
from hourlake.operators.screens import split_by_membership
from hourlake.operators.sizing import fits_broadcast


def filter_by_dates(
    df: DataFrame, dates: Iterable[date], time: str = "time"
) -> DataFrame:
    """Filter to ``dates`` using range predicates on ``time`` to allow data skipping."""
    predicates = []
    indexed_dates = enumerate(sorted(set(dates)))
    for _, run in groupby(
        indexed_dates, key=lambda entry: entry[1].toordinal() - entry[0]
    ):
        days = [day for _, day in run]
        predicates.append(
            f"{time} >= DATE '{days[0]}' AND {time} < DATE '{days[-1]}' + 1"
        )
    return df.filter(" OR ".join(predicates) or "false")


def expand_dates(dates: Iterable[date], before: int, after: int) -> set[date]:
    """Return each date plus the preceding ``before`` and following ``after`` days."""
    return {
        day + timedelta(offset) for day in dates for offset in range(-before, after + 1)
    }


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    return pmod(F.hash(*keys), lit(buckets))


class DaySet:
    """A set backed by a DataFrame of ``day`` and keys, usually ``site_id``. Null keys match."""

    def __init__(self, frame: DataFrame):
        self.frame = frame
        self._dates_by_buckets: dict[int, list[tuple[date, int]]] = {}

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str] = SITE_KEYS, time: str = "time"
    ) -> Self:
        """Build a set from the distinct keys and days in ``df``, ignoring null timestamps."""
        return cls(
            df.select(*keys, to_date(time).alias("day")).dropna(subset="day").distinct()
        )

    def union(self, other: Self) -> Self:
        return type(self)(self.frame.unionByName(other.frame).distinct())

    def spread(self, before: int = 0, after: int = 0) -> Self:
        """Expand each day to include the preceding ``before`` and following ``after`` days."""
        if before == after == 0:
            return self
        date_range = sequence(date_sub("day", before), date_add("day", after))
        return type(self)(self.frame.withColumn("day", explode(date_range)).distinct())

    def dates_and_buckets(self, buckets: int) -> list[tuple[date, int]]:
        """Collect the distinct (date, key hash bucket) pairs, bounded regardless of data volume."""
        if buckets not in self._dates_by_buckets:
            bucket = hash_bucket(self.frame.drop("day").columns, buckets)
            counts = self.frame.groupBy("day", bucket).count().collect()
            self._dates_by_buckets[buckets] = [
                (day, bucket_id) for day, bucket_id, _ in counts
            ]
            self.size = sum(count for *_, count in counts)
        return self._dates_by_buckets[buckets]

    def narrow(self, df: DataFrame, time: str = "time") -> DataFrame:
        """Prefilter ``df`` to these days without a shuffle. A few false positives may remain."""
        if self._are_few:
            return self._join(df, time, "left_semi", in_place=True)
        return self._split(df, time)[0]

    def keep(self, df: DataFrame, time: str = "time") -> DataFrame:
        """Return the rows whose keys and day are in this set."""
        return self._join(df, time, "left_semi")

    def drop(self, df: DataFrame, time: str = "time") -> DataFrame:
        """Return the rows whose keys and day are not in this set. Nearly all avoid a shuffle."""
        if self._are_few:
            return self._join(df, time, "left_anti", in_place=True)
        candidates, unmatched = self._split(df, time)
        return unmatched.union(self._join(candidates, time, "left_anti"))

    @cached_property
    def size(self) -> int:
        """The number of entries in the set, cached after the first count."""
        return self.frame.count()

    @property
    def _are_few(self) -> bool:
        return fits_broadcast(self.frame, self.size)

    def _split(self, df: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
        keys = self.frame.drop("day").columns
        return split_by_membership(
            df, [*keys, to_date(time)], self.frame.select(*keys, "day")
        )

    def _join(
        self, df: DataFrame, time: str, how: str, in_place: bool = False
    ) -> DataFrame:
        days = self.frame.toDF(*[f"_{name}" for name in self.frame.columns])
        keys = self.frame.drop("day").columns
        key_conditions = [col(key).eqNullSafe(col(f"_{key}")) for key in keys]
        days = broadcast(days) if in_place else days
        return df.join(days, [*key_conditions, to_date(time) == col("_day")], how)

"""Backfill incremental jobs by replaying a stored table in arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from custory.plans.staging import new_scratch_path, spread


def split_by_arrival(
    df: DataFrame, arrival: Column | str, parts: int
) -> list[DataFrame]:
    """Split all rows into similarly sized batches by consecutive ranges of `arrival`, a non-null number or timestamp."""
    arrival_col = F.col(arrival) if isinstance(arrival, str) else arrival
    if isinstance(df.select(arrival_col).schema[0].dataType, TimestampType):
        arrival_col = F.unix_micros(arrival_col)
    percentiles = [i / parts for i in range(1, parts)]
    boundaries = (
        sorted(
            set(
                df.agg(F.percentile_approx(arrival_col, percentiles, 100)).first()[0]
                or []
            )
        )
        if percentiles
        else []
    )
    lower_bounds = [F.lit(True), *(arrival_col > boundary for boundary in boundaries)]
    upper_bounds = [*(arrival_col <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.where(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


class Replay:
    """Replay a table as a file stream. Each iteration of `deliveries` writes the next batch for `stream` to read."""

    def __init__(self, df: DataFrame, arrival: str, parts: int = 3):
        self._parts = split_by_arrival(df, arrival, parts)
        self._landed = 0
        # Skip the shuffle if the input has at least one file per core per batch, enough for full parallelism.
        if (
            len(df.inputFiles())
            < parts * df.sparkSession.sparkContext.defaultParallelism
        ):
            self._parts = [spread(batch) for batch in self._parts]
        self._inbox = new_scratch_path(df.sparkSession, "inbox")
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(
            f"{self._inbox}/*"
        )

    def deliveries(self) -> Iterator[int]:
        """Write each batch and yield its index. If called again after a job stops, resume at the last batch written."""
        for batch_index in range(max(self._landed - 1, 0), len(self._parts)):
            if batch_index == self._landed:
                self._parts[batch_index].write.parquet(f"{self._inbox}/{batch_index}")
                self._landed += 1
            yield batch_index

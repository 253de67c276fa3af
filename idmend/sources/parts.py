"""Tables that change in part: their rows are split by a hash of ``pk``, and an update writes only the parts it touches.

``rows/v=<n>/part=<i>`` holds part ``i`` as version ``n`` left it, and ``parts/v=<n>`` lists the version
that last wrote each part. The list is written after the rows, so a version exists only once it is
whole, and writing a version again after a stop replaces what the first attempt left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from idmend.sources.tables import is_complete, list_dirs, write_parquet

# Parts are cut for about this many rows when a table is created; large parts have several files.
ROWS_PER_PART = 5_000_000
MIN_PARTS = 16


class PartTable:
    """A table with a ``pk`` column, kept at ``path`` as a chain of versions that share unchanged parts."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest(self) -> int | None:
        """The last finished version, or None before ``create``."""
        found = sorted((int(d[2:]) for d in list_dirs(self.spark, f"{self.path}/parts") if d.startswith("v=")), reverse=True)
        return next((v for v in found if self.has(v)), None)

    def has(self, version: int) -> bool:
        return is_complete(self.spark, f"{self.path}/parts/v={version}")

    def written_by(self, version: int) -> dict[int, int | None]:
        """For each part, the version that holds its rows; None for a part without rows."""
        return {r.part: r.written for r in self.spark.read.parquet(f"{self.path}/parts/v={version}").collect()}

    def read(self, version: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``version`` (default: the latest), of all or only the given parts."""
        written = self.written_by(self.latest() if version is None else version)
        chosen = written if parts is None else parts
        paths = [f"{self.path}/rows/v={written[p]}/part={p}" for p in chosen if written[p] is not None]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def touched(self, version: int, keys: DataFrame) -> list[int]:
        """The parts of ``version`` in which the pks of ``keys`` belong."""
        part = _part(len(self.written_by(version)))
        return sorted(r.part for r in keys.select(part.alias("part")).distinct().collect())

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0, split into as many parts as their number asks for."""
        parts = max(MIN_PARTS, -(-rows.count() // ROWS_PER_PART))
        self._write(0, rows, dict.fromkeys(range(parts)), range(parts))

    def replace(self, base: int, version: int, parts: Iterable[int], rows: DataFrame) -> None:
        """Write ``version``: ``base`` with the given parts replaced by ``rows``, which belong in them."""
        self._write(version, rows, self.written_by(base), parts)

    def _write(self, version: int, rows: DataFrame, written: dict[int, int | None], parts: Iterable[int]) -> None:
        folder = f"{self.path}/rows/v={version}"
        # Rebalancing gives each part few files, and a part that one pk fills several tasks.
        split = rows.select(*self.schema.names, _part(len(written)).alias("part")).hint("rebalance", F.col("part"))
        write_parquet(split, folder, partition_by=["part"])
        filled = {int(d[5:]) for d in list_dirs(self.spark, folder) if d.startswith("part=")}
        now = written | {p: version if p in filled else None for p in parts}
        listing = self.spark.createDataFrame(sorted(now.items()), "part int, written long")
        write_parquet(listing.coalesce(1), f"{self.path}/parts/v={version}")


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("pk"), F.lit(parts)).cast("int")

"""Parquet tables with atomic, idempotent incremental loads.

Each load is written to its own directory under `data/` and is committed by creating an empty marker file of
the same name under `loads/`. An interrupted write therefore leaves the table unchanged, and the markers form
the commit log. A load writes only changed rows, and files are never deleted. Concurrent writers are not
supported.

A table can be partitioned by month or by hash (see `Sections`), so that a load reads only the partitions it
affects. Within a partition, every `compact_after` parts at one level are compacted into one part at the next.
This keeps both write and read amplification logarithmic in the number of loads.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.errors import SettingError
from callscope.functions.dates import month_start, utc_date
from callscope.session import stage_with_metrics
from callscope.sources import folders

NUM_BUCKETS = 16
COMPACTION_THRESHOLD = 16


class Sections(NamedTuple):
    """A partition spec: the partition column's name, its data type and the SQL expression that computes it."""

    name: str
    kind: str
    of_row: str

    @classmethod
    def by_month(cls, date_expr: str) -> "Sections":
        return cls("month", "date", month_start(date_expr))

    @classmethod
    def by_hash(cls, *columns: str) -> "Sections":
        return cls("bucket", "int", f"pmod(hash({', '.join(columns)}), {NUM_BUCKETS})")

    def touched(self) -> Column:
        """Return an aggregate that collects the distinct partition values, in the form `read` accepts."""
        return F.expr(f"collect_set({self.of_row})")


SINGLE_PARTITION = Sections("bucket", "int", "0")


class _Part(NamedTuple):
    """A committed write. The dot-joined fields form its directory name, and names sort in commit order."""

    number: str
    level: str
    attempt: str
    load: str


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sections: Sections,
        compact_after: int,
    ):
        self.spark = spark
        self.path = path
        self.sections = sections
        self._schema = schema
        self._compact_after = compact_after
        markers = folders.glob_paths(spark, f"{path}/loads/[0-9]*")
        self._parts = [
            _Part(*marker.rpartition("/")[2].split(".", 3)) for marker in markers
        ]
        self._live: dict[str, list[_Part]] = defaultdict(list)
        self._note_sections(f"{path}/data/part=*")

    @property
    def loads(self) -> list[str]:
        """The IDs of the committed loads, in commit order."""
        return list(
            dict.fromkeys(part.load for part in self._parts if part.level == "0")
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to expire."""
        live_parts = {part for parts in self._live.values() for part in parts}
        latest_load_ids = self.loads[-1:]
        return [
            self._folder(part)
            for part in self._parts
            if part not in live_parts and part.load not in latest_load_ids
        ]

    def _note_sections(self, pattern: str) -> None:
        """Index the partitions of the matching parts. A compacted part supersedes earlier, lower-level parts."""
        parts_by_dir = {
            f"part={'.'.join(part)}": part
            for part in {part.load: part for part in self._parts}.values()
        }
        for partition_path in folders.glob_paths(
            self.spark, f"{pattern}/{self.sections.name}=*"
        ):
            *_, part_dir, partition_dir = partition_path.split("/")
            if part := parts_by_dir.get(part_dir):
                live_parts = self._live[partition_dir.partition("=")[2]]
                live_parts[:] = [
                    *(
                        other
                        for other in live_parts
                        if int(other.level) >= int(part.level)
                    ),
                    part,
                ]

    def _pieces(self, sections: Sequence | None) -> list[tuple[_Part, str]]:
        partitions = list(self._live) if sections is None else set(map(str, sections))
        return [
            (part, partition)
            for partition in partitions
            for part in self._live[partition]
        ]

    def _scan(self, fragments: Sequence[tuple[_Part, str]]) -> DataFrame:
        return self._scan_folders(
            [
                f"{self._folder(part)}/{self.sections.name}={partition}"
                for part, partition in fragments
            ]
        )

    def _scan_folders(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._schema}, part string, {self.sections.name} {self.sections.kind}"
        )
        if not paths:
            return reader.parquet().filter("false")
        return reader.option("basePath", f"{self.path}/data").parquet(*paths)

    def _add(self, load_id: str, df: DataFrame) -> None:
        """Commit a load. Earlier loads are compacted only when a new one arrives, which makes them immutable."""
        if not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
            raise SettingError(
                f"a load's name may hold only letters, digits, '.', '-' and '_': {load_id!r}"
            )
        if load_id not in self.loads:
            self._compact()
        self._commit(load_id, 0, df)

    def _compact(self) -> None:
        for level in count():
            fragments_to_compact = [
                (part, partition)
                for partition, parts in self._live.items()
                if sum(int(part.level) == level for part in parts)
                >= self._compact_after
                for part in parts
                if int(part.level) <= level
            ]
            if not fragments_to_compact:
                return
            self._commit(
                f"merge~{len(self._parts)}",
                level + 1,
                self._merged(self._scan(fragments_to_compact)).drop("part"),
            )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(self, load_id: str, level: int, df: DataFrame) -> None:
        part = _Part(
            f"{len(self._parts):010d}", str(level), uuid.uuid4().hex[:12], load_id
        )
        output_df = df.withColumn(self.sections.name, F.expr(self.sections.of_row))
        output_df.write.parquet(self._folder(part), partitionBy=self.sections.name)
        folders.write_text(self.spark, f"{self.path}/loads/{'.'.join(part)}")
        self._parts.append(part)
        for live_parts in self._live.values():
            live_parts[:] = [other for other in live_parts if other.load != load_id]
        self._note_sections(self._folder(part))

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/data/part={'.'.join(part)}"


class AppendTable(_StoredTable):
    """A table that holds the union of all its loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sections: Sections = SINGLE_PARTITION,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema, sections, compact_after)
        self.columns = StructType.fromDDL(schema).names

    def read(
        self, sections: Sequence | None = None, without: str | None = None
    ) -> DataFrame:
        """Read all partitions or only those in `sections`, excluding the latest load if `without` is its ID."""
        return self._scan(
            [
                fragment
                for fragment in self._pieces(sections)
                if fragment[0].load != without
            ]
        ).select(*self.columns)

    def append(self, load_id: str, df: DataFrame) -> DataFrame:
        """Append `df` unless the load is already committed, and return the load's stored rows."""
        return (
            self.rows_of(load_id)
            if load_id in self.loads
            else self.replace(load_id, df)
        )

    def replace(self, load_id: str, df: DataFrame) -> DataFrame:
        """Write `df` as a new load or overwrite the latest one, and return the stored rows."""
        if load_id in self.loads[:-1]:
            raise SettingError(f"only the latest load can be replaced, not {load_id!r}")
        self._add(load_id, df.select(*self.columns))
        return self.rows_of(load_id)

    def rows_of(self, load_id: str) -> DataFrame:
        """Read the rows of one committed load."""
        part = next(part for part in reversed(self._parts) if part.load == load_id)
        return self._scan_folders([self._folder(part)]).select(*self.columns)


class KeyedTable(_StoredTable):
    """A merge-on-read table of the latest row per key. Keys must be non-null and must determine the partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sections: Sections = SINGLE_PARTITION,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(
            spark, path, f"{schema}, removed boolean", sections, compact_after
        )
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)

    def read(
        self, sections: Sequence | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions in `sections` and the keys in `matching`."""
        fragments = self._pieces(sections)
        versions_df = self._scan(fragments)
        if matching is not None:
            versions_df = versions_df.join(matching, matching.columns, "left_semi")
        needs_merge = len(fragments) > len({partition for _, partition in fragments})
        return (
            (self._merged(versions_df) if needs_merge else versions_df)
            .filter("NOT removed")
            .select(*self.columns)
        )

    def upsert(
        self, load_id: str, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`, unless the load is already committed.

        A key must not appear in both `rows` and `removed`.
        """
        if load_id in self.loads:
            return
        changes_df = rows.select(*self.columns, F.lit(False).alias("removed"))
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(load_id, changes_df)

    def accumulate(self, load_id: str, rows: DataFrame, **aggregations: Column) -> None:
        """Aggregate `rows` into the stored rows with the same keys, unless the load is already committed.

        `aggregations` maps each non-key column to an aggregate, which must also work on its own partial results.
        """
        if load_id in self.loads:
            return

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(
                *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
            )

        changes_df = aggregate_by_key(rows)
        if self._parts:
            changes_df, metrics = stage_with_metrics(
                changes_df, sections=self.sections.touched()
            )
            changes_df = aggregate_by_key(
                changes_df.unionByName(
                    self.read(metrics["sections"], changes_df.select(*self.key))
                )
            )
        self.upsert(load_id, changes_df)

    def _merged(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("part"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


def collect_offset_months(timestamp_expr: str, *offsets_micros: int) -> Column:
    """Return an aggregate that collects the UTC months of `timestamp_expr` shifted by each offset."""
    date_exprs = [
        utc_date(f"timestamp_micros(unix_micros({timestamp_expr}) + {offset})")
        for offset in offsets_micros
    ]
    return F.concat(
        *[Sections.by_month(date_expr).touched() for date_expr in date_exprs]
    )

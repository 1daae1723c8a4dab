"""A store of run logs that is rolled forward day by day.

Logs lie in one folder per UTC date.  A table of versions names the folders that
make up each version, so that readers always see a complete one.  A load adds new
dates, publishes, and only then deletes what has expired.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwright.sources.sinks import NOTHING_WRITTEN
from runwright.sources.tables import SCHEMAS

KEEP_DAYS = 30
PART = "struct<day:date,path:string,rows:bigint>"
VERSIONS = f"day date, version int, added bigint, expired bigint, stored bigint, parts array<{PART}>"


class LogStore:
    """The store in one folder: :meth:`load` new days, :meth:`read` the current version, :meth:`history` of all versions.

    Only folders that this object wrote are deleted.  Those of earlier runs leave
    the current version just the same; :meth:`unused` lists them for the storage's
    own clean-up.
    """

    def __init__(self, spark: SparkSession, folder: str, keep_days: int = KEEP_DAYS):
        self.spark, self.folder, self.keep_days = spark, folder.rstrip("/"), keep_days
        self.own: set[str] = set()

    def versions(self) -> DataFrame:
        """One row per version with its folders, oldest first where sorted by version."""
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_WRITTEN:
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def _newest(self):
        return self.versions().orderBy(F.desc("version")).first()

    def load(self, logs: DataFrame) -> None:
        """Add every date of ``logs`` after the last one loaded, in order; dates already loaded change nothing.

        Dates are written in spans no longer than logs are kept, one job each, so that
        a long history never needs more than twice the space of the store.
        """
        newest = self._newest()
        dated = logs.withColumn("day", F.to_date("fetched_at"))
        if newest:
            dated = dated.where(F.col("day") > F.lit(newest.day))
        days = sorted((r.day, r["count"]) for r in dated.groupBy("day").count().where("day is not null").collect())
        version, parts = (newest.version, {p.day: (p.path, p.rows) for p in newest.parts}) if newest else (0, {})
        while days:
            end = days[0][0] + dt.timedelta(days=self.keep_days)
            span, days = [d for d in days if d[0] < end], [d for d in days if d[0] >= end]
            path = f"{self.folder}/logs/{uuid.uuid4().hex}"
            (dated.where(F.col("day").between(span[0][0], span[-1][0])).hint("rebalance", "day")
             .write.partitionBy("day").parquet(path))
            rows, expired = [], []
            for day, added in span:
                old = [d for d in parts if d <= day - dt.timedelta(days=self.keep_days)]
                gone = [parts.pop(d) for d in old]
                parts[day] = (f"{path}/day={day}", added)
                self.own.add(parts[day][0])
                expired += [p for p, _ in gone]
                version += 1
                rows.append((day, version, added, sum(n for _, n in gone), sum(n for _, n in parts.values()), None))
            rows[-1] = (*rows[-1][:-1], [(d, p, n) for d, (p, n) in sorted(parts.items())])
            self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
            for p in expired:
                self._delete(p)

    def _place(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _delete(self, path: str) -> None:
        if path in self.own:
            self.own.remove(path)
            files, place = self._place(path)
            files.delete(place, True)

    def read(self, schema: T.StructType = SCHEMAS["run_logs"]) -> DataFrame:
        """The logs of the current version, columns as they were loaded."""
        newest = self._newest()
        return self.spark.read.schema(schema).parquet(*(p.path for p in newest.parts)) if newest else self.spark.createDataFrame([], schema)

    def history(self) -> DataFrame:
        """(day, version, added, expired, stored, is_current), one row per loaded date."""
        return self.versions().drop("parts").withColumn("is_current", F.col("version") == self.versions().agg(F.max("version")).first()[0])

    def unused(self) -> list[str]:
        """Folders of earlier versions that the current one no longer needs and that still exist."""
        known = {p.path for r in self.versions().where("parts is not null").select("parts").collect() for p in r.parts}
        newest = self._newest()
        left = known - {p.path for p in newest.parts} if newest else set()
        return sorted(path for path in left for files, place in [self._place(path)] if files.exists(place))

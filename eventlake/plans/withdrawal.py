"""Taking a bad load back out of the raw, clean and daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.dedup import first_per_key
from eventlake.plans.clean import CLEAN_COLUMNS, clean_first_seen, conform_raw, gold
from eventlake.session import new_work_dir
from eventlake.sources.storage import CommitLog, read_folders, write_folder
from eventlake.sources.tables import raw_events


class LoadedTables:
    """Raw, clean and daily tables filled load by load, from which a load can be withdrawn.

    A load is named by its time in microseconds, and raw rows lie in one folder
    for each load.  The commit record lists the withdrawn loads: the raw table is
    read without their folders, and they are never loaded again.  A withdrawal
    writes the clean and daily tables anew and becomes visible as a whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.log = spark, root, CommitLog(spark, root)

    def _state(self) -> dict:
        return self.log.latest() or {"batch_id": 0, "raw": [], "clean": [], "daily": [], "withdrawn": []}

    def _commit(self, state: dict, clean: DataFrame, **changes) -> None:
        n = state["batch_id"] + 1
        path = write_folder(clean, f"{self.root}/clean/{n:08d}")
        daily = write_folder(gold(self.spark.read.parquet(path)), f"{self.root}/daily/{n:08d}")
        tables = {k: state[k] for k in ("raw", "withdrawn")} | changes
        self.log.commit(n, None, tables | {"clean": [path], "daily": [daily]})

    def table(self, name: str) -> DataFrame:
        """The current ``raw``, ``clean`` or ``daily`` table."""
        state = self._state()
        rows = read_folders(self.spark, state[name])
        return rows.where(~F.col("load").isin(state["withdrawn"])).drop("load") if name == "raw" else rows

    def load(self, rows: DataFrame) -> None:
        """Append raw rows, except those of withdrawn loads; keys keep their first delivery."""
        state = self._state()
        path = f"{self.root}/raw/{state['batch_id'] + 1:08d}"
        new = rows.withColumn("load", F.unix_micros("ingested_at")).where(~F.col("load").isin(state["withdrawn"]))
        # Rows of a load meet in few tasks, and a large load is still split.
        new.hint("rebalance", "load").write.mode("overwrite").partitionBy("load").parquet(path)
        clean = clean_first_seen(self.spark.read.schema(new.schema).parquet(path))
        if state["clean"]:
            both = self.table("clean").unionByName(clean)
            clean = first_per_key(both, "event_id", ["processed_at"], ["payload", "source_file"]).select(*CLEAN_COLUMNS)
        self._commit(state, clean, raw=[*state["raw"], path])

    def withdraw(self, load: int) -> None:
        """Leave the tables as if ``load`` had never arrived; withdrawing it again changes nothing.

        Keys that it delivered first move to their next delivery or vanish;
        only their raw rows are looked up.
        """
        state = self._state()
        if load in state["withdrawn"]:
            return
        clean = self.table("clean")
        of_load = F.unix_micros("processed_at") == load
        rest = conform_raw(self.table("raw").where(F.unix_micros("ingested_at") != load))
        later = rest.join(clean.where(of_load).select("event_id"), "event_id", "left_semi")
        moved = first_per_key(later, "event_id", ["ingested_at"], ["payload", "source_file"])
        self._commit(state, clean.where(~of_load).unionByName(
            moved.withColumnRenamed("ingested_at", "processed_at").select(*CLEAN_COLUMNS)),
            withdrawn=[*state["withdrawn"], load])


def withdraw_loaded_batch(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after withdrawing the load with the most rescued rows (of equal ones the earliest)."""
    raw = raw_events(spark, root)
    tables = LoadedTables(spark, new_work_dir(spark, "withdrawal"))
    tables.load(raw)
    loads = raw.groupBy(F.unix_micros("ingested_at").alias("load")).agg(F.count("_rescued_data").alias("rescued"))
    worst = loads.orderBy(F.desc("rescued"), "load").first()
    if worst:
        tables.withdraw(worst.load)
    return tables.table("clean")

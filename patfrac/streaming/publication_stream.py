"""Keep sector key tables and fractional counts current while publications arrive.

The publication feed delivers records in arrival order, including corrections
that arrive years late and exact repeats.  The current version of a
publication number is its record with the greatest ``ingested_at``; a key's
surviving row is then chosen as in the batch key table.  The stream:

1. derives per record, with native expressions, its join key, whether the
   record qualifies for the sector (office, rule match, inventor country,
   filing date), its category, and the micro-batch timestamp it arrived in;
2. keeps, per key, the list of every version delivered for it in a streaming
   aggregation (``collect_list`` in Spark's checkpointed state store,
   partitioned by key, no watermark, so records of any age are accepted);
   update mode emits the full list of each key touched by the batch;
3. in ``foreachBatch``, computes with array functions the key's surviving row
   from the versions that arrived before this batch and from all versions; a
   key whose row changed retracts the old row's contribution and adds the new
   one, joined with the inventor contributions pre-aggregated per key and
   country (stored in hash buckets of the key, so a batch reads only the
   buckets of the keys it changed), and the deltas are merged into the counts
   snapshot of that batch;
   the changes themselves are kept as the key table's change log, partitioned
   by batch.

The micro-batch timestamp is recorded in the streaming checkpoint and reused
when a batch is replayed (timestamps must increase from batch to batch; a
batch that sees a clock step backwards fails instead of miscounting), and outputs of batch ``n`` are written in overwrite
mode to paths named by ``n`` and read only from batches before ``n``; so a
replay after a restart rewrites identical outputs and the final result does
not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patfrac.functions.keys import pct_key, valid_key
from patfrac.functions.rules import RuleSet
from patfrac.functions.text import filing_year
from patfrac.operators.inventors import as_text_fields, clean_inventors
from patfrac.operators.selection import PCT_OFFICE, distinct_countries, inventor_countries, ipc_codes
from patfrac.schemas import PUBLICATIONS
from patfrac.sources.sinks import stage_parquet
from patfrac.sources.versioned import VersionedTable, path_exists

@dataclass(frozen=True)
class StreamSector:
    """How a record qualifies for a sector, and its category (null for uncategorised sectors)."""

    name: str
    qualifies: Column
    category: Column


def any_rule_sector(name: str, rules: RuleSet, office: str = PCT_OFFICE) -> StreamSector:
    """A sector like biotech: a matching code and at least one named inventor country."""
    qualifies = (
        (F.col("country_code") == office)
        & rules.array_has_match(ipc_codes())
        & F.coalesce(F.array_size(distinct_countries(inventor_countries())) > 0, F.lit(False))
    )
    return StreamSector(name, qualifies, F.lit(None).cast("int"))


def taxonomy_sector(name: str, taxonomy: RuleSet, office: str = PCT_OFFICE) -> StreamSector:
    """A sector like ICT: a classified code; the category is the lowest group number."""
    category = taxonomy.array_min_group(ipc_codes())
    qualifies = (F.col("country_code") == office) & category.isNotNull()
    return StreamSector(name, qualifies, category.cast("int"))


def record_facts(records: DataFrame, sector: StreamSector) -> DataFrame:
    """Per record: key, publication number, arrival, qualification, date, category, batch time.

    Records whose key can never be valid are dropped here: they cannot enter a
    key table under any version.
    """
    key = pct_key(F.col("publication_number"))
    qualifies = F.coalesce(sector.qualifies & F.col("filing_date").isNotNull(), F.lit(False))
    return records.where(valid_key(key)).select(
        key.alias("pct_nbr"),
        "publication_number",
        F.unix_micros("ingested_at").alias("ingested_us"),
        qualifies.alias("qualifies"),
        "filing_date",
        F.when(qualifies, sector.category).alias("category"),
        F.current_timestamp().alias("batch_time"),
    )


VERSION_FIELDS = ("batch_time", "publication_number", "ingested_us", "qualifies", "filing_date", "category")


def key_versions(records: DataFrame, sector: StreamSector) -> DataFrame:
    """Streaming aggregate: every version delivered for each key, with the batch it came in."""
    return (
        record_facts(records, sector)
        .groupBy("pct_nbr")
        .agg(F.collect_list(F.struct(*VERSION_FIELDS)).alias("versions"))
    )


def _newest_first(a: Column, b: Column) -> Column:
    pa, pb = a["publication_number"], b["publication_number"]
    ta, tb = a["ingested_us"], b["ingested_us"]
    return (
        F.when(pa < pb, -1).when(pa > pb, 1).when(ta > tb, -1).when(ta < tb, 1).otherwise(0)
    )


def _survivor(latest: str) -> Column:
    """Smallest (publication number, date, category) among qualifying current versions."""
    rows = F.transform(
        F.filter(latest, lambda e: e["qualifies"]),
        lambda e: F.struct(
            e["publication_number"].alias("p"), e["filing_date"].alias("d"), e["category"].alias("c")
        ),
    )
    return F.array_min(rows)


class BatchTimeError(RuntimeError):
    """Micro-batch timestamps went backwards; the batch cannot be told from earlier ones."""


def _newest_batch_time() -> Column:
    return F.array_max(F.transform("versions", lambda e: e["batch_time"]))


def check_batch_time(versions: DataFrame, batch_id: int) -> None:
    """Refuse a batch whose keys disagree on their newest batch time.

    Every key in a batch's output received a version stamped with this batch's
    time, which is its newest unless an earlier batch carries a later time,
    i.e. the clock stepped backwards.  Such a batch would hide its changes, so
    it fails instead of miscounting.
    """
    bounds = versions.agg(F.min(_newest_batch_time()).alias("lo"), F.max(_newest_batch_time()).alias("hi")).first()
    _raise_if_mixed(bounds.lo, bounds.hi, batch_id)


def _raise_if_mixed(lo, hi, batch_id: int) -> None:
    if lo != hi:
        raise BatchTimeError(f"batch {batch_id}: batch timestamps went backwards ({lo}, {hi})")


def key_changes(versions: DataFrame) -> DataFrame:
    """Keys whose surviving row differs before and after the latest batch, with both rows.

    Versions are sorted by publication number and newest arrival first, so the
    current version of each number is the first of its run; the surviving row
    is computed once from the versions of earlier batches and once from all.
    """
    newest_batch = F.array_max(F.transform("versions", lambda e: e["batch_time"]))
    split = versions.select(
        "pct_nbr",
        F.array_sort("versions", _newest_first).alias("after"),
        F.array_sort(F.filter("versions", lambda e: e["batch_time"] < newest_batch), _newest_first).alias("before"),
    )

    def current(name: str) -> Column:
        return F.filter(
            name,
            lambda e, i: (i == 0) | (F.get(F.col(name), i - 1)["publication_number"] != e["publication_number"]),
        )

    rows = split.select("pct_nbr", current("before").alias("before"), current("after").alias("after")).select(
        "pct_nbr", _survivor("before").alias("old"), _survivor("after").alias("new")
    )

    def cell(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(F.col(f"{name}.d"), F.col(f"{name}.c")))

    return rows.where(~cell("old").eqNullSafe(cell("new"))).select(
        "pct_nbr",
        F.col("old").isNotNull().alias("old_present"),
        F.col("old.d").alias("old_filing_date"),
        F.col("old.c").alias("old_category"),
        F.col("new").isNotNull().alias("new_present"),
        F.col("new.d").alias("new_filing_date"),
        F.col("new.c").alias("new_category"),
    )


# Hash buckets of the key in the stored inventor contributions; a micro-batch
# reads only the buckets holding the keys it changed.  Size it so a bucket
# holds on the order of 100 MB of contributions.
CONTRIBUTION_BUCKETS = 64


def key_bucket(col: str = "pct_nbr", buckets: int = CONTRIBUTION_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def inventor_contributions(inventor_records: DataFrame) -> DataFrame:
    """Countable inventor rows pre-aggregated per key and country: share total and row count."""
    clean = clean_inventors(as_text_fields(inventor_records))
    return (
        clean.where(F.col("inv_share") > 0)
        .groupBy("pct_nbr", "ctry_code")
        .agg(F.sum("inv_share").alias("share_sum"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("bucket", key_bucket())
    )


def write_contributions(contributions: DataFrame, path: str) -> None:
    """Store contributions partitioned by key bucket (one task per bucket writes its folder)."""
    contributions.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def touched_contributions(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """The stored contributions of the buckets holding the changed keys.

    The bucket numbers (at most ``CONTRIBUTION_BUCKETS``) become a literal
    partition filter, so the scan lists and reads only those folders.
    """
    buckets = [r[0] for r in changes.select(key_bucket().alias("b")).distinct().collect()]
    stored = spark.read.parquet(path)
    return stored.where(F.col("bucket").isin(*buckets)) if buckets else stored.limit(0)


def count_deltas(changes: DataFrame, contributions: DataFrame, categorized: bool) -> DataFrame:
    """Signed count cells of a batch of key changes: old rows retracted, new rows added."""
    old = changes.where("old_present").select(
        "pct_nbr", F.col("old_filing_date").alias("filing_date"), F.col("old_category").alias("cat"),
        F.lit(-1.0).alias("sign"),
    )
    new = changes.where("new_present").select(
        "pct_nbr", F.col("new_filing_date").alias("filing_date"), F.col("new_category").alias("cat"),
        F.lit(1.0).alias("sign"),
    )
    rows = old.unionByName(new).join(contributions, "pct_nbr").select(
        "cat", "ctry_code", filing_year("filing_date", strict=True).alias("filing_year"),
        (F.col("sign") * F.col("share_sum")).alias("v"), (F.col("sign") * F.col("n_rows")).cast("bigint").alias("n"),
    ).where(F.col("filing_year").isNotNull())
    null_cat = F.lit(None).cast("int")
    cats = (
        F.when(F.col("cat").isNull(), F.array(null_cat)).otherwise(F.array(null_cat, F.col("cat")))
        if categorized
        else F.array(null_cat)
    )
    return (
        rows.select(F.explode(cats).alias("category"), "ctry_code", "filing_year", "v", "n")
        .groupBy("category", F.col("ctry_code").alias("inventor_country"), "filing_year")
        .agg(F.sum("v").alias("dv"), F.sum("n").alias("dn"))
    )


def merge_counts(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add signed deltas to a counts snapshot; cells left with no contributing row disappear."""
    cols = ["category", "inventor_country", "filing_year"]
    d = deltas.select(*cols, F.col("dv").alias("fractional_patents"), F.col("dn").alias("n_rows"))
    both = d if previous is None else previous.select(*cols, "fractional_patents", "n_rows").unionByName(d)
    return (
        both.groupBy(*cols)
        .agg(F.sum("fractional_patents").alias("fractional_patents"), F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") != 0)
    )


class SectorStream:
    """A running (or finished) sector stream and the tables it maintains.

    Every ``compact_every`` batches the current key table is written as a
    snapshot for that batch, so reading the keys touches the latest snapshot
    and the change-log partitions after it, not the whole history.
    """

    def __init__(self, spark: SparkSession, out_root: str, categorized: bool, compact_every: int = 20):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.categorized = categorized
        self.compact_every = compact_every
        self.counts_table = VersionedTable(spark, f"{self.out_root}/counts")
        self.key_snapshots = VersionedTable(spark, f"{self.out_root}/key_snapshots")
        self.key_log = f"{self.out_root}/key_log"

    def contributions_path(self) -> str:
        return f"{self.out_root}/inventor_contributions"

    def on_batch(self, versions: DataFrame, batch_id: int) -> None:
        """Stage the batch's key changes (they double as the key change log), then merge counts."""
        # The batch-time check is observed while the changes are staged (one pass).
        seen = Observation(f"batch_time_{batch_id}")
        observed = versions.observe(
            seen, F.min(_newest_batch_time()).alias("lo"), F.max(_newest_batch_time()).alias("hi")
        )
        changes = stage_parquet(key_changes(observed), f"{self.key_log}/batch_id={batch_id}")
        _raise_if_mixed(seen.get.get("lo"), seen.get.get("hi"), batch_id)
        contributions = touched_contributions(self.spark, self.contributions_path(), changes)
        previous = self.counts_table.read(before=batch_id)
        deltas = count_deltas(changes, contributions, self.categorized)
        self.counts_table.write(merge_counts(previous, deltas), batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.key_snapshots.write(self.keys(upto=batch_id), batch_id)

    def counts(self) -> DataFrame:
        """The current counts (empty before the first batch)."""
        snap = self.counts_table.read()
        schema = "category int, inventor_country string, filing_year int, fractional_patents double"
        if snap is None:
            return self.spark.createDataFrame([], schema)
        return snap.select("category", "inventor_country", "filing_year", "fractional_patents")

    def keys(self, upto: int | None = None) -> DataFrame:
        """The key table after batch ``upto`` (default: the latest batch).

        Each key's row comes from the latest batch that changed it; keys whose
        latest change removed them are absent.  Reading starts from the latest
        snapshot at or before ``upto``.
        """
        snap_version = self.key_snapshots.latest_version(None if upto is None else upto + 1)
        log = self.spark.read.parquet(self.key_log).select(
            "batch_id",
            "pct_nbr",
            F.col("new_present").alias("present"),
            F.col("new_filing_date").alias("filing_date"),
            F.col("new_category").alias("category"),
        )
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        if snap_version is not None:
            snap = self.key_snapshots.read(snap_version).select(
                F.lit(snap_version).alias("batch_id"), "pct_nbr", F.lit(True).alias("present"),
                "filing_date", "category",
            )
            log = snap.unionByName(log.where(F.col("batch_id") > snap_version))
        latest = log.groupBy("pct_nbr").agg(
            F.max(F.struct("batch_id", "present", "filing_date", "category")).alias("_l")
        )
        return latest.where("_l.present").select(
            "pct_nbr", F.col("_l.filing_date").alias("filing_date"), F.col("_l.category").alias("category")
        )


def run_sector_stream(
    spark: SparkSession,
    landing_dir: str,
    sector: StreamSector,
    inventor_records: DataFrame,
    out_root: str,
    checkpoint_dir: str,
    categorized: bool = False,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
    compact_every: int = 20,
) -> SectorStream:
    """Process publication files in ``landing_dir`` and keep the sector's keys and counts current.

    With ``available_now`` the stream processes what has arrived and stops (a
    restartable catch-up run); otherwise it keeps running and the caller
    manages the returned query through ``spark.streams``.

    ``state_partitions`` sets the number of state-store partitions when the
    checkpoint is new (it is then fixed by the checkpoint); size it to the
    expected state, as adaptive execution does not resize streaming state.
    ``compact_every`` is the number of batches between key-table snapshots.
    """
    stream = SectorStream(spark, out_root, categorized, compact_every)
    if not path_exists(spark, f"{stream.contributions_path()}/_SUCCESS"):
        write_contributions(inventor_contributions(inventor_records), stream.contributions_path())
    records = (
        spark.readStream.schema(PUBLICATIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = (
        key_versions(records, sector)
        .writeStream.foreachBatch(stream.on_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
    )
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return stream


__all__ = [
    "BatchTimeError",
    "SectorStream",
    "StreamSector",
    "any_rule_sector",
    "check_batch_time",
    "count_deltas",
    "inventor_contributions",
    "key_changes",
    "key_versions",
    "merge_counts",
    "record_facts",
    "run_sector_stream",
    "taxonomy_sector",
]

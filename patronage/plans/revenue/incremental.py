"""Customer-by-quarter revenue, kept up to date load by load instead of being recomputed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import total
from patronage.functions.revenue import net_revenue_usd
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.billing import (
    DEDUP_KEYS,
    filter_complete_transactions,
    deduplicate_transactions,
)
from patronage.session import unless_set
from patronage.sources.files import read_text, write_text
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.tables import read_table, table_path, write_table
from patronage.sources.workspace import new_scratch_path

_KEYS = ["customer_id", "fiscal_quarter"]
_TOTALS = {
    "customer_id": "bigint",
    "fiscal_quarter": "string",
    "transaction_count": "bigint",
    "revenue_usd": "double",
    "first_load": "int",
    "last_load": "int",
}
_MAX_LISTED_QUARTERS = 1_000
_FINGERPRINT = "_fingerprint"


@dataclass(frozen=True)
class RevenueStore:
    """Revenue totals per customer and quarter, backed by a transaction ledger used for deduplication.

    A load writes its ledger partition first and its totals last. The partition only becomes visible once the totals
    are committed, so an interrupted load has no effect and is safe to retry.
    """

    spark: SparkSession
    path: str

    @property
    def totals(self) -> KeyedTable:
        """The totals table, with one version per committed merge."""
        return KeyedTable(self.spark, f"{self.path}/totals", _TOTALS, _KEYS)

    def fingerprints(self) -> set[str]:
        """Return the fingerprints of all committed merges."""
        return {
            read_text(self.spark, f"{self._part(version)}/{_FINGERPRINT}")
            for version in self.totals.versions()
        }

    def merge(self, raw_df: DataFrame, load_no: int, fingerprint: str = "") -> None:
        """Idempotently merge a load of raw billing rows. Loads may arrive in any order or be re-merged with new rows.

        Only the quarters present in the load are read back, so the cost does not grow with the years of history.
        """
        committed_versions = self.totals.versions()
        version = max(committed_versions, default=0) + 1
        quarter_predicate = _quarter_filter(raw_df)
        incoming = filter_complete_transactions(raw_df).selectExpr(
            *DEDUP_KEYS, f"{load_no} AS load", f"{version} AS version"
        )

        def read_ledger(versions: list[int]) -> DataFrame:
            return (
                self.spark.read.schema(incoming.schema)
                .parquet(*map(self._part, versions))
                .filter(quarter_predicate)
            )

        new_entries = _deduplicate_ledger(
            incoming.unionByName(read_ledger(committed_versions))
            if committed_versions
            else incoming
        ).filter(f"version = {version}")
        write_table(
            new_entries.sortWithinPartitions("fiscal_quarter"), self._part(version)
        )
        write_text(self.spark, f"{self._part(version)}/{_FINGERPRINT}", fingerprint)
        merged_totals = (
            _deduplicate_ledger(read_ledger([*committed_versions, version]))
            .groupBy(*_KEYS)
            .agg(
                F.count("*").alias("transaction_count"),
                total(net_revenue_usd()).alias("revenue_usd"),
                F.min("load").alias("first_load"),
                F.max("load").alias("last_load"),
                F.max("version").alias("version"),
            )
        )
        self.totals.upsert(merged_totals.filter(f"version = {version}"), version)

    def _part(self, version: int) -> str:
        return f"{self.path}/ledger/{version}"


def _deduplicate_ledger(entries: DataFrame) -> DataFrame:
    """Return one row per transaction, with its earliest ``load`` and the first ``version`` to record that load."""
    earliest = F.min(F.struct("load", "version")).alias("first")
    return deduplicate_transactions(entries, earliest).select(*DEDUP_KEYS, "first.*")


def _fingerprint_loads(raw_df: DataFrame) -> dict[int, str]:
    """Compute an order-independent fingerprint of each load year's rows, sorted by year."""
    checksum_expr = F.sum(
        F.xxhash64(F.to_json(F.struct(*DEDUP_KEYS))).cast("decimal(28, 0)")
    )
    load_stats = (
        raw_df.groupBy(F.year("loaded_at")).agg(F.count("*"), checksum_expr).collect()
    )
    return {
        year: f"{year} {row_count} {checksum}"
        for year, row_count, checksum in sorted(load_stats)
    }


def _quarter_filter(raw_df: DataFrame) -> Column:
    """Build an IN filter on the load's quarters for predicate pushdown, or match all rows if there are too many."""
    labels = [
        label
        for (label,) in raw_df.select("fiscal_quarter")
        .distinct()
        .take(_MAX_LISTED_QUARTERS + 1)
    ]
    return (
        F.col("fiscal_quarter").isin(labels)
        if len(labels) <= _MAX_LISTED_QUARTERS
        else F.lit(True)
    )


def _load_year_filter(year: int) -> Column:
    """Build a range predicate directly on ``loaded_at`` so that the scan can skip files from other years."""
    return F.expr(
        f"loaded_at >= TIMESTAMP_NTZ '{year:04d}-01-01' AND loaded_at < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )


def run_incremental_revenue(
    spark: SparkSession, transactions: str, output: str
) -> JobResult:
    """Merge the billing export into a revenue store, one load per calendar year of ``loaded_at``, oldest first.

    A year is skipped only if its fingerprint matches a committed merge, so an interrupted run resumes at the first
    uncommitted load and a year with new rows is merged again. Deletes in the export are not propagated to the store.
    """
    raw_df = read_table(
        spark, transactions, TRANSACTIONS, required=[*DEDUP_KEYS, "loaded_at"]
    )
    store = RevenueStore(spark, output)
    fingerprints = _fingerprint_loads(raw_df)
    committed_fingerprints = store.fingerprints()
    years_to_merge = [
        year
        for year in fingerprints
        if fingerprints[year] not in committed_fingerprints
    ]
    # Each load occupies a contiguous range of the input, so create enough splits for every load to use all cores.
    min_partitions = spark.sparkContext.defaultParallelism * max(len(fingerprints), 1)
    with unless_set(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        for year in years_to_merge:
            store.merge(
                raw_df.filter(_load_year_filter(year)), year, fingerprints[year]
            )
    totals = store.totals.read().withColumnsRenamed(
        {"first_load": "first_load_year", "last_load": "last_load_year"}
    )
    return finalize_job(
        totals,
        output,
        merged_loads=years_to_merge,
        skipped_loads=[year for year in fingerprints if year not in years_to_merge],
    )


def incremental_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_incremental_revenue`` against a new store and return revenue per customer and quarter."""
    transactions_path = table_path(data_dir, "fact_transactions")
    return run_incremental_revenue(
        spark, transactions_path, new_scratch_path(spark, "revenue-store")
    ).table

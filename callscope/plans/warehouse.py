"""Jobs that build and maintain the warehouse tables shared by downstream reports."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import uint256
from callscope.functions.dates import month_start
from callscope.functions.hextext import hex_digits
from callscope.functions.words import extract_selector
from callscope.operators import contracts, imports
from callscope.operators.calls import (
    BATCHED_CALLS,
    DIRECT_CALLS,
    ORIGIN_COLUMNS,
    extract_calls,
    extract_calls_with_data,
)
from callscope.operators.columns import bytes_as_hex, with_sql_columns
from callscope.operators.joins import filter_new_rows
from callscope.operators.transactions import extract_executions
from callscope.session import materialize, stage, stage_with_metrics
from callscope.settings import (
    LOOKUP_LOAD_CUTOFFS,
    TRANSACTION_LOAD_CUTOFFS,
    DateLike,
    TimestampLike,
    parse_date,
)
from callscope.sources.csv_files import read_external_csv
from callscope.sources.deliveries import pending_loads
from callscope.sources.outputs import Output
from callscope.sources.periods import overwrite_date_partitions
from callscope.sources.registry import AddressRegistry
from callscope.sources.schemas import SOURCE_TABLES
from callscope.sources.stored_tables import AppendTable, KeyedTable, Sections
from callscope.sources.tables import Tables


def build_call_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_month: DateLike | None = None,
    last_month: DateLike | None = None,
) -> DataFrame:
    """Flatten all direct and batched calls into a table partitioned by month.

    Only the months from `first_month` to `last_month` are rebuilt and returned; each bound may be any date
    in its month. A single pass writes the calls to `call_table/kind=calls` and the batches that yield no
    calls to `call_table/kind=quarantine`.
    """
    tables = Tables(spark, source)
    executions_df = extract_executions(tables.transactions)
    start_date = date.min
    end_date = date.max
    if first_month:
        start_date = parse_date(first_month, "first_month").replace(day=1)
        executions_df = executions_df.filter(F.col("block_date") >= start_date)
    if last_month:
        end_date = parse_date(last_month, "last_month")
        executions_df = executions_df.filter(
            F.col("block_date") <= F.last_day(F.lit(end_date))
        )
    calls_df = extract_calls_with_data(
        executions_df, tables.registry, keep_rejects=True
    )
    output_df = calls_df.filter("target IS NOT NULL OR batched").selectExpr(
        *ORIGIN_COLUMNS,
        "call_number",
        "target",
        f"{uint256.to_decimal_string('value')} AS value_wei",
        "bigint(length(data)) AS data_length",
        f"{hex_digits(extract_selector('data'))} AS selector",
        "rejection",
        "if(target IS NULL, 'quarantine', 'calls') AS kind",
        f"{month_start('block_date')} AS month",
    )
    path = Output(spark, output).path("call_table")
    overwrite_date_partitions(
        output_df, path, "kind", "month", first=start_date, last=end_date
    )
    stored_df = (
        spark.read.schema(output_df.schema)
        .parquet(path)
        .filter(f"month BETWEEN DATE'{start_date}' AND DATE'{end_date}'")
    )
    return bytes_as_hex(
        stored_df.filter("kind = 'calls'").drop("rejection", "kind", "month")
    )


def load_transaction_files(
    spark: SparkSession, files: str, output: str | None = None
) -> DataFrame:
    """Load downloaded transaction CSV files into a typed table, quarantining invalid lines.

    Returns every line with its typed values or the column that failed validation.
    """
    job_output = Output(spark, output)
    lines_df = stage(
        imports.validate_lines(
            read_external_csv(spark, files, ["line_id", *imports.RAW_COLUMNS])
        )
    )
    job_output.write_table(
        "loaded_transactions",
        lines_df.filter("reject_reason IS NULL").select(
            "line_id", *imports.RAW_COLUMNS
        ),
    )
    job_output.write_report("rejected_lines", imports.rejected_lines(lines_df))
    return bytes_as_hex(lines_df.drop("cells"))


def merged_transactions(spark: SparkSession, output: str) -> AppendTable:
    """Return the table that `merge_transaction_exports` maintains in an output directory."""
    schema = f"{SOURCE_TABLES['wallet_transactions']}, fingerprint binary"
    return AppendTable(spark, Output(spark, output).path("merged_transactions"), schema)


def merge_transaction_exports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge exported transactions into a stored copy of the transaction table, skipping duplicates.

    The first run creates the copy with a fingerprint on each row, so merges never read stored calldata
    or rewrite existing rows. Returns the existing and inserted row counts per date.
    """
    tables = Tables(spark, source)
    job_output = Output(spark, output)
    tables.require("wallet_transactions", "transaction_exports")
    table = merged_transactions(spark, job_output.folder)
    table.append(
        "source",
        with_sql_columns(
            tables.transactions, fingerprint=imports.TRANSACTION_FINGERPRINT
        ),
    )
    existing_df = table.read()

    lines_df = materialize(imports.validate_lines(tables.read("transaction_exports")))
    job_output.write_report("rejected_lines", imports.rejected_lines(lines_df))
    valid_df = with_sql_columns(
        lines_df.filter("reject_reason IS NULL"),
        fingerprint=imports.TRANSACTION_FINGERPRINT,
    )
    first_lines_df = valid_df.groupBy("fingerprint").agg(
        F.min_by(F.struct(*imports.RAW_COLUMNS), "line_id").alias("line")
    )
    deduplicated_df = stage(first_lines_df.select("fingerprint", "line.*"))
    new_df = filter_new_rows(deduplicated_df, existing_df, ["fingerprint"]).withColumn(
        "loaded_at", F.current_timestamp()
    )
    inserted_df = table.append(f"merge-{uuid.uuid4().hex}", new_df)

    dates_df = existing_df.selectExpr("block_date", "false AS inserted").union(
        inserted_df.selectExpr("block_date", "true")
    )
    return dates_df.groupBy("block_date").agg(
        F.expr("count_if(NOT inserted) AS existing_rows"),
        F.count_if("inserted").alias("inserted_rows"),
        F.count("*").alias("total_rows"),
    )


class DailyContractStats:
    """Incrementally maintained call counts and exact distinct wallet counts per date and target.

    A state table tracks the wallets already counted for each date and target. Each load adds its calls
    and any wallets missing from that table, and reads only the affected months.
    """

    def __init__(self, spark: SparkSession, output: str | None):
        job_output = Output(spark, output)
        monthly_partitions = Sections.by_month("block_date")
        self.table = KeyedTable(
            spark,
            job_output.path("daily_contract_stats"),
            "block_date date, target binary, direct_calls bigint, batched_calls bigint, unique_wallets bigint",
            key=["block_date", "target"],
            sections=monthly_partitions,
        )
        self._counted = AppendTable(
            spark,
            job_output.path("daily_contract_wallets"),
            "block_date date, target binary, wallet binary",
            monthly_partitions,
        )

    def apply(
        self, load_id: str, transactions: DataFrame, registry: AddressRegistry
    ) -> None:
        """Apply a load of transactions spanning any dates. No-op if `load_id` was already applied."""
        if load_id in self.table.loads:
            return
        key_columns = self._counted.columns
        wallet_calls_df, metrics = stage_with_metrics(
            extract_calls(extract_executions(transactions), registry)
            .groupBy(*key_columns)
            .agg(F.expr(DIRECT_CALLS), F.expr(BATCHED_CALLS)),
            months=self._counted.sections.touched(),
        )
        # State table loads are named by sequence number, so rows left by an interrupted load are overwritten.
        state_load_id = f"load-{len(self.table.loads)}"
        counted_wallets_df = self._counted.read(
            metrics["months"], without=state_load_id
        )
        new_wallets_df = self._counted.replace(
            state_load_id,
            filter_new_rows(wallet_calls_df, counted_wallets_df, key_columns),
        )
        changes_df = wallet_calls_df.unionByName(
            with_sql_columns(new_wallets_df, unique_wallets="1L"),
            allowMissingColumns=True,
        )
        aggregations = {
            name: F.expr(f"coalesce(sum({name}), 0)")
            for name in ("direct_calls", "batched_calls", "unique_wallets")
        }
        self.table.accumulate(load_id, changes_df, **aggregations)


def upsert_daily_contract_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_ends: Sequence[TimestampLike] = TRANSACTION_LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert daily per-contract statistics from the transaction files added since the last run.

    Rows are split into loads by `loaded_at` at the `load_ends` cutoffs, with a final load for the remainder.
    """
    tables = Tables(spark, source)
    stats = DailyContractStats(spark, output)
    for load_id, load_df in pending_loads(
        tables.transactions, "loaded_at", load_ends, stats.table
    ):
        stats.apply(load_id, load_df, tables.registry)
    return bytes_as_hex(stats.table.read())


class ContractDirectory:
    """One row per contract, built incrementally from lookups. A failed refresh never overwrites valid metadata.

    Rows are merged solely by highest lookup ID, so the result is independent of how loads are split or ordered.
    """

    def __init__(self, spark: SparkSession, output: str | None):
        self.table = KeyedTable(
            spark,
            Output(spark, output).path("contract_directory"),
            "address string, lookups bigint, good_lookup_id bigint, contract_name string, "
            "implementation string, last_lookup_id bigint",
            key=["address"],
            sections=Sections.by_hash("address"),
        )

    def apply(self, load_id: str, responses_df: DataFrame) -> None:
        """Apply a load of explorer responses. No-op if `load_id` was already applied."""
        changes_df = contracts.lookups(responses_df).selectExpr(
            "address",
            "1L AS lookups",
            f"if({contracts.IS_LOOKUP_SUCCESSFUL}, lookup_id, NULL) AS good_lookup_id",
            "nullif(contract_name, '') AS contract_name",
            "implementation",
            "lookup_id AS last_lookup_id",
        )
        self.table.accumulate(
            load_id,
            changes_df,
            lookups=F.sum("lookups"),
            good_lookup_id=F.max("good_lookup_id"),
            contract_name=F.max_by("contract_name", "good_lookup_id"),
            implementation=F.max_by("implementation", "good_lookup_id"),
            last_lookup_id=F.max("last_lookup_id"),
        )

    def read(self) -> DataFrame:
        """Read the contract directory, flagging contracts whose latest lookup failed."""
        return with_sql_columns(
            self.table.read(), last_failed="NOT (good_lookup_id <=> last_lookup_id)"
        ).drop("last_lookup_id")


def upsert_contract_directory(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_ends: Sequence[TimestampLike] = LOOKUP_LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the lookup files added since the last run into the contract directory.

    Rows are split into loads by `fetched_at` at the `load_ends` cutoffs, with a final load for the remainder.
    """
    responses_df = Tables(spark, source).read("explorer_responses")
    directory = ContractDirectory(spark, output)
    for load_id, load_df in pending_loads(
        responses_df, "fetched_at", load_ends, directory.table
    ):
        directory.apply(load_id, load_df)
    return directory.read()

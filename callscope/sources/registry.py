"""Address lists used to classify call destinations as batch contracts or wallet infrastructure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.sqltext import binary
from callscope.sources.schemas import SOURCE_TABLES

BATCH = "batch"
INFRASTRUCTURE = "infrastructure"

# Up to this many entries are inlined into the query plan as literals. A larger registry is joined instead.
INLINE_LIMIT = 1_000

# The Ethereum mainnet deployments of the wallets' batch contracts, and of their logic, factory and
# library contracts. The lists overlap, but neither is a subset of the other.
MAINNET_ADDRESSES = {
    BATCH: (
        "0x8d29be29923b68abfdd21e541b9374737b49cdad",
        "0xa238cbeb142c10ef7ad8442c6d1f9e89e07e7761",
        "0x40a2accbd92bca938b02010e17a5b8929b49130d",
        "0x38869bf66a61cf6bdb996a6ae40d5853fd43b526",
        "0x9641d764fc13c8b624c04430c7356c1c7c8102e2",
    ),
    INFRASTRUCTURE: (
        "0x40a2accbd92bca938b02010e17a5b8929b49130d",
        "0x8d29be29923b68abfdd21e541b9374737b49cdad",
        "0xa238cbeb142c10ef7ad8442c6d1f9e89e07e7761",
        "0x998739bf44842d75a7595475440447572a8b3c58",
        "0x9641d764fc13c8b624c04430c7356c1c7c8102e2",
        "0xb522a9f781924ed250a11c54105e51840b138add",
        "0x6851d6fdfafd08c0295c392436245e5bc78b0185",
        "0x3e5c63644e683549055b9be8653de26e0b4cd36e",
        "0xfb1bffc9d739b8d520daf37df666da4c687191ea",
        "0x41675c099f32341bf84bfc5382af534df5c7461a",
        "0x60eb332bd4a0e2a9eeb3212cfdd6ef03ce4cb3b5",
        "0xd9db270c1b5e3bd161e8c8503c55ceabee709552",
        "0x34cfac646f301356faa8b21e94227e3583fe3f5f",
        "0xa65387f16b013cf2af4605ad8aa5ec25a2cba3a2",
    ),
}


class AddressRegistry:
    """Checks addresses against a lookup table of `address` and `list_kind`."""

    def __init__(self, entries_df: DataFrame, inline_limit: int = INLINE_LIMIT):
        self._entries = entries_df.filter("address IS NOT NULL").select(
            "address", "list_kind"
        )
        head = self._entries.take(inline_limit + 1)
        self._inline = head if len(head) <= inline_limit else None

    def flag(
        self, df: DataFrame, address_column: str, flag_column: str, *list_kinds: str
    ) -> DataFrame:
        """Add a boolean `flag_column` indicating whether the address is on any of the given lists."""
        if self._inline is not None:
            listed_addresses = sorted(
                {
                    binary(entry.address)
                    for entry in self._inline
                    if entry.list_kind in list_kinds
                }
            )
            predicate = (
                f"coalesce({address_column} IN ({', '.join(listed_addresses)}), false)"
                if listed_addresses
                else "false"
            )
            return df.withColumn(flag_column, F.expr(predicate))
        entries_df = self._entries.filter(F.col("list_kind").isin(*list_kinds))
        listed_addresses = entries_df.select(
            F.col("address").alias(address_column), F.lit(True).alias(flag_column)
        ).distinct()
        return df.join(listed_addresses, address_column, "left").select(
            *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
        )

    def keep(self, df: DataFrame, address_column: str, *list_kinds: str) -> DataFrame:
        """Return the rows whose address is on any of the given lists."""
        return (
            self.flag(df, address_column, "_listed", *list_kinds)
            .filter("_listed")
            .drop("_listed")
        )

    def exclude(
        self, df: DataFrame, address_column: str, *list_kinds: str
    ) -> DataFrame:
        """Return the rows whose address is on none of the given lists."""
        return (
            self.flag(df, address_column, "_listed", *list_kinds)
            .filter("NOT _listed")
            .drop("_listed")
        )


def mainnet_entries(spark: SparkSession) -> DataFrame:
    """Build an `address_registry` DataFrame for Ethereum mainnet."""
    entries = [
        (
            bytes.fromhex(address.removeprefix("0x")),
            list_kind,
            f"{list_kind} contract {index}",
        )
        for list_kind, addresses in MAINNET_ADDRESSES.items()
        for index, address in enumerate(addresses, start=1)
    ]
    return spark.createDataFrame(entries, SOURCE_TABLES["address_registry"])

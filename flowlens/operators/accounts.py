"""Account-name lookups.

The report joins flows to accounts without de-duplicating them: every account
row of a customer is a copy, so repeated rows multiply the customer's sums and
two names make two groups. Because the account columns only name the group,
the join can run after aggregation: a customer's (raw) sums are multiplied by
the number of account rows that give it each name. Flows are therefore summed
per customer first, where partial aggregation absorbs even a customer holding
a large share of all rows, and only one row per customer meets the accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import display_name


def name_copies(accounts: DataFrame) -> DataFrame:
    """One row per (config_id, display name) with the number of account rows behind it."""
    return (accounts
            .groupBy(F.col("config_id"), display_name("account", "config_id").alias("name"))
            .agg(F.count(F.lit(1)).cast("long").alias("account_rows")))


def with_names(per_customer: DataFrame, accounts: DataFrame, measures: list[str],
               key: str = "customer_id", extra_keys: tuple[str, ...] = (),
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach display names to per-customer sums, multiplying them by the account copies.

    ``per_customer`` has one row per ``extra_keys + (key,)``. Customers with no
    account row keep their sums and are named by their id. ``carry`` columns
    are passed through unchanged.
    """
    names = name_copies(accounts)
    joined = per_customer.join(names, per_customer[key] == names["config_id"], "left")
    copies = F.coalesce(F.col("account_rows"), F.lit(1))
    return joined.select(
        *[F.col(k) for k in extra_keys], F.col(key),
        F.coalesce(F.col("name"), F.col(key).cast("string")).alias("name"),
        *[(F.col(m) * copies).cast("long").alias(m) for m in measures], *[F.col(c) for c in carry])


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One current row per config_id: latest updated_at (NULL earliest), then smallest non-null name.

    ``versions`` counts all rows of the id, exact repeats included.
    """
    w = Window.partitionBy("config_id")
    order = Window.partitionBy("config_id").orderBy(F.col("updated_at").desc_nulls_last(),
                                                    F.col("account").asc_nulls_last())
    return (accounts
            .withColumn("versions", F.count(F.lit(1)).over(w).cast("int"))
            .withColumn("_pick", F.row_number().over(order))
            .filter(F.col("_pick") == 1)
            .select("config_id", "account", "updated_at", "versions"))

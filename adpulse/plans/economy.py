"""Coin economy and validation of the hand-filled product and task sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numeric import money_ratio, rounded_ratio
from adpulse.functions.rules import COMPACT_DOMAINS, FULL_DOMAINS
from adpulse.sources.tables import read_table


def coin_economy(economy: DataFrame) -> DataFrame:
    """Free episodes per day from the daily coin cap, and ad revenue per coin spent.

    Each measure is null unless both operands are present and positive; the
    eCPM input is carried unchanged but not used.
    """
    cap, cost, rev = F.col("daily_coin_cap"), F.col("unlock_cost"), F.col("episode_ad_revenue_usd")
    free = F.when((cap > 0) & (cost > 0), rounded_ratio(cap, cost, 1))
    roas = F.when((rev > 0) & (cost > 0), money_ratio(rev, 6, cost, 2))
    return economy.select("product", "daily_coin_cap", "unlock_cost", "ecpm_usd", "episode_ad_revenue_usd",
                          free.alias("free_episodes_per_day"), roas.alias("episode_roas"))


def _violations(df: DataFrame, sheet: str, domains: dict[str, list[str]], task_name: bool) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                      (F.col(c).isNull() | (F.col(c) == "") | F.col(c).isin(*allowed)).alias("ok"))
             for c, allowed in domains.items()]
    tn = F.col("task_name") if task_name else F.lit(None).cast("string")
    long = df.select(F.lit(sheet).alias("sheet"), F.col("product"), tn.alias("task_name"),
                     F.explode(F.array(*cells)).alias("cell"))
    return long.where(~F.col("cell.ok")).select("sheet", "product", "task_name",
                                                F.col("cell.column").alias("column"),
                                                F.col("cell.value").alias("value"))


def domain_violations(products: DataFrame, tasks: DataFrame, domains: dict) -> DataFrame:
    """Every non-blank cell outside its allowed list, one row per offending cell.

    Lists are tiny and fixed, so membership is an ``isin`` inside the scan; no
    join is needed. Blank means null or empty text; anything else, even a
    single space, is compared exactly.
    """
    out = _violations(products, "products", domains["products"], task_name=False)
    return out.unionByName(_violations(tasks, "tasks", domains["tasks"], task_name=True))


def clean_rows(df: DataFrame, domains: dict[str, list[str]]) -> DataFrame:
    """Rows whose checked cells are all blank or allowed."""
    ok = F.lit(True)
    for c, allowed in domains.items():
        ok = ok & (F.col(c).isNull() | (F.col(c) == "") | F.col(c).isin(*allowed))
    return df.where(ok)


def validate_sheets(products: DataFrame, tasks: DataFrame, out_dir: str, domains: dict = FULL_DOMAINS) -> DataFrame:
    """Write the violations table and the clean rows of each sheet; return the violations."""
    spark = products.sparkSession
    domain_violations(products, tasks, domains).write.mode("overwrite").parquet(f"{out_dir}/violations")
    clean_rows(products, domains["products"]).write.mode("overwrite").parquet(f"{out_dir}/products_clean")
    clean_rows(tasks, domains["tasks"]).write.mode("overwrite").parquet(f"{out_dir}/tasks_clean")
    return spark.read.parquet(f"{out_dir}/violations")


def run_coin_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coin_economy(read_table(spark, tables_dir, "economy"))


def run_domain_violations_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_violations(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "tasks"),
                             COMPACT_DOMAINS)


def run_product_sheet_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from adpulse.session import scratch_path
    return validate_sheets(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "tasks"),
                           scratch_path(spark, "sheet_validation"))

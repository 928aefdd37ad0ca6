"""Inventory KPIs over clean inventory records (and shipments where joined).

Reports that pair inventory records with every shipment of the same
warehouse are computed by eager aggregation: both sides are reduced to
per-warehouse (or per warehouse and category) summaries first, and the
pair counts and sums follow arithmetically (records x shipments), so the
record-by-shipment product is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, flag_is, rows, share
from cargolens.functions.ranking import rank_by, top_k

PAIR = ["Warehouse_ID", "Category"]


def carry():
    """Stock held times unit carrying cost (null when either is missing)."""
    return col("Stock_On_Hand") * col("Carrying_Cost_Per_Unit")


def category_inventory_summary(ci: DataFrame) -> DataFrame:
    return (ci.where(col("Category").isNotNull()).groupBy("Category")
            .agg(rows().alias("records"),
                 F.avg("Stock_On_Hand").alias("avg_stock_on_hand"),
                 F.avg(col("Reorder_Level").cast("double")).alias("avg_reorder_level"),
                 F.avg("Stockout_Days").alias("avg_stockout_days"),
                 F.avg("Carrying_Cost_Per_Unit").alias("avg_carrying_cost"),
                 F.avg(col("Reorder_Flag").cast("double")).alias("avg_reorder_flag")))


def _keyed_pairs(ci: DataFrame) -> DataFrame:
    return ci.where(col("Warehouse_ID").isNotNull() & col("Category").isNotNull())


def category_stockout_reorder_top5(ci: DataFrame, k: int = 5) -> DataFrame:
    per = (_keyed_pairs(ci).groupBy("Category", "Warehouse_ID")
           .agg(F.avg("Stockout_Days").alias("avg_stockout_days"),
                F.avg(col("Reorder_Flag").cast("double")).alias("avg_reorder_flag")))
    order = [("avg_stockout_days", True), ("avg_reorder_flag", True), ("Category", False), ("Warehouse_ID", False)]
    return top_k(per, order, k).select("rank", "Category", "Warehouse_ID", "avg_stockout_days",
                                       "avg_reorder_flag")


def turnover_by_category(ci: DataFrame, cp: DataFrame) -> DataFrame:
    """Record-weighted mean turnover per (warehouse, category).

    Every record of a warehouse carries the same plant turnover, so the
    record-weighted mean equals that turnover: the distinct pairs are joined
    to the plants instead of every record.
    """
    pairs = _keyed_pairs(ci).select(*PAIR).distinct()
    return (pairs.join(cp.select("Warehouse_ID", "Inventory_Turnover_Ratio"), "Warehouse_ID", "left")
            .select("Warehouse_ID", "Category", F.col("Inventory_Turnover_Ratio").alias("avg_turnover")))


def warehouse_shipment_counts(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
            .agg(rows().alias("shipment_count")))


def slow_category(ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per category: means of stock and carrying cost, record-weighted mean shipment count
    of the holding warehouses, and total carrying cost."""
    per_pair = (ci.where(col("Category").isNotNull()).groupBy(*PAIR)
                .agg(rows().alias("n"), F.sum("Stock_On_Hand").alias("s_stock"),
                     F.count("Stock_On_Hand").alias("c_stock"),
                     F.sum("Carrying_Cost_Per_Unit").alias("s_cc"), F.count("Carrying_Cost_Per_Unit").alias("c_cc"),
                     F.sum(carry()).alias("s_carry")))
    joined = per_pair.join(warehouse_shipment_counts(cs), "Warehouse_ID", "left")
    has = F.col("shipment_count").isNotNull()
    return (joined.groupBy("Category")
            .agg(F.try_divide(F.sum("s_stock"), F.sum("c_stock").cast("double")).alias("avg_stock_on_hand"),
                 F.try_divide(F.sum("s_cc"), F.sum("c_cc").cast("double")).alias("avg_carrying_cost"),
                 F.try_divide(F.sum(F.when(has, F.col("n") * F.col("shipment_count"))).cast("double"),
                              F.sum(F.when(has, F.col("n"))).cast("double")).alias("avg_shipment_count"),
                 F.coalesce(F.sum("s_carry"), F.lit(0.0)).alias("total_carrying_cost")))


def category_region_cost(ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per (category, region): mean carrying cost of records whose warehouse shipped to the
    region and the record-weighted mean of the warehouse's average cost to that region."""
    transport = (cs.where(col("Warehouse_ID").isNotNull() & col("Destination_Region").isNotNull())
                 .groupBy("Warehouse_ID", "Destination_Region")
                 .agg(F.avg("Shipment_Cost").alias("avg_cost")))
    per_pair = (ci.where(col("Category").isNotNull() & col("Warehouse_ID").isNotNull()).groupBy(*PAIR)
                .agg(rows().alias("n"), F.sum("Carrying_Cost_Per_Unit").alias("s_cc"),
                     F.count("Carrying_Cost_Per_Unit").alias("c_cc")))
    joined = per_pair.join(transport, "Warehouse_ID", "inner")
    has = F.col("avg_cost").isNotNull()
    return (joined.groupBy("Category", "Destination_Region")
            .agg(F.try_divide(F.sum("s_cc"), F.sum("c_cc").cast("double")).alias("avg_carrying_cost"),
                 F.try_divide(F.sum(F.when(has, F.col("n") * F.col("avg_cost"))),
                              F.sum(F.when(has, F.col("n"))).cast("double")).alias("avg_transport_cost")))


def stockout_reorder(ci: DataFrame) -> DataFrame:
    return (ci.groupBy(*PAIR)
            .agg(F.sum("Stockout_Days").alias("total_stockout_days"),
                 F.sum(flag_is("Reorder_Flag", 1)).cast("bigint").alias("reorder_flagged"),
                 rows().alias("records")))


def stock_vs_reorder(ci: DataFrame) -> DataFrame:
    both = col("Stock_On_Hand").isNotNull() & col("Reorder_Level").isNotNull()
    below = F.when(col("Stock_On_Hand") < col("Reorder_Level"), 1).otherwise(0)
    return (ci.groupBy(*PAIR)
            .agg(F.avg("Stock_On_Hand").alias("avg_stock_on_hand"),
                 F.avg(col("Reorder_Level").cast("double")).alias("avg_reorder_level"),
                 F.avg(F.when(both, col("Stock_On_Hand") - col("Reorder_Level"))).alias("avg_gap"),
                 rows().alias("records"), F.sum(below).cast("bigint").alias("below_reorder"))
            .withColumn("pct_below_reorder", share(F.col("below_reorder"), F.col("records"))))


def lead_time_rows(ci: DataFrame) -> DataFrame:
    """Every record with its rank by lead time, then stockout days (longest first, nulls last)."""
    rows_ = ci.select("Warehouse_ID", "Category", "Avg_Lead_Time_Days", "Stockout_Days")
    return rank_by(rows_, [("Avg_Lead_Time_Days", True), ("Stockout_Days", True)], "lead_rank")


def carrying_cost_by_pair(ci: DataFrame) -> DataFrame:
    return (ci.groupBy(*PAIR)
            .agg(F.avg("Carrying_Cost_Per_Unit").alias("avg_carrying_cost"),
                 F.sum(carry()).alias("total_carrying_cost")))


def carrying_total_top10(ci: DataFrame, k: int = 10) -> DataFrame:
    per = (_keyed_pairs(ci).groupBy(*PAIR)
           .agg(F.coalesce(F.sum(carry()), F.lit(0.0)).alias("total_carrying_cost")))
    order = [("total_carrying_cost", True), ("Warehouse_ID", False), ("Category", False)]
    return top_k(per, order, k).select("rank", "Warehouse_ID", "Category", "total_carrying_cost")


def expensive_stockouts(ci: DataFrame) -> DataFrame:
    """Pairs whose mean unit carrying cost beats the record-level mean (a scalar subquery)."""
    overall = ci.agg(F.avg("Carrying_Cost_Per_Unit")).scalar()
    return (ci.groupBy(*PAIR)
            .agg(F.avg("Carrying_Cost_Per_Unit").alias("avg_carrying_cost"),
                 F.sum("Stockout_Days").alias("total_stockout_days"))
            .where(F.col("avg_carrying_cost") > overall))


def _pair_with_shipments(ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per (warehouse, category) record summaries with the warehouse's shipment count (nD)."""
    per_pair = (ci.groupBy(*PAIR)
                .agg(rows().alias("n_records"), F.avg("Stock_On_Hand").alias("avg_stock_on_hand"),
                     F.avg("Carrying_Cost_Per_Unit").alias("avg_carrying_cost"),
                     F.sum(carry()).alias("s_carry")))
    counts = warehouse_shipment_counts(cs).withColumnRenamed("shipment_count", "n_shipments")
    return (per_pair.join(counts, "Warehouse_ID", "left")
            .withColumn("n_shipments", F.coalesce(F.col("n_shipments"), F.lit(0)).cast("bigint")))


def slow_movers(ci: DataFrame, cs: DataFrame, threshold: int = 10) -> DataFrame:
    """Pairs whose record x shipment link count is below ``threshold``.

    Links = records x shipments of the warehouse; means over the links equal
    the plain record means (every record is repeated equally).
    """
    return (_pair_with_shipments(ci, cs)
            .withColumn("shipment_links", (F.col("n_records") * F.col("n_shipments")).cast("bigint"))
            .where(F.col("shipment_links") < threshold)
            .select("Warehouse_ID", "Category", "avg_stock_on_hand", "avg_carrying_cost", "shipment_links"))


def slow_movers_corrected(ci: DataFrame, cs: DataFrame, threshold: int = 10) -> DataFrame:
    """Every pair with the real number of shipments of its warehouse; ``slow_mover`` marks those below ``threshold``."""
    return _pair_with_shipments(ci, cs).select(
        "Warehouse_ID", "Category", "avg_stock_on_hand", "avg_carrying_cost", F.col("n_shipments").alias("shipment_count"),
        (F.col("n_shipments") < threshold).alias("slow_mover"))


def high_cost_low_volume(ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Pairs with joined carrying cost above average and joined shipment count below average."""
    pairs = (_pair_with_shipments(ci, cs)
             .select("Warehouse_ID", "Category",
                     (F.col("s_carry") * F.greatest(F.col("n_shipments"), F.lit(1))).alias("carrying_cost"),
                     (F.col("n_records") * F.col("n_shipments")).cast("bigint").alias("shipment_links")))
    avg_cost = pairs.agg(F.avg("carrying_cost")).scalar()
    avg_links = pairs.agg(F.avg("shipment_links")).scalar()
    return pairs.where((F.col("carrying_cost") > avg_cost) & (F.col("shipment_links") < avg_links))


def below_reorder_top10(ci: DataFrame, k: int = 10) -> DataFrame:
    per = (_keyed_pairs(ci).groupBy("Category", "Warehouse_ID")
           .agg(F.avg(col("Reorder_Flag").cast("double")).alias("reorder_share")))
    order = [("reorder_share", True), ("Category", False), ("Warehouse_ID", False)]
    return top_k(per, order, k).select("rank", "Category", "Warehouse_ID", "reorder_share")


def lead_time_risk_top5(ci: DataFrame, k: int = 5) -> DataFrame:
    per = (_keyed_pairs(ci).groupBy(*PAIR)
           .agg(F.avg("Avg_Lead_Time_Days").alias("avg_lead_time"),
                F.avg("Stockout_Days").alias("avg_stockout_days")))
    order = [("avg_lead_time", True), ("Warehouse_ID", False), ("Category", False)]
    return top_k(per, order, k).select("rank", "Warehouse_ID", "Category", "avg_lead_time", "avg_stockout_days")


def inventory_risk(ci: DataFrame, warehouse: str) -> DataFrame:
    """Risky categories of one warehouse: stockouts, or mean stock below mean reorder level."""
    return (ci.where(col("Warehouse_ID") == F.lit(warehouse)).groupBy("Warehouse_ID", "Category")
            .agg(F.sum("Stockout_Days").alias("total_stockout_days"),
                 F.avg("Stock_On_Hand").alias("avg_stock_on_hand"),
                 F.avg(col("Reorder_Level").cast("double")).alias("avg_reorder_level"),
                 F.avg("Carrying_Cost_Per_Unit").alias("avg_carrying_cost"))
            .where((F.col("total_stockout_days") > 0) | (F.col("avg_stock_on_hand") < F.col("avg_reorder_level"))))


def category_column_names(categories) -> list:
    """Output column names for category values, unique without regard to letter case.

    Spark resolves column names case-insensitively, so values such as 'Toys'
    and 'TOYS' cannot both be column names. The first value (in the given
    order) keeps its text; a later one that clashes gets '_2', '_3', ...
    """
    seen = set()
    names = []
    for value in categories:
        base = "null" if value is None else str(value)
        name, k = base, 1
        while name.lower() in seen or name.lower() in ("warehouse_id", "matrix"):
            k += 1
            name = f"{base}_{k}"
        seen.add(name.lower())
        names.append(name)
    return names


def category_pivots(ci: DataFrame, cp: DataFrame) -> DataFrame:
    """Warehouse x category matrices of mean unit carrying cost and of mean turnover.

    One row per (matrix, warehouse), one column per category value; rows
    carry ``matrix`` = 'avg_carrying_cost' or 'avg_turnover'. The category
    values (a small domain) are read once to fix the column layout; each
    matrix is then one conditional aggregation per warehouse, so no group
    ever holds more than one value per category.
    """
    keyed = _keyed_pairs(ci)
    categories = sorted(r[0] for r in keyed.select("Category").distinct().collect())
    names = category_column_names(categories)
    cost = keyed.groupBy(*PAIR).agg(F.avg("Carrying_Cost_Per_Unit").alias("value"))
    turnover = turnover_by_category(ci, cp).withColumnRenamed("avg_turnover", "value")
    parts = []
    for matrix, long in (("avg_carrying_cost", cost), ("avg_turnover", turnover)):
        cells = [F.max(F.when(F.col("Category") == F.lit(c), F.col("value"))).alias(n)
                 for c, n in zip(categories, names)]
        parts.append(long.groupBy("Warehouse_ID").agg(*cells)
                     .select(F.lit(matrix).alias("matrix"), "Warehouse_ID", *names))
    return parts[0].unionByName(parts[1])

"""Row-level change logic shared by batch backfills and streaming jobs.

Each function is a plain DataFrame transformation, so the same code runs on
a full table, on one micro-batch of a stream, or inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, round_half_up, rows

QUALITY_LOG_COLUMNS = ["Warehouse_ID", "Destination_Region", "Carrier_Name", "Delivery_Mode", "Shipment_Status",
                       "Delivery_Accuracy_Flag", "Damage_Flag"]
STOCK_VALUE_COLUMNS = ["Warehouse_ID", "Category", "Stock_On_Hand", "Reorder_Level", "Reorder_Flag",
                       "Avg_Lead_Time_Days", "Stockout_Days", "Carrying_Cost_Per_Unit"]


def needs_quality_log(df: DataFrame):
    """Late (flag present and not 1) or damaged; a null flag alone never qualifies."""
    late = col("Delivery_Accuracy_Flag").isNotNull() & (col("Delivery_Accuracy_Flag") != 1)
    return F.coalesce(late, F.lit(False)) | F.coalesce(col("Damage_Flag") == 1, F.lit(False))


def quality_log_rows(df: DataFrame, run_tag: str) -> DataFrame:
    """Log rows for the qualifying shipments of ``df``.

    ``log_key`` = run tag + a per-row id unique within the run, so repeated
    shipments get distinct keys and runs (or micro-batches) never collide.
    """
    q = df.where(needs_quality_log(df))
    return q.select(
        F.concat_ws("-", F.lit(run_tag), F.monotonically_increasing_id().cast("string")).alias("log_key"),
        *[col(c) for c in QUALITY_LOG_COLUMNS],
        round_half_up(col("Shipment_Cost")).alias("Shipment_Cost"),
        F.current_timestamp().alias("logged_at"))


def recompute_reorder_flag(df: DataFrame) -> DataFrame:
    """Reorder_Flag = 1 when stock and level are present and stock < level, else 0."""
    flag = F.when(col("Stock_On_Hand").isNotNull() & col("Reorder_Level").isNotNull()
                  & (col("Stock_On_Hand") < col("Reorder_Level")), 1).otherwise(0)
    return df.withColumn("Reorder_Flag", flag.cast("int"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per record: whether it has an insert and its latest change (changed_at, then change_id).

    ``max`` over a struct is a partial aggregation, so a record with millions
    of updates is reduced on the map side like any other key. Re-sent copies
    of a change are the same struct and change nothing.
    """
    latest = F.max(F.struct(col("changed_at"), col("change_id"), *[col(c) for c in STOCK_VALUE_COLUMNS]))
    return (changes.groupBy("record_id")
            .agg(F.max(F.when(col("change_type") == "insert", True).otherwise(False)).alias("has_insert"),
                 latest.alias("latest")))


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two ``latest_changes`` frames (outer join on record_id)."""
    s, b = state.alias("s"), batch.alias("b")
    joined = s.join(b, F.col("s.record_id") == F.col("b.record_id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("s.record_id"), F.col("b.record_id")).alias("record_id"),
        (F.coalesce(F.col("s.has_insert"), F.lit(False)) | F.coalesce(F.col("b.has_insert"), F.lit(False)))
        .alias("has_insert"),
        F.greatest(F.col("s.latest"), F.col("b.latest")).alias("latest"))


def current_inventory(latest: DataFrame) -> DataFrame:
    """Current-state records (those with an insert) with the reorder flag recomputed."""
    cur = latest.where(F.col("has_insert")).select(
        "record_id", *[F.col(f"latest.{c}").alias(c) for c in STOCK_VALUE_COLUMNS],
        F.col("latest.changed_at").alias("last_changed_at"))
    return recompute_reorder_flag(cur)


def monthly_stockout_trend(changes: DataFrame, service: DataFrame) -> DataFrame:
    """Inventory at each month's end beside the month's service rates, per warehouse.

    ``service`` has one row per warehouse and month with shipments (``monthly_trend``). A record counts for
    a month if it was inserted by then, with the values of its latest change so far. Records aren't repeated for
    every month: each state enters the running totals of its warehouse in the month it begins
    and leaves them in the month of the record's next change.
    """
    month = F.trunc(F.to_date("changed_at"), "month").alias("month_start")
    states = (changes.groupBy("record_id", month)
              .agg(F.max(col("change_type") == "insert").alias("insert"),
                   F.max(F.struct("changed_at", "change_id", "Warehouse_ID", "Stockout_Days")).alias("latest")))
    record = Window.partitionBy("record_id").orderBy("month_start")
    states = (states.withColumn("inserted", F.max("insert").over(record))
              .withColumn("until", F.lead("month_start").over(record)).where("inserted"))
    moves = states.select(
        F.col("latest.Warehouse_ID").alias("Warehouse_ID"), F.col("latest.Stockout_Days").alias("days"),
        F.explode(F.array(F.struct(F.col("month_start"), F.lit(1).alias("sign")),
                          F.struct(F.col("until").alias("month_start"), F.lit(-1).alias("sign")))).alias("move"))
    moves = moves.select("Warehouse_ID", "move.month_start", F.col("move.sign").alias("records"),
                         (F.col("move.sign") * F.col("days")).alias("days"),
                         F.when(F.col("days").isNotNull(), F.col("move.sign")).alias("known"))
    none = [F.lit(None).cast("int").alias(c) for c in ("records", "days", "known")]
    wanted = (changes.select("Warehouse_ID", month).unionAll(service.select("Warehouse_ID", "month_start"))
              .where("Warehouse_ID is not null").distinct())
    so_far = Window.partitionBy("Warehouse_ID").orderBy("month_start")
    totals = (moves.where("Warehouse_ID is not null and month_start is not null")
              .unionAll(wanted.select("Warehouse_ID", "month_start", *none))
              .groupBy("Warehouse_ID", "month_start")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "days", "known")])
              .select("Warehouse_ID", "month_start", *[F.sum(c).over(so_far).alias(c) for c in ("records", "days", "known")]))
    return (wanted.join(totals, ["Warehouse_ID", "month_start"]).join(service, ["Warehouse_ID", "month_start"], "left")
            .select("Warehouse_ID", "month_start", F.col("records").alias("stock_records"),
                    F.try_divide(F.col("days").cast("double"), F.col("known")).alias("avg_stockout_days"),
                    F.coalesce("total_shipments", F.lit(0)).cast("bigint").alias("total_shipments"),
                    "on_time_rate", "damage_rate"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Warehouse months whose shipment count differs between two ``monthly_trend`` results, with both sets of figures."""
    def side(trend: DataFrame, name: str) -> DataFrame:
        return trend.select("Warehouse_ID", "month_start", F.col("total_shipments").alias(f"shipments_{name}"),
                            F.col("on_time_rate").alias(f"on_time_rate_{name}"), F.col("damage_rate").alias(f"damage_rate_{name}"))

    counts = [F.coalesce(f"shipments_{n}", F.lit(0)).cast("bigint").alias(f"shipments_{n}") for n in ("before", "after")]
    return (side(before, "before").join(side(after, "after"), ["Warehouse_ID", "month_start"], "full")
            .select("Warehouse_ID", "month_start", *counts, "on_time_rate_before", "on_time_rate_after",
                    "damage_rate_before", "damage_rate_after")
            .where("shipments_before != shipments_after"))


def feed_quality_counts(df: DataFrame) -> DataFrame:
    """Per warehouse (null is a group): shipments, on-time, late and damaged counts."""
    late = F.when(col("Delivery_Accuracy_Flag").isNotNull() & (col("Delivery_Accuracy_Flag") != 1), 1).otherwise(0)
    return (df.groupBy("Warehouse_ID")
            .agg(rows().alias("shipments"),
                 F.sum(F.when(col("Delivery_Accuracy_Flag") == 1, 1).otherwise(0)).cast("bigint").alias("on_time"),
                 F.sum(late).cast("bigint").alias("late"),
                 F.sum(F.when(col("Damage_Flag") == 1, 1).otherwise(0)).cast("bigint").alias("damaged")))


def with_on_time_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("on_time_rate", F.try_divide(F.col("on_time").cast("double"),
                                                          F.col("shipments").cast("double")))

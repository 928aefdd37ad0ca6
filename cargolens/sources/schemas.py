"""Declared schemas of the raw and clean logistics tables.

Every reader uses these instead of inferring types, so a file with a drifted
type fails loudly at read time instead of silently changing query results.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLANTS = _schema(
    ("Warehouse_ID", StringType()),
    ("Warehouse_Capacity_Units", IntegerType()),
    ("Current_Inventory_Units", IntegerType()),
    ("Inventory_Turnover_Ratio", DoubleType()),
    ("Order_Fulfilment_Rate", DoubleType()),
    ("Avg_Pick_Pack_Time_Min", IntegerType()),
    ("Warehouse_Utilization_Pct", DoubleType()),
    ("Labour_Hours_Per_Day", IntegerType()),
    ("Operational_Cost_Per_Day", DoubleType()),
)

SHIPMENT_FIELDS = (
    ("Shipment_ID", StringType()),
    ("Warehouse_ID", StringType()),
    ("Destination_Region", StringType()),
    ("Carrier_Name", StringType()),
    ("Delivery_Mode", StringType()),
    ("Shipment_Status", IntegerType()),
    ("Weight", DoubleType()),
    ("Shipment_Cost", DoubleType()),
    ("Dispatch_Date", DateType()),
    ("Delivery_Date", DateType()),
    ("Delivery_Time_Days", IntegerType()),
    ("Delivery_Accuracy_Flag", IntegerType()),
    ("Damage_Flag", IntegerType()),
)
SHIPMENTS = _schema(*SHIPMENT_FIELDS)
SHIPMENT_COLUMNS = [name for name, _ in SHIPMENT_FIELDS]

SHIPMENT_FEED = _schema(*SHIPMENT_FIELDS, ("received_at", TimestampType()))

STOCK_FIELDS = (
    ("Warehouse_ID", StringType()),
    ("Category", StringType()),
    ("Stock_On_Hand", IntegerType()),
    ("Reorder_Level", IntegerType()),
    ("Reorder_Flag", IntegerType()),
    ("Avg_Lead_Time_Days", IntegerType()),
    ("Stockout_Days", IntegerType()),
    ("Carrying_Cost_Per_Unit", DoubleType()),
)
STOCK_LEVELS = _schema(*STOCK_FIELDS)

STOCK_CHANGES = _schema(
    ("change_id", LongType()),
    ("record_id", LongType()),
    ("change_type", StringType()),
    *STOCK_FIELDS,
    ("changed_at", TimestampType()),
)

COST_RUN_REQUESTS = _schema(
    ("run_id", LongType()),
    ("cost_date", DateType()),
    ("requested_at", TimestampType()),
)

RAW_SCHEMAS = {
    "plants": PLANTS,
    "shipments": SHIPMENTS,
    "stock_levels": STOCK_LEVELS,
    "shipment_feed": SHIPMENT_FEED,
    "stock_changes": STOCK_CHANGES,
    "cost_run_requests": COST_RUN_REQUESTS,
}

# Columns capped at interquartile fences by the cleaning jobs; capping turns
# them into doubles.
SHIPMENT_CAPPED = ["Delivery_Time_Days", "Shipment_Cost", "Weight", "Delivery_Delay_Days"]
STOCK_CAPPED = ["Stock_On_Hand", "Avg_Lead_Time_Days", "Stockout_Days", "Carrying_Cost_Per_Unit"]
PLANT_CAPPED = ["Avg_Pick_Pack_Time_Min", "Labour_Hours_Per_Day", "Operational_Cost_Per_Day"]

CLEAN_SHIPMENTS = _schema(
    ("Shipment_ID", StringType()),
    ("Warehouse_ID", StringType()),
    ("Destination_Region", StringType()),
    ("Carrier_Name", StringType()),
    ("Delivery_Mode", StringType()),
    ("Shipment_Status", IntegerType()),
    ("Weight", DoubleType()),
    ("Shipment_Cost", DoubleType()),
    ("Dispatch_Date", DateType()),
    ("Delivery_Date", DateType()),
    ("Delivery_Time_Days", DoubleType()),
    ("Delivery_Accuracy_Flag", IntegerType()),
    ("Damage_Flag", IntegerType()),
    ("Delivery_Delay_Days", DoubleType()),
)

CLEAN_STOCK_LEVELS = _schema(
    ("Warehouse_ID", StringType()),
    ("Category", StringType()),
    ("Stock_On_Hand", DoubleType()),
    ("Reorder_Level", IntegerType()),
    ("Reorder_Flag", IntegerType()),
    ("Avg_Lead_Time_Days", DoubleType()),
    ("Stockout_Days", DoubleType()),
    ("Carrying_Cost_Per_Unit", DoubleType()),
)

CLEAN_PLANTS = _schema(
    ("Warehouse_ID", StringType()),
    ("Warehouse_Capacity_Units", IntegerType()),
    ("Current_Inventory_Units", IntegerType()),
    ("Inventory_Turnover_Ratio", DoubleType()),
    ("Order_Fulfilment_Rate", DoubleType()),
    ("Avg_Pick_Pack_Time_Min", DoubleType()),
    ("Warehouse_Utilization_Pct", DoubleType()),
    ("Labour_Hours_Per_Day", DoubleType()),
    ("Operational_Cost_Per_Day", DoubleType()),
)

QUALITY_LOG = _schema(
    ("log_key", StringType()),
    ("Warehouse_ID", StringType()),
    ("Destination_Region", StringType()),
    ("Carrier_Name", StringType()),
    ("Delivery_Mode", StringType()),
    ("Shipment_Status", IntegerType()),
    ("Delivery_Accuracy_Flag", IntegerType()),
    ("Damage_Flag", IntegerType()),
    ("Shipment_Cost", DecimalType(18, 2)),
    ("logged_at", TimestampType()),
)

DAILY_COST = _schema(
    ("Warehouse_ID", StringType()),
    ("cost_date", DateType()),
    ("total_logistics_cost", DecimalType(18, 2)),
)

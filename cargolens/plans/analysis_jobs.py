"""Statistics, sampling, hypothesis-test and model jobs on a data folder.

The modelling table (every clean shipment with warehouse attributes) and its
30 % sample are written once into the workspace; the test and model jobs read
them from there. Model predictions are kept as a table too, so the metric,
ROC and confusion reports do not retrain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import models as M
from cargolens.operators import statistics as S
from cargolens.plans.cleaning_jobs import CLEAN_TABLES_SQL, clean_plants, clean_shipments, clean_stock_levels
from cargolens.plans.workspace import workspace


def ml_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling table: clean shipments with plant attributes and inventory aggregates (written)."""
    ws = workspace(spark, data_dir)
    return ws.table("ml_base", lambda: S.ml_base(clean_shipments(spark, data_dir), clean_plants(spark, data_dir),
                                                 clean_stock_levels(spark, data_dir)))


def simple_random_sample(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded 30 % sample without replacement of the modelling table (written)."""
    ws = workspace(spark, data_dir)
    return ws.table(f"sample_{fraction}_{seed}".replace(".", "p"),
                    lambda: S.simple_random_sample(ml_base(spark, data_dir), fraction, seed))


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, std, skewness and kurtosis of six key clean columns."""
    cs, ci, cp = clean_shipments(spark, data_dir), clean_stock_levels(spark, data_dir), clean_plants(spark, data_dir)
    return S.column_moments(spark, [
        ("clean_shipments", cs, ["Delivery_Time_Days", "Shipment_Cost"]),
        ("clean_stock_levels", ci, ["Stockout_Days", "Stock_On_Hand"]),
        ("clean_plants", cp, ["Warehouse_Utilization_Pct", "Operational_Cost_Per_Day"])])


def event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical probabilities of delay, damage, stockouts, over-utilisation and high cost."""
    return S.event_probabilities(spark, clean_shipments(spark, data_dir), clean_stock_levels(spark, data_dir),
                                 clean_plants(spark, data_dir))


def population_vs_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of shipment cost in the modelling table and in the sample."""
    return S.group_moments(spark, [("Population", ml_base(spark, data_dir), "Shipment_Cost"),
                                   ("Sample", simple_random_sample(spark, data_dir), "Shipment_Cost")])


def cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of shipment cost, population and sample."""
    return S.histogram(ml_base(spark, data_dir), "Shipment_Cost", "Population").unionByName(
        S.histogram(simple_random_sample(spark, data_dir), "Shipment_Cost", "Sample"))


def cost_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of shipment cost on a 200-point grid, population and sample."""
    return S.gaussian_density(ml_base(spark, data_dir), "Shipment_Cost", "Population").unionByName(
        S.gaussian_density(simple_random_sample(spark, data_dir), "Shipment_Cost", "Sample"))


def bootstrap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 means of 30 shipment costs drawn with replacement (written)."""
    ws = workspace(spark, data_dir)
    return ws.table("bootstrap_means", lambda: S.bootstrap_means(ml_base(spark, data_dir), "Shipment_Cost"))


def bootstrap_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of shipment cost against the skewness of the 500 bootstrap means."""
    return S.group_moments(spark, [("Population", ml_base(spark, data_dir), "Shipment_Cost"),
                                   ("Bootstrap means", bootstrap_means(spark, data_dir), "sample_mean")])


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and density of the bootstrap means (30 bins; 200-point density)."""
    means = bootstrap_means(spark, data_dir)
    hist = S.histogram(means, "sample_mean", "Bootstrap means")
    dens = S.gaussian_density(means, "sample_mean", "Bootstrap means")
    return (hist.select("group", F.lit("histogram").alias("kind"), F.col("bin").alias("index"),
                        F.col("bin_start").alias("x"), F.col("count").cast("double").alias("value"))
            .unionByName(dens.select("group", F.lit("density").alias("kind"), F.col("point").alias("index"),
                                     "x", F.col("density").alias("value"))))


def t_test_one_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sample t-test of the sample's mean delivery time against 5 days."""
    return S.t_test_one_sample(spark, simple_random_sample(spark, data_dir), "Delivery_Time_Days", 5.0)


def t_test_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-test of delivery time: warehouses above 85 % utilisation against the rest."""
    return S.t_test_two_sample(spark, simple_random_sample(spark, data_dir), "Delivery_Time_Days",
                               "Warehouse_Utilization_Pct", 85.0)


def z_test_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-tail z-test of the sample's mean shipment cost against 5000."""
    return S.z_test_upper(spark, simple_random_sample(spark, data_dir), "Shipment_Cost", 5000.0)


def util_damage_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of utilisation category against damage flag in the sample."""
    sample = simple_random_sample(spark, data_dir)
    return S.chi_square_independence(spark, sample, S.util_category(F.col("Warehouse_Utilization_Pct")),
                                     "Damage_Flag")


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten modelling-table columns with the most nulls."""
    return S.null_ranking(ml_base(spark, data_dir))


def regression_inputs(spark: SparkSession, data_dir: str):
    """The selected regression features, __target and each row's random number __u (written), and the features' metadata.

    ``__u`` follows from all features, so the split of the rows doesn't depend on the selection.
    """
    meta = regression_meta(spark, data_dir)

    def build():
        feats, _ = M.regression_features(ml_base(spark, data_dir), meta["medians"], meta["levels"])
        return feats.select(*meta["selected_columns"], "__target", S.row_uniform(feats, 42).alias("__u"))

    return workspace(spark, data_dir).table("regression_features", build), meta


def regression_meta(spark: SparkSession, data_dir: str) -> dict:
    """Medians, text levels, correlations and selection of the regression features (kept)."""
    return workspace(spark, data_dir).value("regression_feature_meta", lambda: _regression_meta(ml_base(spark, data_dir)))


def _regression_meta(base: DataFrame) -> dict:
    cols = [c for c in base.columns if c not in M.ID_COLUMNS]
    medians = M.column_medians(base, M.numeric_columns(base.select(*cols)))
    levels = M.one_hot_levels(base, M.text_columns(base.select(*cols)))
    corr = M.base_correlations(base, medians, levels)
    names = [name for name, _ in corr]
    selected = M.select_top(corr, 5)
    return {"medians": medians, "levels": levels, "names": names, "correlations": corr, "selected": selected,
            "selected_columns": [f"x{names.index(n)}" for n in selected]}


def cost_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every prepared feature with shipment cost; the five strongest selected."""
    meta = regression_meta(spark, data_dir)
    return M.correlations_frame(spark, [tuple(x) for x in meta["correlations"]], meta["selected"])


def cost_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of shipment cost on the five selected features, with test errors."""
    feats, meta = regression_inputs(spark, data_dir)
    train, test = M.split_at(feats, 0.2)
    report = M.linear_regression_report(spark, train, test, meta["selected_columns"], "__target")
    names = dict(zip(meta["selected_columns"], meta["selected"]))
    term = F.coalesce(F.element_at(F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]),
                                   F.col("term")), F.col("term"))
    return report.withColumn("term", term)


def cost_knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour prediction of shipment cost on the selected features."""
    feats, meta = regression_inputs(spark, data_dir)
    train, test = M.split_at(feats, 0.2)
    return M.knn_regression_report(train, test, meta["selected_columns"], "__target", 5)


def on_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row test labels, predictions and class-1 probabilities of both classifiers (written)."""
    ws = workspace(spark, data_dir)

    def build():
        train, test, feats, _ = M.classification_frames(ml_base(spark, data_dir))
        lr = M.logistic_predictions(train, test, feats).select(F.lit("logistic_regression").alias("model"), "*")
        knn = M.knn_classifier_predictions(train, test, feats, 5).select(F.lit("knn").alias("model"), "*")
        return lr.unionByName(knn)

    return ws.table("on_time_predictions", build)


def on_time_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC of the on-time classifiers, best first."""
    return M.classifier_metrics(spark, on_time_predictions(spark, data_dir))


def on_time_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 confusion counts of each on-time classifier."""
    return M.confusion(on_time_predictions(spark, data_dir))


def on_time_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each on-time classifier on its test split."""
    preds = on_time_predictions(spark, data_dir)
    parts = []
    for m in sorted(r[0] for r in preds.select("model").distinct().collect()):
        roc = M.roc_points(preds.where(F.col("model") == m), "label", "probability")
        parts.append(roc.select(F.lit(m).alias("model"), "point", "threshold", "fpr", "tpr"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the raw tables for the jobs whose answer SQL can state.
COLUMN_MOMENTS_SQL = CLEAN_TABLES_SQL + "".join(
    (" UNION ALL " if i else "") + f"""
SELECT '{src}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, median({c}) AS median,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
       CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - m, 3)) / power(var_pop({c}), 1.5) END AS skewness,
       CASE WHEN var_pop({c}) > 0 THEN avg(power({c} - m, 4)) / power(var_pop({c}), 2) - 3 END AS kurtosis
FROM (SELECT {c}, avg({c}) OVER () AS m FROM {src})"""
    for i, (c, src) in enumerate([
        ("Delivery_Time_Days", "clean_shipments"), ("Shipment_Cost", "clean_shipments"),
        ("Stockout_Days", "clean_stock_levels"), ("Stock_On_Hand", "clean_stock_levels"),
        ("Warehouse_Utilization_Pct", "clean_plants"), ("Operational_Cost_Per_Day", "clean_plants")]))

EVENT_PROBABILITIES_SQL = CLEAN_TABLES_SQL + """
SELECT 'p_delay' AS event, avg(CASE WHEN Delivery_Accuracy_Flag = 0 THEN 1 ELSE 0 END) AS probability,
       count(*) AS rows FROM clean_shipments
UNION ALL SELECT 'p_damage', avg(CASE WHEN Damage_Flag = 1 THEN 1 ELSE 0 END), count(*) FROM clean_shipments
UNION ALL SELECT 'p_delay_given_high_cost', avg(CASE WHEN Delivery_Accuracy_Flag = 0 THEN 1 ELSE 0 END), count(*)
  FROM clean_shipments WHERE Shipment_Cost > (SELECT median(Shipment_Cost) FROM clean_shipments)
UNION ALL SELECT 'p_stockout', avg(CASE WHEN Stockout_Days > 0 THEN 1 ELSE 0 END), count(*) FROM clean_stock_levels
UNION ALL SELECT 'p_severe_stockout', avg(CASE WHEN Stockout_Days > 5 THEN 1 ELSE 0 END), count(*)
  FROM clean_stock_levels
UNION ALL SELECT 'p_over_utilisation', avg(CASE WHEN Warehouse_Utilization_Pct > 85 THEN 1 ELSE 0 END), count(*)
  FROM clean_plants
UNION ALL SELECT 'p_high_operational_cost',
  avg(CASE WHEN Operational_Cost_Per_Day > (SELECT median(Operational_Cost_Per_Day) FROM clean_plants)
      THEN 1 ELSE 0 END), count(*) FROM clean_plants
"""

ML_BASE_SQL = CLEAN_TABLES_SQL + """
, inv AS (
  SELECT Warehouse_ID, avg(Stock_On_Hand) AS Avg_Stock_On_Hand, avg(Reorder_Level) AS Avg_Reorder_Level,
         avg(Reorder_Flag) AS Reorder_Frequency, avg(Avg_Lead_Time_Days) AS Avg_Lead_Time_Days_Inv,
         avg(Stockout_Days) AS Avg_Stockout_Days, coalesce(sum(Carrying_Cost_Per_Unit), 0) AS Total_Carrying_Cost
  FROM clean_stock_levels WHERE Warehouse_ID IS NOT NULL GROUP BY Warehouse_ID
)
SELECT s.*, p.Warehouse_Capacity_Units, p.Current_Inventory_Units, p.Inventory_Turnover_Ratio,
       p.Order_Fulfilment_Rate, p.Avg_Pick_Pack_Time_Min, p.Warehouse_Utilization_Pct, p.Labour_Hours_Per_Day,
       p.Operational_Cost_Per_Day, i.Avg_Stock_On_Hand, i.Avg_Reorder_Level, i.Reorder_Frequency,
       i.Avg_Lead_Time_Days_Inv, i.Avg_Stockout_Days, i.Total_Carrying_Cost
FROM clean_shipments s LEFT JOIN clean_plants p ON s.Warehouse_ID = p.Warehouse_ID
LEFT JOIN inv i ON s.Warehouse_ID = i.Warehouse_ID
"""

"""Warehouse x category matrices keep categories that differ only in letter case apart."""

from __future__ import annotations

import pandas as pd
import pytest

from cargolens.operators import inventory as I


def test_column_names_unique_without_case():
    assert I.category_column_names(["Automotive", "TOYS", "Toys", "automotive", "toys"]) == [
        "Automotive", "TOYS", "Toys_2", "automotive_2", "toys_3"]


def test_category_pivots_match_brute_force(spark):
    # Made-up inventory rows: repeated pairs, a null category, case-clashing categories.
    rows = [
        ("W1", "Toys", 2.0), ("W1", "Toys", 4.0), ("W1", "TOYS", 10.0),
        ("W2", "Toys", 1.0), ("W2", None, 7.0), ("W2", "Apparel", None),
        ("W3", "Apparel", 5.0), (None, "Toys", 9.0),
    ]
    ci = spark.createDataFrame(rows, "Warehouse_ID string, Category string, Carrying_Cost_Per_Unit double")
    cp = spark.createDataFrame([("W1", 3.5), ("W2", 1.25)], "Warehouse_ID string, Inventory_Turnover_Ratio double")
    got = {(r["matrix"], r["Warehouse_ID"]): r.asDict() for r in I.category_pivots(ci, cp).collect()}

    pdf = pd.DataFrame(rows, columns=["w", "c", "cost"]).dropna(subset=["w", "c"])
    names = dict(zip(sorted(pdf.c.unique()), I.category_column_names(sorted(pdf.c.unique()))))
    turnover = {"W1": 3.5, "W2": 1.25}
    assert len(got) == 2 * pdf.w.nunique()
    for w in pdf.w.unique():
        for c, name in names.items():
            part = pdf[(pdf.w == w) & (pdf.c == c)]
            cost = got[("avg_carrying_cost", w)][name]
            turn = got[("avg_turnover", w)][name]
            if part.empty:
                assert cost is None and turn is None
            else:
                mean = part.cost.mean()
                assert (cost is None) if pd.isna(mean) else cost == pytest.approx(mean)
                assert turn == turnover.get(w)

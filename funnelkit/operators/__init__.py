"""Table-level operators: outlier rules, imputation, rollups, KPIs, data tests."""

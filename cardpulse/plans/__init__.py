"""End-to-end plans: the fused feature matrix, training and scoring, exports,
and the catalogue of runnable jobs over a folder of tables."""

"""Tests that calibration computes each row's probability once, regardless of the number of bands."""

from dealwright.models import evaluation
from tests.support.compare import collect_sorted_tuples


def test_computes_probability_once_and_excludes_values_outside_bands(spark, capsys):
    probability_expr = "CASE id WHEN 13 THEN NULL WHEN 14 THEN double('NaN') ELSE sqrt(id * id) / 10 END AS chance"
    predictions_df = spark.range(15).selectExpr(
        probability_expr, "1 AS label", "2D AS weight"
    )
    bands_df = evaluation.calibration(predictions_df, [0.0, 0.3, 1.0], "deal")
    bands_df.explain()
    assert capsys.readouterr().out.count("SQRT(") == 1
    actual = collect_sorted_tuples(
        bands_df, "band_no", "band_low", "band_high", "deal_days", "deals"
    )
    assert actual == [(1, 0.0, 0.3, 3, 6.0), (2, 0.3, 1.0, 7, 14.0)]

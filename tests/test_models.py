"""The cancellation classifier beats chance on held-out ids; anomaly scores match a brute-force computation."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from feedstage.operators import models
from feedstage.plans import jobs


def test_classifier_held_out_auc(spark, data_dir):
    scored = jobs.cancellation_classifier(spark, f"{data_dir}/sf0.1").cache()
    assert scored.where(F.col("cancel_probability").isNull()).count() == 0
    held = scored.where(F.col("held_out"))
    share = held.count() / scored.count()
    assert 0.1 < share < 0.3
    assert held.where(F.col("cancelled")).count() > 50
    assert models.roc_auc(held) > 0.58



def test_classifier_keeps_only_what_it_learns_from(spark, data_dir):
    """The lines' other fields are neither parsed nor held for the fit, which numbers all categories in one pass."""
    scored = jobs.cancellation_classifier(spark, f"{data_dir}/sf0.001")
    kept = scored._jdf.queryExecution().optimizedPlan().collectLeaves().head().output()
    assert kept.size() == 4 + len(models.CATEGORICAL) + len(models.NUMERIC)
    assert len(models.cancellation_pipeline().getStages()) == 4


def _lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def _z(x, values):
    med = _lower_median(values)
    devs = [abs(v - med) for v in values]
    mad = _lower_median(devs)
    mean_ad = statistics.fmean(devs)
    if mad > 0:
        z = (x - med) / (models.MAD_SCALE * mad)
    elif mean_ad > 0:
        z = (x - med) / (models.MEAN_AD_SCALE * mean_ad)
    else:
        z = 0.0
    return z


def test_anomaly_scores_match_brute_force(spark):
    # Made-up lines for the test: two accounts, one with a constant lag, an outlier amount, a rare type,
    # and rows with missing dates and amounts.
    rows = []
    for i in range(12):
        rows.append((1, i, " A1 ", "c1", "BUY", 100.0 + i, "2024-01-02", "2024-01-04", "2024-01-02"))
    rows.append((1, 99, "A1", "C1", "SELL", 100000.0, "2024-01-02", "2024-01-04", "2024-01-12"))
    rows.append((1, 100, "A1", "c1", "fee", None, "2024-01-02", None, "2024-01-02"))
    for i in range(5):
        rows.append((2, i, "B2", "x9", "DIVIDEND", 10.0 * (i + 1), "2024-02-01", f"2024-02-0{i + 2}", "2024-02-01"))
    rows.append((2, 9, "B2", None, "DIVIDEND", 5.0, None, "2024-02-03", "2024-02-01"))
    df = spark.createDataFrame(rows, "file_id bigint, line_number int, provideraccountid string, cusip string, "
                                     "trantype string, netamount double, tradedate string, settledate string, asof string")
    df = df.select(
        "file_id", "line_number", "provideraccountid", "cusip", "trantype",
        F.col("netamount").cast("decimal(38,8)").alias("netamount"),
        F.to_date("tradedate").alias("tradedate"), F.to_date("settledate").alias("settledate"),
        F.to_date("asof").alias("asof"),
    )
    got = {(r.file_id, r.line_number): r for r in models.transaction_anomaly_scores(df).collect()}
    assert len(got) == len(rows)

    import datetime as dt

    def d(s):
        return dt.date.fromisoformat(s) if s else None

    lines = []
    for f, ln, acct, cus, tt, amt, td, sd, ao in rows:
        lines.append(dict(key=(f, ln), acct=acct.strip(), sec=cus.strip().upper() if cus else None,
                          tt=tt.strip().upper(), amt=math.log1p(abs(amt)) if amt is not None else None,
                          lag=(d(sd) - d(td)).days if sd and td else None,
                          back=(d(ao) - d(td)).days if ao and td else None))
    for ln in lines:
        same_acct = [x for x in lines if x["acct"] == ln["acct"]]
        same_sec = [x for x in same_acct if x["sec"] == ln["sec"] and ln["sec"] is not None]
        amt_vals = [x["amt"] for x in same_sec if x["amt"] is not None]
        exp_amt = _z(ln["amt"], amt_vals) if ln["amt"] is not None and amt_vals else 0.0
        lag_vals = [x["lag"] for x in same_acct if x["lag"] is not None]
        exp_lag = _z(ln["lag"], lag_vals) if ln["lag"] is not None else 0.0
        back_vals = [x["back"] for x in same_acct if x["back"] is not None]
        exp_back = _z(ln["back"], back_vals) if ln["back"] is not None else 0.0
        rarity = -math.log(sum(1 for x in same_acct if x["tt"] == ln["tt"]) / len(same_acct))
        g = got[ln["key"]]
        assert g.amount_z == pytest.approx(exp_amt, abs=1e-9), ln
        assert g.lag_z == pytest.approx(exp_lag, abs=1e-9), ln
        assert g.backdate_z == pytest.approx(exp_back, abs=1e-9), ln
        assert g.type_rarity == pytest.approx(rarity, abs=1e-9), ln
        assert g.score == pytest.approx(abs(exp_amt) + abs(exp_lag) + abs(exp_back) + rarity, abs=1e-9)
    outlier = got[(1, 99)]
    assert outlier.score == max(r.score for r in got.values())

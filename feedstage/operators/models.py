"""Learned and statistical scores over cleaned transaction lines.

``cancellation_classifier`` learns which transactions are later cancelled and
scores new lines; ``transaction_anomaly_scores`` scores how unusual each line is
for its account and security. Both run on Spark end to end: features are native
column expressions, the classifier is ``pyspark.ml`` logistic regression (its
optimiser aggregates gradients across partitions), and the anomaly statistics
are grouped quantile sketches of fixed size, so a hot account or security
costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null, is_present, trim_upper

# ---------------------------------------------------------------------------
# Cancellation classifier
# ---------------------------------------------------------------------------

CATEGORICAL = ("trantype_u", "provider_s", "sourceorigin_u", "assetclass_u", "auditstatus_u")
NUMERIC = (
    "log_amount", "is_outflow", "log_shares", "backdate_days", "settle_lag", "trade_dow",
    "has_comment", "amount_missing", "cross_currency",
)


def signed_log(c: F.Column) -> F.Column:
    """log(1 + |c|) with the sign of ``c``: large values count for less and stay in order."""
    return F.signum(c) * F.log1p(F.abs(c))


def cancellation_labels(lines: DataFrame) -> DataFrame:
    """Non-cancel lines with an id, labelled 1 when a cancel line with that id landed at or after the line.

    Cancel lines are reduced to the latest landing time per id before the join,
    so the join is one row per id on the cancel side.
    """
    pid = blank_to_null("proprietaryid")
    cancels = (
        lines.where(is_present("cancelcode"))
        .select(pid.alias("pid"), "modification_time")
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.max("modification_time").alias("cancelled_at"))
    )
    base = lines.where(~is_present("cancelcode")).withColumn("pid", pid).where(F.col("pid").isNotNull())
    later = F.coalesce(F.col("cancelled_at") >= F.col("modification_time"), F.lit(False))
    return base.join(cancels, "pid", "left").withColumn("cancelled", later.cast("double"))


def cancellation_features(lines: DataFrame) -> DataFrame:
    """Model features as native columns; missing values become 0 with an indicator where it matters."""
    amount = F.col("netamount").cast("double")
    return lines.select(
        "*",
        F.coalesce(trim_upper("trantype"), F.lit("?")).alias("trantype_u"),
        F.coalesce(F.col("providerid").cast("string"), F.lit("?")).alias("provider_s"),
        F.coalesce(trim_upper("sourceorigin"), F.lit("?")).alias("sourceorigin_u"),
        F.coalesce(trim_upper("assetclass"), F.lit("?")).alias("assetclass_u"),
        F.coalesce(trim_upper("auditstatus"), F.lit("?")).alias("auditstatus_u"),
        F.coalesce(F.log1p(F.abs(amount)), F.lit(0.0)).alias("log_amount"),
        F.coalesce((amount < 0).cast("double"), F.lit(0.0)).alias("is_outflow"),
        F.coalesce(F.log1p(F.abs(F.col("shares").cast("double"))), F.lit(0.0)).alias("log_shares"),
        F.coalesce(signed_log(F.datediff("asof", "tradedate")), F.lit(0.0)).alias("backdate_days"),
        F.coalesce(signed_log(F.datediff("settledate", "tradedate")), F.lit(0.0)).alias("settle_lag"),
        F.coalesce(F.dayofweek("tradedate"), F.lit(0)).cast("double").alias("trade_dow"),
        is_present("comment").cast("double").alias("has_comment"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.coalesce((trim_upper("localcurrency") != trim_upper("basecurrency")).cast("double"), F.lit(0.0))
        .alias("cross_currency"),
    )


def cancellation_pipeline(max_iter: int = 20, reg: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="cancelled", weightCol="weight",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def held_out(seed: int = 7, percent: int = 20) -> F.Column:
    """True for the ids held out from training: a hash of the id, so all lines of one transaction fall together."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("pid")), F.lit(100)) < F.lit(percent)


def cancellation_classifier(lines: DataFrame, held_out_percent: int = 20, seed: int = 7):
    """Train on most transaction ids and score every line; the held-out ids are the model's unseen lines.

    Lines are split by a hash of their transaction id, so repeats, rewrites
    and resends of one transaction land on the same side. Classes are balanced
    with weights, since cancelled transactions are rare (one scalar: the
    training positive rate). Returns ``(model, scored)``: ``scored`` has one row
    per non-cancel line with an id — its key, id, observed outcome, cancel
    probability and ``held_out`` (true for lines of ids the model never saw,
    on which its accuracy is measured).
    """
    # Kept for the fit's many passes (label rate, indexers, optimiser
    # iterations); a lost block is recomputed from its lineage. Without the
    # lines' other fields, those need not be parsed, shuffled or kept.
    labelled = cancellation_features(cancellation_labels(lines)).select("file_id", "line_number", "pid", "cancelled", *CATEGORICAL, *NUMERIC)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    test_side = held_out(seed, held_out_percent)
    train = labelled.where(~test_side)
    rate = train.agg(F.avg("cancelled")).first()[0] or 0.0
    pos_w = 0.5 / rate if rate > 0 else 1.0
    neg_w = 0.5 / (1 - rate) if rate < 1 else 1.0
    weight = F.when(F.col("cancelled") > 0, F.lit(pos_w)).otherwise(F.lit(neg_w))
    model = cancellation_pipeline().fit(train.withColumn("weight", weight))
    scored = model.transform(labelled.withColumn("weight", F.lit(1.0)))
    out = scored.select(
        "file_id", "line_number", F.col("pid").alias("proprietaryid"),
        F.col("cancelled").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        test_side.alias("held_out"),
    )
    return model, out


def roc_auc(scored: DataFrame, score: str = "cancel_probability", label: str = "cancelled") -> float:
    """Area under the ROC curve of a scored, labelled DataFrame (pass the held-out rows to measure accuracy)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double").alias("label")))


# ---------------------------------------------------------------------------
# Anomaly scores
# ---------------------------------------------------------------------------

MAD_SCALE = 1.4826
MEAN_AD_SCALE = 1.253314


def _robust_z(x: str, prefix: str) -> F.Column:
    """Modified z-score (Iglewicz and Hoaglin).

    (x - median) / (1.4826 * MAD); when the MAD is 0, the mean absolute
    deviation scaled by 1.253314 stands in; when that is 0 too, the score is 0.
    """
    dev = F.col(x) - F.col(f"{prefix}_med")
    mad, mean_ad = F.col(f"{prefix}_mad"), F.col(f"{prefix}_meanad")
    return (
        F.when(mad > 0, dev / (F.lit(MAD_SCALE) * mad))
        .when(mean_ad > 0, dev / (F.lit(MEAN_AD_SCALE) * mean_ad))
        .otherwise(F.lit(0.0))
    )


SALTS = 16


def _median_mad(df: DataFrame, keys: list[str], value: str, prefix: str, accuracy: int) -> DataFrame:
    """Per key: lower median of ``value``, and the lower median and mean of absolute deviations from it.

    Lines meet their key's median in ``SALTS`` shares, so that the lines of a
    very common key are aggregated by many tasks before they come together.
    """
    med = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, 0.5, accuracy).alias(f"{prefix}_med")
    )
    shares = med.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = df.withColumn("salt", F.pmod(F.xxhash64("file_id", "line_number"), F.lit(SALTS)).cast("int"))
    dev = salted.join(shares, [*keys, "salt"]).select(*keys, F.abs(F.col(value) - F.col(f"{prefix}_med")).alias("d"))
    mad = dev.where(F.col("d").isNotNull()).groupBy(*keys).agg(
        F.percentile_approx("d", 0.5, accuracy).alias(f"{prefix}_mad"), F.avg("d").alias(f"{prefix}_meanad")
    )
    return med.join(mad, keys)


def anomaly_inputs(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id", "line_number",
        blank_to_null("provideraccountid").alias("acct"),
        trim_upper("cusip").alias("sec"),
        F.coalesce(trim_upper("trantype"), F.lit("?")).alias("ttype"),
        F.log1p(F.abs(F.col("netamount").cast("double"))).alias("amt"),
        F.datediff("settledate", "tradedate").cast("double").alias("lag"),
        F.datediff("asof", "tradedate").cast("double").alias("back"),
    ).where(F.col("acct").isNotNull())


def transaction_anomaly_scores(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per line: robust z-scores of its amount (against its account and security), settlement lag and
    booking delay (against its account), the rarity of its type for the account, and a total score.

    ``amount_z`` compares log(1 + |netamount|) with the account-and-security
    median and MAD (modified z-scores, see ``_robust_z``); ``lag_z`` and ``backdate_z`` compare settlement lag and the
    days from trade date to business date with the account's; ``type_rarity`` is
    -ln(share of the account's lines with this type). ``score`` is the sum of
    the absolute z-scores and the type rarity. Medians are
    lower medians from a quantile sketch (exact for groups under ``accuracy``
    values). Missing inputs contribute 0.
    """
    x = anomaly_inputs(lines).checkpoint()  # read many times below
    sec_stats = _median_mad(x.where(F.col("sec").isNotNull()), ["acct", "sec"], "amt", "amt", accuracy)
    acct_stats = _median_mad(x, ["acct"], "lag", "lag", accuracy).join(
        _median_mad(x, ["acct"], "back", "back", accuracy), ["acct"], "full"
    )
    type_counts = x.groupBy("acct", "ttype").agg(F.count(F.lit(1)).alias("n_type"))
    acct_types = type_counts.groupBy("acct").agg(
        F.map_from_entries(F.collect_list(F.struct("ttype", "n_type"))).alias("type_counts"),
        F.sum("n_type").alias("n_acct"),
    )
    per_acct = acct_types.join(acct_stats, "acct", "left")
    scored = x.join(sec_stats, ["acct", "sec"], "left").join(per_acct, "acct", "left")
    amount_z = F.coalesce(_robust_z("amt", "amt"), F.lit(0.0))
    lag_z = F.coalesce(_robust_z("lag", "lag"), F.lit(0.0))
    back_z = F.coalesce(_robust_z("back", "back"), F.lit(0.0))
    rarity = -F.log(F.element_at("type_counts", F.col("ttype")) / F.col("n_acct"))
    out = scored.select(
        "file_id", "line_number", F.col("acct").alias("provideraccountid"), F.col("sec").alias("cusip"),
        F.col("ttype").alias("trantype"),
        amount_z.alias("amount_z"), lag_z.alias("lag_z"), back_z.alias("backdate_z"), rarity.alias("type_rarity"),
    )
    return out.withColumn(
        "score", F.abs("amount_z") + F.abs("lag_z") + F.abs("backdate_z") + F.col("type_rarity")
    )

"""Subscriber snapshot cleaning, encoding and churn features.

The snapshot is one row per subscriber; cleaning is row-wise plus one
grouped pass to find ids shared by different rows, so it scales with the
snapshot and never gathers it in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
               "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
               "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
               "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn"]

# Yes/No source columns and their encoded names.
YES_FLAGS = [("Partner", "partner"), ("Dependents", "dependents"), ("PhoneService", "phone_service"),
             ("MultipleLines", "multiple_lines"), ("OnlineSecurity", "online_security"),
             ("OnlineBackup", "online_backup"), ("DeviceProtection", "device_protection"),
             ("TechSupport", "tech_support"), ("StreamingTV", "streaming_tv"),
             ("StreamingMovies", "streaming_movies"), ("PaperlessBilling", "paperless_billing"),
             ("Churn", "churn")]

# One-hot levels: (source column, exact value, encoded name).
ONE_HOT = [("InternetService", "DSL", "internet_dsl"), ("InternetService", "Fiber optic", "internet_fiber_optic"),
           ("InternetService", "No", "internet_no"),
           ("Contract", "Month-to-month", "contract_month_to_month"), ("Contract", "One year", "contract_one_year"),
           ("Contract", "Two year", "contract_two_year"),
           ("PaymentMethod", "Bank transfer (automatic)", "payment_bank_transfer"),
           ("PaymentMethod", "Credit card (automatic)", "payment_credit_card"),
           ("PaymentMethod", "Electronic check", "payment_electronic_check"),
           ("PaymentMethod", "Mailed check", "payment_mailed_check")]

CLEAN_COLUMNS = ["customer_id", "gender_male", "senior_citizen", "partner", "dependents", "tenure",
                 "phone_service", "multiple_lines", "online_security", "online_backup", "device_protection",
                 "tech_support", "streaming_tv", "streaming_movies", "paperless_billing", "monthly_charges",
                 "total_charges", *[n for _, _, n in ONE_HOT], "churn"]

SERVICE_FLAGS = ["phone_service", "multiple_lines", "online_security", "online_backup", "device_protection",
                 "tech_support", "streaming_tv", "streaming_movies"]

FEATURES = ["senior_citizen", "partner", "dependents", "tenure", "phone_service", "multiple_lines",
            "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
            "streaming_movies", "paperless_billing", "monthly_charges", "total_charges",
            *[n for _, _, n in ONE_HOT], "has_family", "num_services", "monthly_per_tenure",
            "total_charges_gap", "is_month_to_month", "is_fiber_optic", "is_electronic_check"]

ID_PATTERN = r"^[0-9]{4}-[A-Z0-9]{5}\z"


def normalise_id(col: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(col, r"^\s+|\s+\z", ""))


def _is(col: str, value: str) -> F.Column:
    return F.col(col).eqNullSafe(F.lit(value)).cast("int")


def encode(raw: DataFrame) -> DataFrame:
    """Binary flags, one-hot levels and numeric charges; keeps ``_charges_ok``."""
    charges = F.trim(F.col("TotalCharges")).try_cast("double")
    total = F.when(charges.isNotNull(), charges).when(F.col("tenure") == 0, F.lit(0.0))
    cols = [normalise_id(F.col("customerID")).alias("customer_id"),
            _is("gender", "Male").alias("gender_male"),
            F.col("SeniorCitizen").cast("int").alias("senior_citizen")]
    names = dict(YES_FLAGS)
    for src in ["Partner", "Dependents"]:
        cols.append(_is(src, "Yes").alias(names[src]))
    cols.append(F.col("tenure").cast("int").alias("tenure"))
    for src in ["PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling"]:
        cols.append(_is(src, "Yes").alias(names[src]))
    cols += [F.col("MonthlyCharges").cast("double").alias("monthly_charges"), total.alias("total_charges")]
    cols += [_is(src, v).alias(n) for src, v, n in ONE_HOT]
    cols.append(_is("Churn", "Yes").alias("churn"))
    return raw.select(*cols)


def clean_snapshot(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean subscribers, quarantined raw rows with a reason)."""
    distinct = raw.select(*RAW_COLUMNS).distinct().withColumn("_id", normalise_id(F.col("customerID")))
    shared = distinct.groupBy("_id").agg(F.count(F.lit(1)).alias("_copies"))
    tagged = distinct.join(shared, "_id")
    charges = F.trim(F.col("TotalCharges")).try_cast("double")
    reason = (F.when(F.col("_copies") > 1, F.lit("shared_id"))
              .when(charges.isNull() & ~F.coalesce(F.col("tenure") == 0, F.lit(False)), F.lit("missing_charges")))
    tagged = tagged.withColumn("_reason", reason)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(*RAW_COLUMNS, F.col("_reason").alias("reason"))
    clean = encode(tagged.where(F.col("_reason").isNull()).select(*RAW_COLUMNS))
    return clean.select(*CLEAN_COLUMNS), quarantine


def with_features(clean: DataFrame) -> DataFrame:
    """Engineered churn features; drops gender as the model does not use it."""
    num = sum((F.col(c) for c in SERVICE_FLAGS[1:]), F.col(SERVICE_FLAGS[0]))
    out = clean.withColumns({
        "has_family": ((F.col("partner") == 1) | (F.col("dependents") == 1)).cast("int"),
        "num_services": num.cast("int"),
        "monthly_per_tenure": F.col("monthly_charges") / (F.col("tenure") + 1),
        "total_charges_gap": F.col("monthly_charges") * F.col("tenure") - F.col("total_charges"),
        "is_month_to_month": F.col("contract_month_to_month"),
        "is_fiber_optic": F.col("internet_fiber_optic"),
        "is_electronic_check": F.col("payment_electronic_check"),
    })
    return out.select("customer_id", *FEATURES, "churn")


def decoded(source: str) -> F.Column:
    """Category name of a source column from its one-hot levels, null when none is set."""
    return F.coalesce(*[F.when(F.col(flag) == 1, F.lit(value)) for column, value, flag in ONE_HOT if column == source])


def risk_tier(p: F.Column) -> F.Column:
    return (F.when(p > 0.6, "High Risk").when(p > 0.4, "Medium-High Risk")
            .when(p > 0.2, "Medium-Low Risk").otherwise("Low Risk"))


def risk_action(p: F.Column) -> F.Column:
    return (F.when(p > 0.6, "Urgent intervention").when(p > 0.4, "Priority retention offer")
            .when(p > 0.2, "Soft outreach").otherwise("Monitor"))


def tenure_band(tenure: F.Column) -> F.Column:
    """Twelve-month bands, right-closed, lowest edge included: '0-12', '13-24', ..."""
    expr = F.lit(None).cast("string")
    for lo, hi in reversed([(0, 12), (13, 24), (25, 36), (37, 48), (49, 60), (61, 72)]):
        expr = F.when((tenure >= lo) & (tenure <= hi), F.lit(f"{lo}-{hi}")).otherwise(expr)
    return expr

"""Per customer-month features for models of segment movement.

Rows are (customer, month index m) for months the customer is present. All
features look only at month m and earlier: the current and previous state,
how long the customer has held the current state, how many months it has
been present, its activity in month m, and its static attributes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.paths import stage_names

# Activity types counted per customer and month.
EVENT_TYPES = ["APP_LOGIN", "PAYMENT", "STATEMENT_VIEW", "CALL_IN", "SMS_OPEN",
               "DISBURSEMENT", "OFFER_CLICK", "COMPLAINT"]


def customer_months(wide: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """``entity_id, m, month, state, prev_state, next_state, run_length, present_months``."""
    n = len(months)
    arr = F.array(*[F.col(c) for c in stage_names(n)])
    rows = wide.select("entity_id", arr.alias("__s"), F.posexplode(arr).alias("m", "state")).where(
        F.col("state").isNotNull())
    idx = F.col("m")
    prev = F.when(idx > 0, F.element_at("__s", F.greatest(idx, F.lit(1))))
    nxt = F.when(idx < n - 1, F.element_at("__s", F.least(idx + 2, F.lit(n))))
    # Months since the state last differed (or the customer was absent), up to m.
    breaks = F.filter(F.sequence(F.lit(0), idx),
                      lambda j: ~F.element_at(F.col("__s"), j + 1).eqNullSafe(F.col("state")))
    run = idx - F.coalesce(F.array_max(breaks), F.lit(-1))
    present = F.size(F.filter(F.slice("__s", 1, idx + 1), lambda x: x.isNotNull()))
    month_arr = F.array(*[F.lit(d) for d in months])
    return rows.select("entity_id", idx.alias("m"), F.element_at(month_arr, idx + 1).alias("month"),
                       "state", prev.alias("prev_state"), nxt.alias("next_state"),
                       run.cast("int").alias("run_length"), present.cast("int").alias("present_months"))


def monthly_activity(activity: DataFrame) -> DataFrame:
    """Event counts per customer and month, one column per event type.

    Counted per customer and month before any join, so a very active
    customer contributes one row per month.
    """
    events = activity.where(F.col("event_ts").isNotNull()).dropDuplicates(["event_id"])
    aggs = [F.count(F.when(F.col("event_type") == t, 1)).alias(f"n_{t.lower()}") for t in EVENT_TYPES]
    return events.groupBy("entity_id", F.trunc(F.to_date("event_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), *aggs)


ACTIVITY_COLUMNS = ["n_events", "amount"] + [f"n_{t.lower()}" for t in EVENT_TYPES]


def with_features(rows: DataFrame, activity: DataFrame, entities: DataFrame) -> DataFrame:
    """Join month activity and customer attributes onto customer-month rows."""
    act = monthly_activity(activity)
    ent = entities.select("entity_id", "region", "primary_product", "risk_grade", "birth_year", "opened_date")
    out = rows.join(act, ["entity_id", "month"], "left").join(ent, "entity_id", "left")
    fill = {c: 0 for c in ACTIVITY_COLUMNS}
    out = out.fillna(fill)
    return out.withColumns({
        "age": F.coalesce(F.lit(2024) - F.col("birth_year"), F.lit(-1)).cast("double"),
        "tenure_months": F.coalesce(F.months_between(F.col("month"), F.col("opened_date")), F.lit(-1.0)),
        "prev_state": F.coalesce(F.col("prev_state"), F.lit("(absent)")),
        "region": F.coalesce(F.col("region"), F.lit("(unknown)")),
        "primary_product": F.coalesce(F.col("primary_product"), F.lit("(unknown)")),
        "risk_grade": F.coalesce(F.col("risk_grade"), F.lit("(unknown)")),
    })


CATEGORICAL = ["state", "prev_state", "region", "primary_product", "risk_grade"]
NUMERIC = ["run_length", "present_months", "age", "tenure_months", "m"] + ACTIVITY_COLUMNS

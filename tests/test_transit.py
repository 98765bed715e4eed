"""Forecasts use only what was known, and beat the overall median."""

import datetime as dt

import numpy as np
import pytest

from shipment_audit import schemas
from shipment_audit.operators.transit import confirmed_deliveries, forecast_transit_days
from shipment_audit.sources import read_documents
from shipment_audit.sources.documents import Documents


def _documents(spark, receipts, proofs):
    lr = spark.createDataFrame(receipts, "Shipment_ID string, LR_Number string, Transport_Company string, Dispatch_Date string, received_at timestamp_ntz")
    pod = spark.createDataFrame(proofs, "Shipment_ID string, Delivery_Date string, Status string, received_at timestamp_ntz")
    return Documents(lr=lr, pod=pod, invoice=None)


def test_only_earlier_months_count(spark):
    # Made-up shipments: carrier A takes 2 days and carrier B takes 9.
    january, february, march = (dt.datetime(2024, m, 10) for m in (1, 2, 3))
    receipts, proofs = [], []
    for i in range(6):
        name, days = ("A", 2) if i < 4 else ("B", 9)
        receipts.append((f"S{i}", f"L{i}", name, "2024-01-10", january))
        proofs.append((f"S{i}", f"2024-01-{10 + days}", "Delivered", january))
    proofs[3] = ("S3", "2024-01-12", "Delivered", march)
    proofs += [("S0", "N/A", "Delivered", january), ("S1", "2024-02-28", "Pending", january), (None, "2024-02-28", "Delivered", january)]
    receipts += [("F1", "F1", "A", None, february), ("F2", "F2", "B", None, february), ("F3", "F3", None, None, february), ("F3", "F3", None, None, february)]
    rows = forecast_transit_days(_documents(spark, receipts, proofs), share=0.9, min_deliveries=3).collect()
    found = {r.LR_Number: (r.Expected_Days, r.Latest_Days) for r in rows}
    assert len(rows) == 10
    assert found["L0"] == (None, None)
    assert found["F1"] == (2, 2)
    assert found["F2"] == found["F3"] == (2, 9)  # B has two deliveries only
    assert forecast_transit_days(_documents(spark, [], [])).count() == 0


# The gain grows with the deliveries known for each carrier.
@pytest.mark.parametrize("scale, most", [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_forecasts_beat_the_overall_median(spark, data_dir, scale, most):
    docs = read_documents(spark, f"{data_dir}/{scale}", keep_arrival=True)
    key = [schemas.KEY, "LR_Number", "received_at"]
    forecasts = forecast_transit_days(docs).distinct()
    assert forecast_transit_days(docs).count() == docs.lr.count()
    tried = confirmed_deliveries(docs).toPandas().merge(forecasts.toPandas(), on=key)
    tried["month"] = tried.received_at.dt.year * 12 + tried.received_at.dt.month - 1
    medians = {m: tried.Days[tried.known < m].median() for m in tried.month.unique()}
    tried = tried[(tried.Days <= 90) & tried.Expected_Days.notna()]
    assert len(tried) >= 5000
    error = np.abs(tried.Days - tried.Expected_Days).mean()
    plain = np.abs(tried.Days - tried.month.map(medians)).mean()
    within = (tried.Days <= tried.Latest_Days).mean()
    print(f"{scale}: error {error:.3f}, of the overall median {plain:.3f}, within the latest days {within:.3f}")
    assert error < most * plain
    assert 0.87 <= within <= 0.94

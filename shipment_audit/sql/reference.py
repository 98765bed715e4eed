"""DuckDB statements stating what each audit query returns.

Each statement runs over the document tables registered as views named
`lorry_receipts`, `delivery_proofs` and `freight_invoices`.  The shared
CTEs restate the rules from scratch (they do not call the Spark code):
documents with NaN as null, the three-way match, the seven measures, the
prepared table (floors, clamps, fills), the batch quartile fences, the
scored table and the fraud flags.
"""

from __future__ import annotations


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"AND (length({t}) = 10 OR TRY_CAST(substr({t}, 18, 2) AS INTEGER) < 60) "
        f"THEN try_strptime(CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE {t} END, '%Y-%m-%d %H:%M:%S') END"
    )


def _clamp(c: str, hi: str) -> str:
    return f"CASE WHEN {c} < 0 THEN 0e0 WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}"


_LR_TEXT = "Shipment_ID, LR_Number, Transport_Company, Vehicle_Number, Driver_Name, Origin, Destination, Dispatch_Date, Material"
_LR_NUM = ["Package_Count", "Weight_KG", "Charged_Weight", "Freight", "Loading_Charges", "Unloading_Charges", "Total_LR_Amount"]
_POD_NUM = ["Received_Packages", "Latitude", "Longitude"]
_INV_NUM = ["Freight_Charge", "Fuel_Surcharge", "Subtotal", "Tax", "Total_Invoice_Amount"]

MATCHED_COLUMNS = (
    "Shipment_ID, LR_Number, Transport_Company, Vehicle_Number, Driver_Name, Origin, Destination, "
    "Dispatch_Date, Material, Package_Count, Weight_KG, Charged_Weight, Freight, Loading_Charges, "
    "Unloading_Charges, Total_LR_Amount, Delivery_ID, Delivery_Date, Status, Received_Packages, "
    "Receiver_Name, Latitude, Longitude, Signature_Available, Invoice_ID, Invoice_Date, Carrier_Name, "
    "Freight_Charge, Fuel_Surcharge, Subtotal, Tax, Total_Invoice_Amount"
)
IDS = "Shipment_ID, LR_Number, Delivery_ID, Invoice_ID"

DOCUMENTS_CTE = f"""
lr AS (
  SELECT {_LR_TEXT}, {', '.join(_nan(c) for c in _LR_NUM)} FROM lorry_receipts
), pod AS (
  SELECT Shipment_ID AS pod_key, Delivery_ID, Delivery_Date, Status, Receiver_Name, Signature_Available,
         {', '.join(_nan(c) for c in _POD_NUM)} FROM delivery_proofs
), inv AS (
  SELECT Shipment_ID AS inv_key, Invoice_ID, Invoice_Date, Carrier_Name,
         {', '.join(_nan(c) for c in _INV_NUM)} FROM freight_invoices
), matched AS (
  SELECT {MATCHED_COLUMNS}
  FROM lr LEFT JOIN pod ON lr.Shipment_ID = pod.pod_key LEFT JOIN inv ON lr.Shipment_ID = inv.inv_key
)"""

MEASURED_CTE = (
    DOCUMENTS_CTE
    + f""", measured0 AS (
  SELECT *,
    abs(coalesce(Package_Count, 0) - coalesce(Received_Packages, 0)) AS Quantity_Difference,
    coalesce(Freight, 0) + coalesce(Loading_Charges, 0) + coalesce(Unloading_Charges, 0) AS Expected_Amount,
    abs(coalesce(Weight_KG, 0) - coalesce(Charged_Weight, 0)) AS Weight_Difference,
    CAST(greatest(coalesce(date_sub('day', {_date('Dispatch_Date')}, {_date('Delivery_Date')}), 0), 0) AS DOUBLE)
      AS Delivery_Delay_Days,
    coalesce(Signature_Available = 'No', false) AS Missing_Signature,
    NOT coalesce(Status = 'Delivered', false) AS POD_Missing,
    {_date('Dispatch_Date')} AS dispatch_ts,
    {_date('Delivery_Date')} AS delivery_ts
  FROM matched
), measured AS (
  SELECT *, abs(Expected_Amount - coalesce(Total_Invoice_Amount, 0)) AS Invoice_Difference FROM measured0
)"""
)

_MONEY = ["Freight", "Loading_Charges", "Unloading_Charges", "Total_LR_Amount", "Freight_Charge", "Fuel_Surcharge",
          "Subtotal", "Tax", "Total_Invoice_Amount", "Expected_Amount", "Invoice_Difference"]
_WEIGHT = ["Weight_KG", "Charged_Weight", "Weight_Difference"]
_PACK = ["Package_Count", "Received_Packages", "Quantity_Difference"]
CLAMPED = _MONEY + _WEIGHT + _PACK + ["Delivery_Delay_Days"]
FILLED = ["Package_Count", "Received_Packages", "Weight_KG", "Charged_Weight", "Quantity_Difference",
          "Invoice_Difference", "Weight_Difference", "Delivery_Delay_Days"]

_CLAMP_EXPRS = (
    [_clamp(c, "1e6") for c in _MONEY]
    + [_clamp(c, "5e4") for c in _WEIGHT]
    + [_clamp(c, "1e4") for c in _PACK]
    + [_clamp("Delivery_Delay_Days", "90e0")]
)
_KEEP = [c.strip() for c in MATCHED_COLUMNS.split(",")] + ["Missing_Signature", "POD_Missing", "dispatch_ts", "delivery_ts"]
_NOT_CLAMPED = [c for c in _KEEP if c not in CLAMPED]


def _fill(c: str) -> str:
    return f"coalesce({c}, 0e0) AS {c}" if c in FILLED else c


_CLIPPED = ["Invoice_Difference", "Delivery_Delay_Days", "Weight_Difference"]


def _clip(c: str, k: str) -> str:
    iqr = f"({k}75 - {k}25)"
    lo = f"greatest(0e0, {k}25 - 15e-1 * {iqr})"
    hi = f"({k}75 + 15e-1 * {iqr})"
    return f"CASE WHEN {iqr} > 0 THEN (CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END) ELSE {c} END AS {c}"


SCORED_CTE = (
    MEASURED_CTE
    + f""", clamped AS (
  SELECT {', '.join(_NOT_CLAMPED)}, {', '.join(_CLAMP_EXPRS)} FROM measured
), filled AS (
  SELECT {', '.join(_fill(c) for c in _NOT_CLAMPED + CLAMPED)} FROM clamped
), quartiles AS (
  SELECT quantile_cont(Invoice_Difference, 0.25) AS i25, quantile_cont(Invoice_Difference, 0.75) AS i75,
         quantile_cont(Delivery_Delay_Days, 0.25) AS d25, quantile_cont(Delivery_Delay_Days, 0.75) AS d75,
         quantile_cont(Weight_Difference, 0.25) AS w25, quantile_cont(Weight_Difference, 0.75) AS w75
  FROM filled
), clipped AS (
  SELECT {', '.join(c for c in _NOT_CLAMPED + CLAMPED if c not in _CLIPPED)},
         {_clip('Invoice_Difference', 'i')}, {_clip('Delivery_Delay_Days', 'd')}, {_clip('Weight_Difference', 'w')}
  FROM filled, quartiles
), scored0 AS (
  SELECT *,
    Quantity_Difference * 5 + least(Invoice_Difference, 1e4) * 3 / 1e3 + Delivery_Delay_Days * 4
      + Weight_Difference * 2 / 1e2 + (CASE WHEN Missing_Signature THEN 20 ELSE 0 END)
      + (CASE WHEN POD_Missing THEN 30 ELSE 0 END) AS Risk_Score,
    CASE WHEN POD_Missing THEN 'Request POD confirmation'
         WHEN Quantity_Difference > 0 THEN 'Verify package count'
         WHEN Invoice_Difference > 100 THEN 'Investigate invoice mismatch'
         WHEN Delivery_Delay_Days > 2 THEN 'Review carrier performance'
         ELSE 'Auto approve payment' END AS Recommended_Action
  FROM clipped
), scored AS (
  SELECT *,
    CASE WHEN Risk_Score >= 120 THEN 'Critical' WHEN Risk_Score >= 60 THEN 'High'
         WHEN Risk_Score >= 25 THEN 'Medium' ELSE 'Low' END AS Risk_Level,
    origin_lane AS Lane
  FROM (SELECT *, coalesce(Origin, 'nan') || ' → ' || coalesce(Destination, 'nan') AS origin_lane FROM scored0)
)"""
)

_ISSUES = """list_filter([
      CASE WHEN POD_Missing THEN 'Missing POD' END,
      CASE WHEN Missing_Signature THEN 'Missing signature' END,
      CASE WHEN Quantity_Difference > 0 THEN 'Quantity mismatch: ' || CAST(CAST(trunc(Quantity_Difference) AS BIGINT) AS VARCHAR) || ' packages' END,
      CASE WHEN Invoice_Difference > 0 THEN 'Invoice discrepancy: ₹' || CAST(CAST(trunc(Invoice_Difference) AS BIGINT) AS VARCHAR) END,
      CASE WHEN Delivery_Delay_Days > 0 THEN 'Delivery delay: ' || CAST(CAST(trunc(Delivery_Delay_Days) AS BIGINT) AS VARCHAR) || ' days' END,
      CASE WHEN Weight_Difference > 0 THEN 'Weight mismatch: ' || regexp_replace(printf('%.2f', Weight_Difference), '0$', '') || ' kg' END
    ], lambda x: x IS NOT NULL)"""

ISSUES = f"CASE WHEN len({_ISSUES}) > 0 THEN {_ISSUES} ELSE ['No issues detected'] END"

FLAGS_CTE = (
    SCORED_CTE
    + """, dup_inv AS (
  SELECT Invoice_ID FROM scored GROUP BY Invoice_ID HAVING count(*) >= 2
), hi_drivers AS (
  SELECT Driver_Name FROM scored WHERE Risk_Level IN ('High', 'Critical') AND Driver_Name IS NOT NULL
  GROUP BY Driver_Name HAVING count(*) >= 2
), mm_carriers AS (
  SELECT Transport_Company FROM scored WHERE (Invoice_Difference > 100 OR Quantity_Difference > 0)
    AND Transport_Company IS NOT NULL GROUP BY Transport_Company HAVING count(*) >= 2
), pod_carriers AS (
  SELECT Transport_Company FROM scored WHERE POD_Missing AND Transport_Company IS NOT NULL
  GROUP BY Transport_Company HAVING count(*) >= 2
), pod_drivers AS (
  SELECT Driver_Name FROM scored WHERE POD_Missing AND Driver_Name IS NOT NULL
  GROUP BY Driver_Name HAVING count(*) >= 2
), ranked AS (
  SELECT Shipment_ID, CASE
      WHEN EXISTS (SELECT 1 FROM dup_inv d WHERE d.Invoice_ID IS NOT DISTINCT FROM s.Invoice_ID) THEN 1
      WHEN s.Driver_Name IN (SELECT Driver_Name FROM hi_drivers) THEN 2
      WHEN s.Transport_Company IN (SELECT Transport_Company FROM mm_carriers) THEN 3
      WHEN Expected_Amount <> 0 AND Total_Invoice_Amount / Expected_Amount >= 1.25 THEN 4
      WHEN s.Transport_Company IN (SELECT Transport_Company FROM pod_carriers)
        OR s.Driver_Name IN (SELECT Driver_Name FROM pod_drivers) THEN 5 END AS r
  FROM scored s
), flags AS (
  SELECT Shipment_ID,
    CASE min(r) WHEN 1 THEN 'Duplicate invoice' WHEN 2 THEN 'Driver repeated anomalies'
      WHEN 3 THEN 'Carrier repeated mismatches' WHEN 4 THEN 'Suspicious cost inflation'
      ELSE 'Repeated missing POD' END AS Reason,
    CASE min(r) WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Medium' WHEN 4 THEN 'High'
      ELSE 'Critical' END AS Severity
  FROM ranked WHERE r IS NOT NULL GROUP BY Shipment_ID
)"""
)


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


def _measure(column: str) -> str:
    return _with(MEASURED_CTE, f"SELECT {IDS}, {column} FROM measured")


def _scored_view(columns: str, where: str = "") -> str:
    return _with(SCORED_CTE, f"SELECT {columns} FROM scored {where}")


MATCH_DOCUMENTS = _with(DOCUMENTS_CTE, "SELECT * FROM matched")
QUANTITY_DIFFERENCE = _measure("Quantity_Difference")
EXPECTED_AMOUNT = _measure("Expected_Amount")
INVOICE_DIFFERENCE = _measure("Invoice_Difference")
WEIGHT_DIFFERENCE = _measure("Weight_Difference")
DELIVERY_DELAY = _measure("Delivery_Delay_Days")
MISSING_SIGNATURE = _measure("Missing_Signature")
MISSING_POD = _measure("POD_Missing")

_V_CHARGES = ", ".join(
    f"CASE WHEN {c} < 0 THEN 0e0 ELSE {c} END AS {c}" for c in ["Freight", "Loading_Charges", "Unloading_Charges"]
)
_V_VALID = ", ".join(
    f"coalesce({c} >= 0, false) AS _valid_{c}" for c in ["Freight", "Loading_Charges", "Unloading_Charges"]
)
VALIDATE_CHARGES = _with(MEASURED_CTE, f"SELECT {IDS}, {_V_CHARGES}, {_V_VALID} FROM measured")
VALIDATE_INVOICE_CAP = _with(
    MEASURED_CTE, f"SELECT {IDS}, Invoice_Difference, coalesce(Invoice_Difference > 100000, false) AS _invoice_diff_over_cap FROM measured"
)
VALIDATE_DELAY = _with(
    MEASURED_CTE,
    f"""SELECT {IDS},
      CASE WHEN coalesce(Delivery_Delay_Days, 0) < 0 THEN 0e0 WHEN coalesce(Delivery_Delay_Days, 0) > 90 THEN 90e0
           ELSE coalesce(Delivery_Delay_Days, 0) END AS Delivery_Delay_Days,
      NOT (coalesce(Delivery_Delay_Days, 0) BETWEEN 0 AND 90) AS _delay_out_of_bounds
    FROM measured""",
)
_WEIGHT_FLAG = "coalesce(abs(Weight_KG - Charged_Weight) > coalesce(Weight_KG * 5e-1, 0), false)"
_PACKAGE_FLAG = "coalesce(Received_Packages > Package_Count, false)"
VALIDATE_WEIGHT = _with(MEASURED_CTE, f"SELECT {IDS}, {_WEIGHT_FLAG} AS _weight_mismatch_high FROM measured")
VALIDATE_PACKAGES = _with(MEASURED_CTE, f"SELECT {IDS}, {_PACKAGE_FLAG} AS _package_inconsistent FROM measured")
VALIDATION_FLAGGED = _with(
    MEASURED_CTE,
    f"""SELECT {IDS},
      NOT coalesce(Freight >= 0, false) OR NOT coalesce(Loading_Charges >= 0, false)
      OR NOT coalesce(Unloading_Charges >= 0, false) OR coalesce(Invoice_Difference > 100000, false)
      OR NOT (coalesce(Delivery_Delay_Days, 0) BETWEEN 0 AND 90) OR {_WEIGHT_FLAG} OR {_PACKAGE_FLAG}
      AS _validation_flagged
    FROM measured""",
)
VALIDATION_SUMMARY = _with(
    MEASURED_CTE,
    f"""SELECT Rule, CAST(Violations AS BIGINT) AS Violations FROM (
      SELECT 'negative_Freight' AS Rule, count_if(Freight < 0) AS Violations FROM measured
      UNION ALL SELECT 'negative_Loading_Charges', count_if(Loading_Charges < 0) FROM measured
      UNION ALL SELECT 'negative_Unloading_Charges', count_if(Unloading_Charges < 0) FROM measured
      UNION ALL SELECT 'invoice_diff_over_cap', count_if(Invoice_Difference > 100000) FROM measured
      UNION ALL SELECT 'delay_out_of_bounds', count_if(NOT (coalesce(Delivery_Delay_Days, 0) BETWEEN 0 AND 90)) FROM measured
      UNION ALL SELECT 'weight_mismatch_high', count_if({_WEIGHT_FLAG}) FROM measured
      UNION ALL SELECT 'package_inconsistent', count_if({_PACKAGE_FLAG}) FROM measured)""",
)
CLAMP_BOUNDS = _with(SCORED_CTE, f"SELECT {IDS}, {', '.join(CLAMPED)} FROM clamped")
FILL_MISSING = _with(SCORED_CTE, f"SELECT {IDS}, {', '.join(FILLED)} FROM filled")
CLIP_OUTLIERS = _with(SCORED_CTE, f"SELECT {IDS}, Invoice_Difference, Delivery_Delay_Days, Weight_Difference FROM clipped")


def _summary_row(name: str, k: str) -> str:
    iqr = f"({k}75 - {k}25)"
    lo = f"greatest(0e0, {k}25 - 15e-1 * {iqr})"
    hi = f"({k}75 + 15e-1 * {iqr})"
    return f"""SELECT '{name}' AS "Column", {k}25 AS Q25, {k}75 AS Q75,
        CASE WHEN {iqr} > 0 THEN {lo} END AS Lower_Fence, CASE WHEN {iqr} > 0 THEN {hi} END AS Upper_Fence,
        CAST(CASE WHEN {iqr} > 0 THEN (SELECT count_if({name} < {lo} OR {name} > {hi}) FROM filled) ELSE 0 END AS BIGINT) AS Outliers
      FROM quartiles"""


OUTLIER_SUMMARY = _with(
    SCORED_CTE,
    " UNION ALL ".join(
        [_summary_row("Invoice_Difference", "i"), _summary_row("Delivery_Delay_Days", "d"), _summary_row("Weight_Difference", "w")]
    ),
)
STRIP_FLAGS = """SELECT * FROM (VALUES ('_valid_Freight'), ('_valid_Loading_Charges'), ('_valid_Unloading_Charges'),
  ('_invoice_diff_over_cap'), ('_delay_out_of_bounds'), ('_weight_mismatch_high'), ('_package_inconsistent'),
  ('_validation_flagged')) AS t("Column")
"""

_SCORED_COLS = (
    MATCHED_COLUMNS.replace("Dispatch_Date,", "dispatch_ts AS Dispatch_Date,").replace(
        "Delivery_Date,", "delivery_ts AS Delivery_Date,"
    )
    + ", Quantity_Difference, Expected_Amount, Invoice_Difference, Weight_Difference, Delivery_Delay_Days,"
    " Missing_Signature, POD_Missing, Risk_Score, Risk_Level, Recommended_Action,"
    f" {{'Shipment_ID': Shipment_ID, 'Detected_Issues': {ISSUES},"
    " 'Operational_Impact': CASE WHEN POD_Missing OR Quantity_Difference > 0 THEN 'High' ELSE 'Low' END,"
    " 'Financial_Risk': CAST(trunc(Invoice_Difference) AS BIGINT), 'Suggested_Action': Recommended_Action}"
    " AS Investigation"
)
SCORE_SHIPMENTS = _scored_view(_SCORED_COLS)
RISK_SCORE = _scored_view(f"{IDS}, Risk_Score")
RISK_LEVEL = _scored_view(f"{IDS}, Risk_Level")
RECOMMENDED_ACTION = _scored_view(f"{IDS}, Recommended_Action")
INVESTIGATION = _scored_view(
    f"""{IDS}, {ISSUES} AS Detected_Issues,
    CASE WHEN POD_Missing OR Quantity_Difference > 0 THEN 'High' ELSE 'Low' END AS Operational_Impact,
    CAST(trunc(Invoice_Difference) AS BIGINT) AS Financial_Risk, Recommended_Action AS Suggested_Action"""
)

DUPLICATE_INVOICES = _with(
    FLAGS_CTE,
    f"""SELECT {IDS}, Transport_Company, Total_Invoice_Amount FROM scored s
    WHERE EXISTS (SELECT 1 FROM dup_inv d WHERE d.Invoice_ID IS NOT DISTINCT FROM s.Invoice_ID)""",
)
REPEAT_DRIVER_ANOMALIES = _with(
    FLAGS_CTE, f"SELECT {IDS}, Driver_Name, Risk_Level FROM scored WHERE Driver_Name IN (SELECT Driver_Name FROM hi_drivers)"
)
REPEAT_CARRIER_MISMATCHES = _with(
    FLAGS_CTE, f"SELECT {IDS}, Transport_Company FROM scored WHERE Transport_Company IN (SELECT Transport_Company FROM mm_carriers)"
)
COST_INFLATION = _with(
    SCORED_CTE,
    f"SELECT {IDS}, Expected_Amount, Total_Invoice_Amount FROM scored WHERE Expected_Amount <> 0 AND Total_Invoice_Amount / Expected_Amount >= 1.25",
)
REPEAT_MISSING_POD = _with(
    FLAGS_CTE,
    f"""SELECT {IDS}, Transport_Company, Driver_Name FROM scored
    WHERE Transport_Company IN (SELECT Transport_Company FROM pod_carriers) OR Driver_Name IN (SELECT Driver_Name FROM pod_drivers)""",
)
FRAUD_FLAGS = _with(FLAGS_CTE, "SELECT Shipment_ID, Reason, Severity FROM flags")
REPEATED_INVOICE_PATTERNS = _with(
    FLAGS_CTE,
    """SELECT DISTINCT Shipment_ID, Invoice_ID, Total_Invoice_Amount, Transport_Company FROM scored s
    WHERE EXISTS (SELECT 1 FROM dup_inv d WHERE d.Invoice_ID IS NOT DISTINCT FROM s.Invoice_ID)""",
)
FLAGGED_SHIPMENT_DETAILS = _with(
    FLAGS_CTE,
    f"""SELECT s.Shipment_ID, LR_Number, Delivery_ID, Invoice_ID, Risk_Score, Risk_Level, f.Reason, f.Severity
    FROM scored s JOIN flags f ON s.Shipment_ID IS NOT DISTINCT FROM f.Shipment_ID""",
)

CARRIER_RISK = _scored_view(
    """Transport_Company, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score,
    max(Risk_Score) AS Max_Risk_Score""",
    "WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company",
)
DRIVER_RISK = _scored_view(
    """Driver_Name, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score,
    max(Risk_Score) AS Max_Risk_Score""",
    "WHERE Driver_Name IS NOT NULL GROUP BY Driver_Name",
)
LANE_RISK = _scored_view(
    "Lane, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score, sum(Invoice_Difference) AS Total_Invoice_Diff",
    "GROUP BY Lane",
)
EXPOSURE_BY_CARRIER_LANE = _scored_view(
    "Transport_Company, Lane, sum(Invoice_Difference) AS Invoice_Difference",
    "WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company, Lane",
)
SUSPICIOUS_CARRIERS = _with(
    SCORED_CTE,
    """SELECT *, Mismatch_Count / greatest(Shipments, 1) AS Mismatch_Rate FROM (
      SELECT Transport_Company, count(Shipment_ID) AS Shipments,
        CAST(count_if(Invoice_Difference > 100) AS BIGINT) AS Mismatch_Count,
        CAST(count_if(POD_Missing) AS BIGINT) AS Missing_POD_Count,
        avg(Delivery_Delay_Days) AS Mean_Delay, avg(Risk_Score) AS Mean_Risk
      FROM scored WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company)
    WHERE Mismatch_Count / greatest(Shipments, 1) > 0.3 OR Missing_POD_Count >= 2 OR Mean_Delay > 3""",
)
DELAY_TRENDS = _scored_view(
    """coalesce(strftime(dispatch_ts, '%Y-%m'), 'NaT') AS Month, avg(Delivery_Delay_Days) AS mean,
    max(Delivery_Delay_Days) AS max, count(*) AS count""",
    "GROUP BY 1",
)
_POD_RATE = "coalesce(100e0 * count_if(Status = 'Delivered') / nullif(count(*), 0), 0e0)"
POD_COMPLIANCE = _scored_view(f"{_POD_RATE} AS POD_Compliance")
_SUMMARY_CTE = (
    SCORED_CTE
    + f""", summary_input AS (
  SELECT count(*) AS n, count_if(Risk_Level = 'Critical') AS critical, count_if(Risk_Level = 'High') AS high,
    coalesce(sum(Invoice_Difference), 0) AS exposure, avg(Delivery_Delay_Days) AS mean_delay,
    {_POD_RATE} AS pod_rate FROM scored
), findings AS (
  SELECT 1 AS k, 'Critical Risk' AS type, CAST(critical AS DOUBLE) AS count,
         CAST(critical AS VARCHAR) || ' shipments in Critical risk' AS message
    FROM summary_input WHERE n > 0 AND critical > 0
  UNION ALL SELECT 2, 'High Risk', CAST(high AS DOUBLE), CAST(high AS VARCHAR) || ' shipments in High risk'
    FROM summary_input WHERE n > 0 AND high > 0
  UNION ALL SELECT 3, 'Financial', CAST(CAST(trunc(exposure) AS BIGINT) AS DOUBLE),
    'Total financial exposure ₹' || format('{{:,}}', CAST(trunc(exposure) AS BIGINT))
    FROM summary_input WHERE n > 0 AND exposure > 100000
  UNION ALL SELECT 4, 'Operational', 0e0, 'Delivery delays exceed service levels'
    FROM summary_input WHERE n > 0 AND mean_delay > 2
  UNION ALL SELECT 5, 'Compliance', CAST(printf('%.1f', pod_rate) AS DOUBLE),
    'POD compliance at ' || printf('%.1f', pod_rate) || '%'
    FROM summary_input WHERE n > 0 AND pod_rate < 90
), summary AS (
  SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS Position, type, count, message FROM findings
)"""
)
INVESTIGATION_SUMMARY = _with(_SUMMARY_CTE, "SELECT * FROM summary")
EXECUTIVE_KPIS = _scored_view(
    f"""count(*) AS Total_Shipments, CAST(count_if(Risk_Level = 'High') AS BIGINT) AS High_Count,
    CAST(count_if(Risk_Level = 'Critical') AS BIGINT) AS Critical_Count,
    coalesce(sum(Invoice_Difference), 0e0) AS Financial_Exposure, {_POD_RATE} AS POD_Compliance"""
)
OVERVIEW_KPIS = _scored_view(
    """count(*) AS Total_Shipments, CAST(count_if(Risk_Level IN ('High', 'Critical')) AS BIGINT) AS High_Risk_Count,
    CAST(count_if(Risk_Level = 'Medium') AS BIGINT) AS Medium_Count, CAST(count_if(Risk_Level = 'Low') AS BIGINT) AS Low_Count,
    coalesce(sum(Invoice_Difference), 0e0) AS Financial_Exposure, avg(Delivery_Delay_Days) AS Mean_Delay"""
)
_KPI_CTE = (
    FLAGS_CTE
    + """, kpi_input AS (
  SELECT CAST(count(*) AS DOUBLE) AS n,
    CAST(count_if(Invoice_Difference <> 0) + count_if(Quantity_Difference <> 0) AS DOUBLE) AS disc,
    CAST(count_if(Risk_Level IN ('High', 'Critical')) AS DOUBLE) AS high,
    CAST(count_if(Delivery_Delay_Days > 0) AS DOUBLE) AS delayed,
    coalesce(sum(abs(Invoice_Difference)), 0e0) AS exposure,
    (SELECT CAST(count(*) AS DOUBLE) FROM flags) AS fraud
  FROM scored
), kpis AS (
  SELECT n AS total_shipments, least(disc, n) AS discrepancies,
    CASE WHEN n > 0 THEN least(disc, n) * 100 / n ELSE 0e0 END AS discrepancies_pct,
    high AS high_risk, CASE WHEN n > 0 THEN high * 100 / n ELSE 0e0 END AS high_risk_pct,
    delayed, CASE WHEN n > 0 THEN delayed * 100 / n ELSE 0e0 END AS delayed_pct,
    fraud AS fraud_cases, CASE WHEN n > 0 THEN fraud * 100 / n ELSE 0e0 END AS fraud_pct,
    exposure AS financial_exposure
  FROM kpi_input
)"""
)
REPORT_KPIS = _with(_KPI_CTE, "SELECT * FROM kpis")
RISK_DISTRIBUTION = _scored_view(
    "Risk_Level, count(*) AS Count, count(*) / sum(count(*)) OVER () AS Share", "GROUP BY Risk_Level"
)
EXPOSURE_BY_RISK_LEVEL = _scored_view("Risk_Level, sum(Invoice_Difference) AS Invoice_Difference", "GROUP BY Risk_Level")
CHARGE_COMPOSITION = _with(
    SCORED_CTE,
    """SELECT 'Freight_Charge' AS Charge_Type, coalesce(sum(Freight_Charge), 0e0) AS Amount FROM scored
    UNION ALL SELECT 'Fuel_Surcharge', coalesce(sum(Fuel_Surcharge), 0e0) FROM scored
    UNION ALL SELECT 'Tax', coalesce(sum(Tax), 0e0) FROM scored""",
)
_CELLS_CTE = (
    SCORED_CTE
    + """, cells AS (
  SELECT Transport_Company, Lane, sum(Invoice_Difference) AS Invoice_Difference
  FROM scored WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company, Lane
)"""
)
EXPOSURE_MATRIX = _with(
    _CELLS_CTE,
    """SELECT c.Transport_Company, l.Lane, coalesce(x.Invoice_Difference, 0e0) AS Exposure
    FROM (SELECT DISTINCT Transport_Company FROM scored WHERE Transport_Company IS NOT NULL) c
    CROSS JOIN (SELECT DISTINCT Lane FROM cells) l
    LEFT JOIN cells x ON x.Transport_Company = c.Transport_Company AND x.Lane = l.Lane""",
)
TOP_EXPOSURE_MATRIX = _with(
    _CELLS_CTE
    + """, top_c AS (
  SELECT Transport_Company FROM cells GROUP BY Transport_Company
  ORDER BY abs(sum(Invoice_Difference)) DESC, Transport_Company ASC LIMIT 8
), top_l AS (
  SELECT Lane FROM cells GROUP BY Lane ORDER BY abs(sum(Invoice_Difference)) DESC, Lane ASC LIMIT 10
), kept AS (
  SELECT * FROM cells WHERE Transport_Company IN (SELECT * FROM top_c) AND Lane IN (SELECT * FROM top_l)
)""",
    """SELECT c.Transport_Company, l.Lane, coalesce(k.Invoice_Difference, 0e0) AS Exposure
    FROM (SELECT DISTINCT Transport_Company FROM kept) c CROSS JOIN (SELECT DISTINCT Lane FROM kept) l
    LEFT JOIN kept k ON k.Transport_Company = c.Transport_Company AND k.Lane = l.Lane""",
)
CARRIER_LEADERBOARD = _scored_view(
    """Transport_Company, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score,
    max(Risk_Score) AS Max_Risk_Score, avg(Delivery_Delay_Days) AS Mean_Delay""",
    "WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company ORDER BY Mean_Risk_Score DESC, Transport_Company LIMIT 20",
)
_ROUTES_CTE = (
    SCORED_CTE
    + """, routes AS (
  SELECT Lane AS Route, count(Shipment_ID) AS Shipments, avg(Delivery_Delay_Days) AS Avg_Delay,
    avg(Risk_Score) AS Avg_Risk, sum(Invoice_Difference) AS Total_Exposure FROM scored GROUP BY Lane
)"""
)
ROUTE_SUMMARY = _with(_ROUTES_CTE, "SELECT * FROM routes")
COST_LEAKAGE = _with(
    SCORED_CTE,
    """SELECT *, Invoice_Leak + Weight_Leak + Package_Leak AS Recoverable FROM (
      SELECT coalesce(sum(Invoice_Difference), 0e0) AS Invoice_Leak, coalesce(sum(Weight_Difference), 0e0) * 2 AS Weight_Leak,
        coalesce(sum(Quantity_Difference), 0e0) * 50 AS Package_Leak FROM scored)""",
)
ALERTS = _with(
    SCORED_CTE
    + """, alert_counts AS (
  SELECT CAST(count_if(POD_Missing) AS BIGINT) AS a1, CAST(count_if(Delivery_Delay_Days > 2) AS BIGINT) AS a2,
    CAST(count_if(Invoice_Difference > 100) AS BIGINT) AS a3, CAST(count_if(Quantity_Difference > 0) AS BIGINT) AS a4
  FROM scored
)""",
    """SELECT Alert, Level, Count FROM (
      SELECT 'missing_pod' AS Alert, 'error' AS Level, a1 AS Count FROM alert_counts WHERE a1 > 0
      UNION ALL SELECT 'long_delay', 'warning', a2 FROM alert_counts WHERE a2 > 0
      UNION ALL SELECT 'invoice_mismatch', 'warning', a3 FROM alert_counts WHERE a3 > 0
      UNION ALL SELECT 'package_mismatch', 'warning', a4 FROM alert_counts WHERE a4 > 0
      UNION ALL SELECT 'all_clear', 'success', CAST(0 AS BIGINT) FROM alert_counts WHERE a1 + a2 + a3 + a4 = 0)""",
)
DELAY_HISTOGRAM = _with(
    SCORED_CTE
    + """, hstats AS (
  SELECT count(*) AS n, least(20, greatest(8, CAST(floor(sqrt(count(*))) AS INTEGER))) AS b,
    CASE WHEN min(Delivery_Delay_Days) = max(Delivery_Delay_Days) THEN min(Delivery_Delay_Days) - 5e-1 ELSE min(Delivery_Delay_Days) END AS lo,
    CASE WHEN min(Delivery_Delay_Days) = max(Delivery_Delay_Days) THEN max(Delivery_Delay_Days) + 5e-1 ELSE max(Delivery_Delay_Days) END AS hi
  FROM scored
), hbins AS (
  SELECT CAST(i AS INTEGER) AS Bin, lo, (hi - lo) / b AS w, b FROM hstats, range(1, b + 1) AS t(i) WHERE n > 0
), hcounts AS (
  SELECT least(b, CAST(floor((Delivery_Delay_Days - lo) / ((hi - lo) / b)) AS INTEGER) + 1) AS Bin, count(*) AS c
  FROM scored, hstats GROUP BY 1
)""",
    """SELECT hbins.Bin, lo + (hbins.Bin - 1) * w AS Lower, lo + hbins.Bin * w AS Upper, CAST(coalesce(c, 0) AS BIGINT) AS Count
    FROM hbins LEFT JOIN hcounts ON hbins.Bin = hcounts.Bin""",
)
_PROFILE = """SELECT Metric, Value FROM (
      SELECT 1 AS k, 'count' AS Metric, CAST(count(x) AS DOUBLE) AS Value FROM px
      UNION ALL SELECT 2, 'mean', avg(x) FROM px
      UNION ALL SELECT 3, 'std', stddev_samp(x) FROM px
      UNION ALL SELECT 4, 'min', min(x) FROM px
      UNION ALL SELECT 5, '25%', quantile_cont(x, 0.25) FROM px
      UNION ALL SELECT 6, '50%', quantile_cont(x, 0.5) FROM px
      UNION ALL SELECT 7, '75%', quantile_cont(x, 0.75) FROM px
      UNION ALL SELECT 8, 'max', max(x) FROM px)"""
INVOICE_DIFFERENCE_PROFILE = _with(SCORED_CTE + ", px AS (SELECT abs(Invoice_Difference) AS x FROM scored)", _PROFILE)
FRAUD_SEVERITY_COUNTS = _with(FLAGS_CTE, "SELECT Severity, count(*) AS Count FROM flags GROUP BY Severity")
FRAUD_REASON_COUNTS = _with(
    FLAGS_CTE, "SELECT Reason, count(*) AS Count FROM flags GROUP BY Reason ORDER BY Count DESC, Reason LIMIT 8"
)
EXECUTIVE_SUMMARY = _with(
    _KPI_CTE + _SUMMARY_CTE[len(SCORED_CTE):],
    """SELECT CAST(total_shipments AS BIGINT) AS Total_Shipments,
      CAST(printf('%.1f', discrepancies_pct) AS DOUBLE) AS Discrepancy_Pct,
      CAST(printf('%.1f', fraud_pct) AS DOUBLE) AS Fraud_Pct,
      (SELECT message FROM summary WHERE Position = 1) AS Top_Insight
    FROM kpis""",
)
_ROW_ORDER = "Shipment_ID ASC NULLS LAST, LR_Number ASC NULLS LAST, Delivery_ID ASC NULLS LAST, Invoice_ID ASC NULLS LAST"
RISK_TABLE = _scored_view(
    """Shipment_ID, Origin, Destination, Transport_Company, Driver_Name, Package_Count, Received_Packages,
    Total_Invoice_Amount, Risk_Level, Recommended_Action, Risk_Score""",
    f"ORDER BY Risk_Score DESC, {_ROW_ORDER}",
)
SHIPMENT_IDS = _scored_view("DISTINCT Shipment_ID")
SHIPMENT_DETAIL = _scored_view(
    f"""Shipment_ID, Origin, Destination, Material, Transport_Company, Driver_Name, Vehicle_Number, Risk_Level,
    round(Risk_Score, 2) AS Risk_Score, Delivery_Delay_Days, {ISSUES} AS Detected_Issues,
    CASE WHEN POD_Missing OR Quantity_Difference > 0 THEN 'High' ELSE 'Low' END AS Operational_Impact,
    CAST(trunc(Invoice_Difference) AS BIGINT) AS Financial_Risk, Recommended_Action AS Suggested_Action""",
    f"WHERE Shipment_ID = (SELECT min(Shipment_ID) FROM scored) ORDER BY {_ROW_ORDER} LIMIT 1",
)
MISSING_PROOF = _scored_view(
    f"{IDS}, Transport_Company, Status, Signature_Available, Missing_Signature, POD_Missing",
    "WHERE Missing_Signature OR POD_Missing",
)
DELIVERY_POINTS = _scored_view(
    "Shipment_ID, Latitude, Longitude, Risk_Level", "WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL"
)
SHIPMENT_TIMELINE = _scored_view(
    f"""{IDS}, dispatch_ts AS Dispatch_Date, delivery_ts AS Delivery_Date, Delivery_Delay_Days,
    Delivery_Delay_Days > 2 AS Delayed""",
    "WHERE dispatch_ts IS NOT NULL AND delivery_ts IS NOT NULL",
)
INVESTIGATION_QUEUE = _scored_view(
    f"{IDS}, Risk_Level, Risk_Score, Recommended_Action",
    f"WHERE Risk_Level IN ('High', 'Critical') ORDER BY {_ROW_ORDER} LIMIT 20",
)
_CARRIER_PROFILE = (
    SCORED_CTE
    + """, carrier_profile AS (
  SELECT Transport_Company, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score,
    max(Risk_Score) AS Max_Risk_Score FROM scored WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company
)"""
)
RISKIEST_CARRIERS = _with(
    _CARRIER_PROFILE, "SELECT * FROM carrier_profile ORDER BY Mean_Risk_Score DESC, Transport_Company LIMIT 10"
)
BEST_CARRIERS = _with(
    _CARRIER_PROFILE, "SELECT * FROM carrier_profile ORDER BY Mean_Risk_Score ASC, Transport_Company LIMIT 10"
)
SLOWEST_ROUTES = _with(_ROUTES_CTE, "SELECT * FROM routes ORDER BY Avg_Delay DESC, Route LIMIT 10")
RISKIEST_ROUTES = _with(_ROUTES_CTE, "SELECT * FROM routes ORDER BY Avg_Risk DESC, Route LIMIT 10")
BUSIEST_ROUTES = _with(_ROUTES_CTE, "SELECT * FROM routes ORDER BY Shipments DESC, Route LIMIT 10")
RISKIEST_DRIVERS = _scored_view(
    """Driver_Name, count(Shipment_ID) AS Shipment_Count, avg(Risk_Score) AS Mean_Risk_Score,
    max(Risk_Score) AS Max_Risk_Score""",
    "WHERE Driver_Name IS NOT NULL GROUP BY Driver_Name ORDER BY Mean_Risk_Score DESC, Driver_Name LIMIT 15",
)
MOST_MISMATCHED_CARRIERS = _scored_view(
    "Transport_Company, count(*) AS Mismatch_Count",
    """WHERE Transport_Company IS NOT NULL AND Invoice_Difference > 100 GROUP BY Transport_Company
    ORDER BY Mismatch_Count DESC, Transport_Company LIMIT 10""",
)
SLOWEST_CARRIERS = _scored_view(
    "Transport_Company, avg(Delivery_Delay_Days) AS Mean_Delay",
    "WHERE Transport_Company IS NOT NULL GROUP BY Transport_Company ORDER BY Mean_Delay DESC, Transport_Company LIMIT 10",
)
EXPOSURE_PREVIEW = _with(_CELLS_CTE, "SELECT * FROM cells ORDER BY Transport_Company, Lane LIMIT 20")

# Statements that leave out a column whose wording is free (a message or a
# sentence); they state every other column.
PARTIAL = {"alerts", "executive_summary"}

# Query name -> statement.
STATEMENTS = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and isinstance(value, str) and not name.endswith("_CTE") and not name.startswith("_")
    and name not in {"MATCHED_COLUMNS", "IDS", "ISSUES", "DOCUMENTS_CTE", "MEASURED_CTE", "SCORED_CTE", "FLAGS_CTE"}
}

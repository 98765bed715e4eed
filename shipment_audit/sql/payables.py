"""DuckDB statements stating what the payables queries return."""

SETTLE_INVOICES = """
WITH receipts AS (
  SELECT Shipment_ID AS shipment, received_at,
         coalesce(if(isnan(Freight), NULL, Freight), 0) + coalesce(if(isnan(Loading_Charges), NULL, Loading_Charges), 0)
           + coalesce(if(isnan(Unloading_Charges), NULL, Unloading_Charges), 0) AS amount,
         coalesce(if(isnan(Package_Count), NULL, Package_Count), 0) AS packages
  FROM lorry_receipts WHERE Shipment_ID IS NOT NULL
), latest AS (
  SELECT * FROM receipts
  QUALIFY row_number() OVER (PARTITION BY shipment ORDER BY received_at DESC, amount, packages) = 1
), invoices AS (
  SELECT DISTINCT * EXCLUDE (received_at) FROM freight_invoices
)
SELECT i.Shipment_ID, i.Invoice_ID, i.Carrier_Name, i.Subtotal, i.Total_Invoice_Amount, r.amount AS Expected_Amount,
  CASE
    WHEN r.shipment IS NULL THEN 'No lorry receipt'
    WHEN (SELECT count(*) FROM invoices o WHERE o.Invoice_ID = i.Invoice_ID) > 1 THEN 'Duplicate invoice'
    WHEN NOT EXISTS (FROM delivery_proofs p WHERE p.Shipment_ID = i.Shipment_ID AND p.Status = 'Delivered')
      THEN 'Request POD confirmation'
    WHEN NOT EXISTS (FROM delivery_proofs p WHERE p.Shipment_ID = i.Shipment_ID AND p.Status = 'Delivered'
                     AND coalesce(if(isnan(p.Received_Packages), NULL, p.Received_Packages), 0) = r.packages)
      THEN 'Verify package count'
    WHEN abs(coalesce(if(isnan(i.Subtotal), NULL, i.Subtotal), 0) - r.amount) > 100 THEN 'Investigate invoice mismatch'
    ELSE 'Auto approve payment'
  END AS Decision
FROM invoices i LEFT JOIN latest r ON i.Shipment_ID = r.shipment
"""

DISPUTED_INVOICE_AGEING = f"""
WITH settled AS ({SETTLE_INVOICES}), today AS (SELECT max(recorded_at)::DATE AS day FROM invoice_payables)
SELECT Vendor_Name,
  CASE WHEN Due_Date IS NULL THEN 'No due date' WHEN day - Due_Date::DATE <= 0 THEN 'Not due'
       WHEN day - Due_Date::DATE <= 30 THEN '1-30' WHEN day - Due_Date::DATE <= 60 THEN '31-60'
       WHEN day - Due_Date::DATE <= 90 THEN '61-90' ELSE 'Over 90' END AS Bucket,
  count(*) AS Items, sum(coalesce(if(isnan(Amount_Due), NULL, Amount_Due), 0)) AS Open_Amount
FROM invoice_payables p, today
WHERE recorded_at::DATE <= day AND (Paid_Date IS NULL OR Paid_Date::DATE > day)
  AND EXISTS (FROM settled s WHERE s.Shipment_ID = p.Shipment_ID AND s.Invoice_ID = p.Invoice_ID
              AND s.Decision <> 'Auto approve payment')
GROUP BY ALL
"""

UNMATCHED_DOCUMENTS = """
WITH documents AS (
  SELECT 'POD' AS Document, Shipment_ID, Delivery_ID AS Document_ID, NULL::DOUBLE AS Total_Invoice_Amount FROM delivery_proofs
  UNION ALL
  SELECT 'INVOICE', Shipment_ID, Invoice_ID, if(isnan(Total_Invoice_Amount), NULL, Total_Invoice_Amount) FROM freight_invoices
)
SELECT *, (SELECT min(r.Shipment_ID) FROM lorry_receipts r
           WHERE lower(trim(r.Shipment_ID, ' ')) = lower(trim(d.Shipment_ID, ' '))) AS Suggested_Shipment_ID
FROM documents d
WHERE NOT EXISTS (FROM lorry_receipts r WHERE r.Shipment_ID = d.Shipment_ID)
"""

CLAIM_OVERBILLING = """
WITH receipts AS (
  SELECT Shipment_ID, Transport_Company, received_at,
         coalesce(if(isnan(Freight), NULL, Freight), 0) + coalesce(if(isnan(Loading_Charges), NULL, Loading_Charges), 0)
           + coalesce(if(isnan(Unloading_Charges), NULL, Unloading_Charges), 0) AS Expected_Amount,
         coalesce(if(isnan(Package_Count), NULL, Package_Count), 0) AS packages
  FROM lorry_receipts WHERE Shipment_ID IS NOT NULL
), latest AS (
  SELECT * FROM receipts QUALIFY row_number() OVER (
    PARTITION BY Shipment_ID ORDER BY received_at DESC, Expected_Amount, packages, Transport_Company NULLS LAST) = 1
), billed AS (
  SELECT Shipment_ID, count(*) AS Invoices, sum(coalesce(if(isnan(Subtotal), NULL, Subtotal), 0)) AS Billed_Amount
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM freight_invoices) GROUP BY Shipment_ID
)
SELECT Shipment_ID, Transport_Company, Invoices, Billed_Amount, Expected_Amount, Billed_Amount - Expected_Amount AS Claim,
  coalesce((SELECT sum(coalesce(if(isnan(Amount_Due), NULL, Amount_Due), 0)) FROM invoice_payables p
            WHERE p.Shipment_ID = l.Shipment_ID AND p.Paid_Date IS NOT NULL), 0) AS Paid_Amount
FROM latest l JOIN billed USING (Shipment_ID)
WHERE Billed_Amount - Expected_Amount > 100
"""

ACCRUE_UNBILLED_FREIGHT = """
WITH arrivals AS (
  SELECT received_at FROM lorry_receipts UNION ALL SELECT received_at FROM delivery_proofs UNION ALL SELECT received_at FROM freight_invoices
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH)) AS start FROM arrivals
), receipts AS (
  SELECT start, Shipment_ID, Transport_Company,
         coalesce(if(isnan(Freight), NULL, Freight), 0) + coalesce(if(isnan(Loading_Charges), NULL, Loading_Charges), 0)
           + coalesce(if(isnan(Unloading_Charges), NULL, Unloading_Charges), 0) AS amount
  FROM lorry_receipts JOIN months ON received_at < start + INTERVAL 1 MONTH
  WHERE Shipment_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY start, Shipment_ID ORDER BY received_at DESC, amount,
    coalesce(if(isnan(Package_Count), NULL, Package_Count), 0), Transport_Company NULLS LAST) = 1
)
SELECT strftime(start, '%Y-%m') AS Month, Transport_Company, count(*) AS Shipments, sum(amount) AS Accrued_Amount
FROM receipts r
WHERE EXISTS (FROM delivery_proofs p WHERE p.Shipment_ID = r.Shipment_ID AND p.Status = 'Delivered' AND p.received_at < start + INTERVAL 1 MONTH)
  AND NOT EXISTS (FROM freight_invoices i WHERE i.Shipment_ID = r.Shipment_ID AND i.received_at < start + INTERVAL 1 MONTH)
GROUP BY ALL
"""

AUDIT_PAYMENTS = """
WITH payments AS (
  SELECT *, Paid_Date::DATE AS day FROM invoice_payables WHERE Paid_Date IS NOT NULL
), asked AS (
  SELECT DISTINCT Shipment_ID, Invoice_ID, day FROM payments
), invoices AS (
  SELECT * EXCLUDE (received_at), min(received_at)::DATE AS billed FROM freight_invoices GROUP BY ALL
), receipts AS (
  SELECT Shipment_ID, received_at,
         coalesce(if(isnan(Freight), NULL, Freight), 0) + coalesce(if(isnan(Loading_Charges), NULL, Loading_Charges), 0)
           + coalesce(if(isnan(Unloading_Charges), NULL, Unloading_Charges), 0) AS amount,
         coalesce(if(isnan(Package_Count), NULL, Package_Count), 0) AS packages
  FROM lorry_receipts
), latest AS (
  SELECT Shipment_ID, Invoice_ID, day, amount, packages
  FROM asked JOIN receipts USING (Shipment_ID) WHERE received_at::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY Shipment_ID, Invoice_ID, day ORDER BY received_at DESC, amount, packages) = 1
), proofs AS (
  SELECT Shipment_ID, Invoice_ID, day, list(coalesce(if(isnan(Received_Packages), NULL, Received_Packages), 0)) AS received
  FROM asked JOIN delivery_proofs USING (Shipment_ID) WHERE Status = 'Delivered' AND received_at::DATE <= day GROUP BY ALL
), uses AS (
  SELECT a.Shipment_ID, a.Invoice_ID, day, count(*) AS uses
  FROM asked a JOIN invoices i ON i.Invoice_ID = a.Invoice_ID AND billed <= day GROUP BY ALL
), decided AS (
  SELECT DISTINCT Shipment_ID, Invoice_ID, day,
    CASE WHEN amount IS NULL THEN 'No lorry receipt' WHEN uses > 1 THEN 'Duplicate invoice'
         WHEN received IS NULL THEN 'Request POD confirmation'
         WHEN NOT list_contains(received, packages) THEN 'Verify package count'
         WHEN abs(coalesce(if(isnan(Subtotal), NULL, Subtotal), 0) - amount) > 100 THEN 'Investigate invoice mismatch'
         ELSE 'Auto approve payment' END AS Decision
  FROM asked JOIN invoices USING (Shipment_ID, Invoice_ID) LEFT JOIN latest USING (Shipment_ID, Invoice_ID, day)
  LEFT JOIN proofs USING (Shipment_ID, Invoice_ID, day) LEFT JOIN uses USING (Shipment_ID, Invoice_ID, day)
  WHERE billed <= day
), decisions AS (
  SELECT Shipment_ID, Invoice_ID, day, list(Decision ORDER BY Decision) AS Decisions FROM decided GROUP BY ALL
)
SELECT payable_id, Vendor_Name, if(isnan(Amount_Due), NULL, Amount_Due) AS Amount_Due, Paid_Date, coalesce(Decisions, []) AS Decisions,
  (SELECT count(*) FROM payments o WHERE o.Shipment_ID = p.Shipment_ID AND o.Invoice_ID = p.Invoice_ID
   AND (o.Paid_Date < p.Paid_Date OR (o.Paid_Date = p.Paid_Date AND o.payable_id < p.payable_id))) AS Earlier_Payments
FROM payments p LEFT JOIN decisions USING (Shipment_ID, Invoice_ID, day)
"""

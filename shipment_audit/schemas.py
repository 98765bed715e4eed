"""Column names and types of the three documents and of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "Shipment_ID"

LR_COLUMNS = [
    ("Shipment_ID", "string"),
    ("LR_Number", "string"),
    ("Transport_Company", "string"),
    ("Vehicle_Number", "string"),
    ("Driver_Name", "string"),
    ("Origin", "string"),
    ("Destination", "string"),
    ("Dispatch_Date", "string"),
    ("Material", "string"),
    ("Package_Count", "double"),
    ("Weight_KG", "double"),
    ("Charged_Weight", "double"),
    ("Freight", "double"),
    ("Loading_Charges", "double"),
    ("Unloading_Charges", "double"),
    ("Total_LR_Amount", "double"),
]

POD_COLUMNS = [
    ("Shipment_ID", "string"),
    ("Delivery_ID", "string"),
    ("Delivery_Date", "string"),
    ("Status", "string"),
    ("Received_Packages", "double"),
    ("Receiver_Name", "string"),
    ("Latitude", "double"),
    ("Longitude", "double"),
    ("Signature_Available", "string"),
]

INVOICE_COLUMNS = [
    ("Shipment_ID", "string"),
    ("Invoice_ID", "string"),
    ("Invoice_Date", "string"),
    ("Carrier_Name", "string"),
    ("Freight_Charge", "double"),
    ("Fuel_Surcharge", "double"),
    ("Subtotal", "double"),
    ("Tax", "double"),
    ("Total_Invoice_Amount", "double"),
]

DOCUMENT_COLUMNS = {"LR": LR_COLUMNS, "POD": POD_COLUMNS, "INVOICE": INVOICE_COLUMNS}


def names(columns):
    return [name for name, _ in columns]


def numeric(columns):
    return [name for name, kind in columns if kind == "double"]


def struct_of(columns) -> T.StructType:
    kinds = {"string": T.StringType(), "double": T.DoubleType()}
    return T.StructType([T.StructField(n, kinds[k], True) for n, k in columns])


# The 32 columns of a matched row: the receipt, then the proof and the invoice
# without their shipment keys.
MATCHED_COLUMNS = names(LR_COLUMNS) + names(POD_COLUMNS)[1:] + names(INVOICE_COLUMNS)[1:]

MEASURE_COLUMNS = [
    "Quantity_Difference",
    "Expected_Amount",
    "Invoice_Difference",
    "Weight_Difference",
    "Delivery_Delay_Days",
    "Missing_Signature",
    "POD_Missing",
]

RISK_COLUMNS = ["Risk_Score", "Risk_Level", "Recommended_Action", "Investigation"]

SCORED_COLUMNS = MATCHED_COLUMNS + MEASURE_COLUMNS + RISK_COLUMNS

# Identifiers of one matched row; together they order rows deterministically.
ROW_IDS = ["Shipment_ID", "LR_Number", "Delivery_ID", "Invoice_ID"]

INVESTIGATION_TYPE = T.StructType(
    [
        T.StructField("Shipment_ID", T.StringType()),
        T.StructField("Detected_Issues", T.ArrayType(T.StringType())),
        T.StructField("Operational_Impact", T.StringType()),
        T.StructField("Financial_Risk", T.LongType()),
        T.StructField("Suggested_Action", T.StringType()),
    ]
)

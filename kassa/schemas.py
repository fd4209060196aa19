"""Schemas of receipts, topic records and the revenue views.

One receipt schema covers all three variants; fields a variant lacks are
null. Money is in minor units (1/100 AZN) and is 64-bit everywhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Document types carried in docType.
SALE, REFUND, ROLLBACK = 0, 3, 4

ITEM = T.StructType([
    T.StructField("itemNumber", T.IntegerType()),
    T.StructField("itemQuantity", T.IntegerType()),
    T.StructField("itemPrice", T.LongType()),
    T.StructField("itemCodeType", T.IntegerType()),
    T.StructField("itemSum", T.LongType()),
    T.StructField("itemCode", T.StringType()),
    T.StructField("itemVatPercent", T.IntegerType()),
])

VAT_AMOUNT = T.StructType([
    T.StructField("vatPercent", T.LongType()),
    T.StructField("vatSum", T.LongType()),
])

ITEMS = T.ArrayType(ITEM)
VAT_AMOUNTS = T.ArrayType(VAT_AMOUNT)

# The seven cash box attributes, in receipt field order.
BOX_FIELDS = [
    "cashBoxTaxNumber", "storeTaxNumber", "operatorTaxNumber", "companyTaxNumber",
    "cashRegisterFactoryNumber", "storeType", "cashier",
]

# Receipt fields in the order a cash box writes them.
RECEIPT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("docType", T.IntegerType()),
        T.StructField("docNumber", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in BOX_FIELDS]
    + [
        T.StructField("createDate", T.StringType()),
        T.StructField("sum", T.LongType()),
        T.StructField("cashSum", T.LongType()),
        T.StructField("cashlessSum", T.LongType()),
        T.StructField("items", ITEMS),
        T.StructField("vatAmounts", VAT_AMOUNTS),
    ]
)
RECEIPT_FIELDS = [f.name for f in RECEIPT.fields]

# What a Kafka source delivers, and what the file-backed topic holds.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MONEY = T.DecimalType(18, 2)          # one receipt, major units
MONEY_TOTAL = T.DecimalType(28, 2)    # a sum of receipts

REVENUE = T.StructType([
    T.StructField("docType", T.IntegerType()),
    T.StructField("createDate", T.DateType()),
    T.StructField("sum", MONEY),
    T.StructField("vatSum", MONEY),
])

CASH_BOX = T.StructType(
    [T.StructField(name, T.StringType()) for name in BOX_FIELDS]
    + [T.StructField("currency", T.StringType())]
)

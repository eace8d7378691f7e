"""Column names and types shared by every job.

The stored pricing table is keyed by five columns (KEY) and carries three
payload columns (PAYLOAD).  Prices are exact decimals so that comparisons and
content fingerprints never depend on floating point rounding.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
PRICE_SQL = "decimal(18,4)"

KEY = [
    "procedure_code",
    "mdcr_carrier_id",
    "mdcr_fee_schd_id",
    "pcd_modifier",
    "procedure_fee_year",
]
PAYLOAD = ["fee_schd_price", "pos_fee_schd_price", "fee_schd_type_code"]
PRICING_COLUMNS = KEY + PAYLOAD

# Standard record columns before the year is attached (one row per parsed line).
STANDARD_COLUMNS = [
    "file_code",
    "source_file",
    "path",
    "row_ord",
    "procedure_code",
    "mdcr_carrier_id",
    "mdcr_fee_schd_id",
    "pcd_modifier",
    "fee_schd_price",
    "pos_fee_schd_price",
    "fee_schd_type_code",
]
# Standard records with the completed key, the input to every merge.
KEYED_COLUMNS = STANDARD_COLUMNS[:8] + ["procedure_fee_year"] + PAYLOAD

LEDGER_COLUMNS = [
    "file_code",
    "source_file",
    "calendar_year",
    "quarter",
    "description",
    "record_count",
    "content_hash",
    "processed_at",
    "status",
]

CATALOG_COLUMNS = [
    "source_file",
    "file_code",
    "description",
    "calendar_year",
    "quarter",
    "detail_url",
    "fetched_at",
    "listing_pos",
]

PRICING_SCHEMA = T.StructType(
    [
        T.StructField("procedure_code", T.StringType(), False),
        T.StructField("mdcr_carrier_id", T.StringType(), False),
        T.StructField("mdcr_fee_schd_id", T.StringType(), False),
        T.StructField("pcd_modifier", T.StringType(), False),
        T.StructField("procedure_fee_year", T.IntegerType(), False),
        T.StructField("fee_schd_price", PRICE, True),
        T.StructField("pos_fee_schd_price", PRICE, True),
        T.StructField("fee_schd_type_code", T.StringType(), True),
    ]
)

# Landed text lines: every column is read as written, nothing inferred.
RELEASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_code", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SOURCES = ("CLFS", "MPFS")
# The field that must be present in every record, per source.
CODE_FIELD = "hcpcs_code"
# Every field that records are made from.
FIELDS = (
    CODE_FIELD,
    "modifier",
    "description",
    "effective_date",
    "termination_date",
    "indicator",
    "price",
    "carrier_id",
    "locality",
    "year",
    "non_facility_price",
    "facility_price",
    "status_code",
)
# The main price field of each source, used when quarantining unreadable prices.
MAIN_PRICE_FIELD = {"CLFS": "price", "MPFS": "non_facility_price"}

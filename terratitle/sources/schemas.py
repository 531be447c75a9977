"""Declared schemas of the raw land tables.

Column names and types are the agreement between the upstream extracts and
every job here.  All columns are nullable; which ones are always filled is a
data promise, not a schema property.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_ACRES = T.DecimalType(18, 6)
_FRACTION = T.DecimalType(18, 10)
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "wells": _schema(
        ("well_uid", _L), ("well_name", _S), ("status", _S), ("dev_run_id", _L),
        ("dev_run_name", _S), ("clearance_status", _S), ("updated_at", _TS),
    ),
    "well_units": _schema(
        ("well_uid", _L), ("unit_uid", _L), ("unit_name", _S), ("unit_status", _S),
        ("intersect_length", _D), ("well_stage", _S),
    ),
    "unit_parcels": _schema(
        ("unit_uid", _L), ("unit_name", _S), ("parcel_link", _S), ("percent_in_unit", _D),
        ("intersect_acreage", _D), ("gross_acre", _D), ("status", _S),
    ),
    "crossings": _schema(
        ("well_uid", _L), ("parcel_link", _S), ("well_name", _S), ("well_stage", _S), ("layer", _S),
    ),
    "milestones": _schema(
        ("well_uid", _L), ("milestone", _S), ("start_date", _DATE), ("dev_run_id", _L),
        ("schedule", _S), ("loaded_at", _TS),
    ),
    "parcels": _schema(
        ("parcel_id", _L), ("parcel_link", _S), ("name", _S), ("state", _S), ("county", _S),
        ("gross_acreage", _ACRES), ("post_drilling_acreage", _ACRES), ("workflow_status", _S),
    ),
    "tract_parcels": _schema(
        ("link_id", _L), ("tract_id", _L), ("tract_name", _S), ("tract_state", _S),
        ("tract_county", _S), ("tract_status", _S), ("parcel_id", _L), ("parcel_link_text", _S),
    ),
    "rights": _schema(
        ("right_id", _L), ("tract_id", _L), ("record_type", _S), ("owner_name", _S),
        ("owner_name_text", _S), ("interest", _FRACTION), ("royalty_rate", _FRACTION),
        ("lease_burden", _FRACTION), ("unit_formation", _B), ("wi_status", _S), ("status", _S),
        ("suspense_recommended", _B), ("comments", _S), ("created_by", _L), ("created_at", _TS),
    ),
    "title_orders": _schema(
        ("order_id", _L), ("parcel_link", _S), ("parcel_text", _S), ("state", _S), ("county", _S),
        ("order_type", _S), ("order_status", _S), ("quality", _S), ("certifier", _S),
        ("date_ordered", _DATE), ("date_received", _DATE), ("date_invoiced", _DATE),
        ("vendor_expected", _DATE), ("vendor_due", _DATE), ("created_at", _TS),
        ("title_cost", _MONEY), ("estimated_cost", _MONEY),
    ),
    "agreements": _schema(
        ("row_id", _L), ("parcel_link", _S), ("agreement_number", _S), ("agreement_type", _S),
        ("agreement_name", _S), ("original_lessee", _S), ("agreement_date", _DATE),
        ("acres_gross", _D), ("acres_net", _D), ("participant_name", _S),
        ("arrangement_status", _S), ("health_flag", _S),
    ),
    "staff": _schema(
        ("contact_id", _L), ("user_id", _L), ("full_name", _S), ("job_title", _S),
        ("contact_status", _S), ("manager_contact_id", _L),
    ),
    "forecasts": _schema(
        ("forecast_id", _L), ("plan_year", T.IntegerType()), ("state", _S), ("county", _S),
        ("status", _S), ("action", _S), ("unit_cost", _MONEY),
    ),
    "clearances": _schema(
        ("clearance_id", _L), ("well_uid", _L), ("dev_run_id", _L), ("dev_run_name", _S),
        ("status", _S), ("updated_at", _TS),
    ),
}

# Every folder of land tables has these twelve; clearances come as an extract of their own.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "clearances")

# Tables that carry a parcel link column, and its name.
LINK_COLUMNS: dict[str, str] = {
    "crossings": "parcel_link",
    "unit_parcels": "parcel_link",
    "parcels": "parcel_link",
    "title_orders": "parcel_link",
    "agreements": "parcel_link",
}

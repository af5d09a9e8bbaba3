"""Declared schemas of the CRM and marketing-automation extracts.

Reading with a declared schema keeps types stable across files and lets a
scan fail loudly when an extract changes shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRM_ACCOUNTS = _struct(
    ("account_id", _S), ("account_name", _S), ("parent_account_id", _S), ("territory_name", _S),
    ("account_classification", _S), ("email_address", _S), ("business_size", _S), ("erp_system", _S),
    ("account_stage", _S), ("lead_source", _S), ("online_presence", _S), ("industry", _S),
    ("type_wholesale", _I), ("type_distributor", _I), ("type_retail", _I), ("type_manufacturing", _I),
    ("type_services", _I), ("number_of_employees", _I), ("status_code", _I), ("lead_score", _I),
    ("annual_revenue_usd", _D), ("deleted_on", _TS), ("mal_date", _TS), ("valid_from", _TS), ("valid_to", _TS),
)

CRM_CONTACTS = _struct(
    ("contact_id", _S), ("contact_name", _S), ("account_id", _S), ("department_code", _S), ("department", _S),
    ("seniority", _S), ("contact_erp_system", _S), ("lead_id", _L), ("status_code", _I), ("key_contact", _I),
    ("mkt_lead_score", _I), ("demographic_score", _I), ("deleted_on", _TS), ("valid_from", _TS), ("valid_to", _TS),
)

CRM_OPPORTUNITIES = _struct(
    ("opportunity_id", _S), ("account_id", _S), ("qo_rating", _S), ("state", _S), ("potential_customer_type", _S),
    ("sales_process", _S), ("purchase_timeframe", _S), ("reengaged_opportunity", _S),
    ("validated_creation_source", _S), ("creation_source", _S), ("primary_bu", _I), ("process_stage", _I),
    ("created_on", _TS), ("actual_close_date", _TS), ("deleted_on", _TS), ("valid_from", _TS), ("valid_to", _TS),
)

STAGE_DATES = _struct(
    ("opportunity_id", _S), ("psl_date", _TS), ("sal_date", _TS), ("qo_date", _TS), ("deal_date", _TS),
    *[(f"stage{i}_date", _TS) for i in range(7)],
)

CRM_ACTIVITIES = _struct(
    ("activity_id", _S), ("regarding_id", _S), ("id_type", _S), ("regarding_name", _S), ("activity_type", _S),
    ("state_name", _S), ("status_name", _S), ("call_duration", _D), ("created_on", _TS),
)

EVENT_VISITS = _struct(
    ("activity_id", _S), ("event_name", _S), ("contact_id", _S), ("account_id", _S), ("contact_name", _S),
    ("non_attendance_reason", _S), ("subscription_status", _S), ("account_name", _S), ("priority", _S),
    ("created_on", _TS), ("deleted_on", _TS),
)

MKT_ACTIVITIES = _struct(
    ("id", _L), ("lead_id", _L), ("campaign_id", _L), ("primary_attribute_value_id", _L), ("activity_type_id", _I),
    ("activity_guid", _S), ("primary_attribute_value", _S), ("activity_date", _TS),
)

MKT_ATTRIBUTES = _struct(("attribute_id", _L), ("activity_id", _L), ("name", _S), ("value", _S))

ACTIVITY_TYPES = _struct(("activity_type_id", _I), ("name", _S), ("description", _S), ("api_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "crm_accounts": CRM_ACCOUNTS,
    "crm_contacts": CRM_CONTACTS,
    "crm_opportunities": CRM_OPPORTUNITIES,
    "stage_dates": STAGE_DATES,
    "crm_activities": CRM_ACTIVITIES,
    "event_visits": EVENT_VISITS,
    "mkt_activities": MKT_ACTIVITIES,
    "mkt_attributes": MKT_ATTRIBUTES,
    "activity_types": ACTIVITY_TYPES,
}

"""Table schemas, enum value lists, column defaults and text limits of the parcel back office.

Every domain table is read with the schema declared here, so a file with a missing or
retyped column fails at the scan instead of deep inside a query.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AS_OF = "2025-06-30 18:00:00"
"""Default evaluation moment; reports take it in place of the current time so results are repeatable."""

HIGH_VALUE_THRESHOLD = 5_000_000
"""Declared value (VND) strictly above which an order is high value."""


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, B, D, TS = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "order_categories": _struct(
        ("category_id", L, False), ("category_name", S, False), ("description", S, True),
        ("max_delivery_hours", I, True), ("requires_signature", B, True),
        ("requires_insurance", B, True), ("surcharge_rate", DecimalType(5, 2), True),
        ("allowed_vehicle_types", ArrayType(S, True), True),
    ),
    "customers": _struct(
        ("customer_id", L, False), ("customer_name", S, True), ("phone_number", S, True),
        ("email", S, True), ("address", S, True), ("ward", S, True), ("district", S, True),
        ("city", S, True), ("created_at", TS, True), ("notes", S, True),
    ),
    "customer_preferences": _struct(
        ("preference_id", L, False), ("customer_id", L, True), ("preferred_time_slot", S, True),
        ("blackout_start", S, True), ("blackout_end", S, True), ("contact_method", S, True),
        ("max_daily_attempts", I, True), ("special_notes", S, True), ("updated_at", TS, True),
    ),
    "vehicles": _struct(
        ("vehicle_id", L, False), ("vehicle_type", S, True), ("license_plate", S, True),
        ("availability", S, True), ("max_weight_kg", DecimalType(8, 2), True),
        ("max_value_vnd", L, True), ("can_carry_fragile", B, True), ("notes", S, True),
    ),
    "parcel_orders": _struct(
        ("order_id", L, False), ("customer_id", L, True), ("category_id", L, True),
        ("order_date", TS, True), ("status", S, True), ("declared_value_vnd", L, True),
        ("weight_kg", DecimalType(8, 2), True), ("is_fragile", B, True), ("is_high_value", B, True),
        ("recipient_name", S, True), ("recipient_phone", S, True), ("delivery_address", S, True),
        ("special_instructions", S, True), ("deadline_date", TS, True), ("created_at", TS, True),
    ),
    "deliveries": _struct(
        ("delivery_id", L, False), ("order_id", L, True), ("vehicle_id", L, True),
        ("driver_name", S, True), ("driver_phone", S, True), ("scheduled_date", D, True),
        ("delivery_date", D, True), ("status", S, True), ("actual_delivery_time", TS, True),
        ("notes", S, True), ("created_at", TS, True),
    ),
    "delivery_attempts": _struct(
        ("attempt_id", L, False), ("delivery_id", L, True), ("attempt_number", I, True),
        ("attempt_time", TS, True), ("failure_reason", S, True), ("contact_attempted", B, True),
        ("notes", S, True), ("next_attempt_scheduled", TS, True), ("resolved_at", TS, True),
    ),
    "order_issues": _struct(
        ("issue_id", L, False), ("order_id", L, True), ("delivery_id", L, True),
        ("issue_type", S, True), ("reported_by", S, True), ("severity", S, True),
        ("description", S, True), ("resolution", S, True), ("resolution_notes", S, True),
        ("reported_at", TS, True), ("resolved_at", TS, True),
    ),
    "delivery_ratings": _struct(
        ("rating_id", L, False), ("delivery_id", L, True), ("order_condition", I, True),
        ("driver_service", I, True), ("delivery_time", I, True), ("comment", S, True),
        ("rated_at", TS, True),
    ),
    "expenses": _struct(
        ("expense_id", L, False), ("delivery_id", L, True), ("expense_type", S, True),
        ("amount", DecimalType(12, 2), True), ("description", S, True), ("expense_date", D, True),
        ("created_at", TS, True),
    ),
    "action_requests": _struct(
        ("request_id", L, False), ("requested_at", TS, True), ("kind", S, True),
        ("requested_by", S, True), ("order_id", L, True), ("vehicle_id", L, True),
        ("driver_name", S, True), ("driver_phone", S, True), ("scheduled_date", D, True),
        ("delivery_id", L, True), ("failure_reason", S, True), ("issue_id", L, True),
        ("resolution", S, True), ("notes", S, True),
    ),
    "delivery_rescheduled": _struct(
        ("reschedule_id", L, False), ("original_delivery_id", L, True), ("reason", S, True),
        ("old_scheduled_date", D, True), ("new_scheduled_date", D, True), ("new_time_slot", S, True),
        ("auto_scheduled", B, True), ("notes", S, True), ("created_at", TS, True),
    ),
    "users": _struct(
        ("user_id", L, False), ("username", S, True), ("role", S, True), ("full_name", S, True), ("email", S, True),
        ("is_active", B, True), ("created_at", TS, True), ("updated_at", TS, True),
    ),
    "audit_log": _struct(("file_name", S, False), ("line_number", L, False), ("line", S, True)),
}

RESCHEDULE_SCHEMA = SCHEMAS["delivery_rescheduled"]

DOMAIN_TABLES = [
    "order_categories", "customers", "customer_preferences", "vehicles", "parcel_orders",
    "deliveries", "delivery_attempts", "order_issues", "delivery_ratings", "expenses",
]
"""The ten stored domain tables, parents before children."""

PRIMARY_KEYS = {name: SCHEMAS[name].fields[0].name for name in SCHEMAS if name != "audit_log"}

REPEATABLE = {"delivery_attempts": "attempt_id", "expenses": "expense_id", "action_requests": "request_id",
              "delivery_rescheduled": "reschedule_id"}
"""Tables whose rows may arrive twice as exact copies; the key identifies a copy."""

# Enum values in declaration order, which is also their sort order.
VEHICLE_TYPES = ["motorbike", "van", "truck", "refrigerated_truck"]
AVAILABILITY = ["available", "in_use", "maintenance"]
ORDER_STATUS = ["pending", "assigned", "in_transit", "delivered", "failed", "returned"]
DELIVERY_STATUS = ["scheduled", "in_progress", "completed", "failed", "returned"]
FAILURE_REASONS = ["no_answer", "not_home", "refused", "wrong_address", "damaged_on_arrival", "other"]
RESCHEDULE_REASONS = ["customer_busy", "package_issue", "driver_issue", "weather", "traffic", "other"]
ISSUE_TYPES = ["damaged", "wrong_item", "missing_item", "refused_quality", "address_mismatch", "other"]
REPORTED_BY = ["driver", "customer", "manager"]
SEVERITY = ["low", "medium", "high", "critical"]
RESOLUTIONS = ["resend", "refund", "partial_refund", "reinspect", "dismissed", "pending"]
EXPENSE_TYPES = ["fuel", "toll", "handling", "insurance", "failed_attempt", "other"]
TIME_SLOTS = ["morning", "afternoon", "evening", "anytime"]
CONTACT_METHODS = ["call", "sms", "email", "any"]

# Column rules per table, in column order: default (filled into NULLs before checking; these
# are the defaults a load applies: statuses, slot, contact method, severity, resolution, amount
# and declared value 0, scores 5, attempt number 1, daily attempts 3, created/updated time
# as_of), required (NOT NULL after defaults), enum (allowed values), max_len (VARCHAR length),
# set_of (every array element must be one of these values).
COLUMN_RULES: dict[str, dict[str, dict]] = {
    "order_categories": {
        "category_id": {"required": True},
        "category_name": {"required": True, "max_len": 50},
        "max_delivery_hours": {"required": True},
        "requires_signature": {"required": True},
        "requires_insurance": {"required": True},
        "surcharge_rate": {"required": True},
        "allowed_vehicle_types": {"required": True, "set_of": VEHICLE_TYPES},
    },
    "customers": {
        "customer_id": {"required": True},
        "customer_name": {"required": True, "max_len": 100},
        "phone_number": {"required": True, "max_len": 15},
        "email": {"max_len": 100},
        "address": {"required": True},
        "ward": {"max_len": 100},
        "district": {"max_len": 100},
        "city": {"max_len": 50},
        "created_at": {"default": "as_of", "required": True},
    },
    "customer_preferences": {
        "preference_id": {"required": True},
        "customer_id": {"required": True},
        "preferred_time_slot": {"default": "anytime", "required": True, "enum": TIME_SLOTS},
        "contact_method": {"default": "any", "required": True, "enum": CONTACT_METHODS},
        "max_daily_attempts": {"default": "3", "required": True},
        "updated_at": {"default": "as_of", "required": True},
    },
    "vehicles": {
        "vehicle_id": {"required": True},
        "vehicle_type": {"required": True, "enum": VEHICLE_TYPES},
        "license_plate": {"required": True, "max_len": 20},
        "availability": {"default": "available", "required": True, "enum": AVAILABILITY},
        "max_weight_kg": {"required": True},
        "can_carry_fragile": {"required": True},
    },
    "parcel_orders": {
        "order_id": {"required": True},
        "customer_id": {"required": True},
        "category_id": {"required": True},
        "order_date": {"required": True},
        "status": {"default": "pending", "required": True, "enum": ORDER_STATUS},
        "declared_value_vnd": {"default": "0", "required": True},
        "weight_kg": {"required": True},
        "is_fragile": {"required": True},
        "is_high_value": {"required": True},
        "recipient_name": {"required": True, "max_len": 100},
        "recipient_phone": {"required": True, "max_len": 15},
        "delivery_address": {"required": True},
        "created_at": {"default": "as_of", "required": True},
    },
    "deliveries": {
        "delivery_id": {"required": True},
        "order_id": {"required": True},
        "vehicle_id": {"required": True},
        "driver_name": {"required": True, "max_len": 100},
        "driver_phone": {"max_len": 15},
        "scheduled_date": {"required": True},
        "status": {"default": "scheduled", "required": True, "enum": DELIVERY_STATUS},
        "created_at": {"default": "as_of", "required": True},
    },
    "delivery_attempts": {
        "attempt_id": {"required": True},
        "delivery_id": {"required": True},
        "attempt_number": {"default": "1", "required": True},
        "attempt_time": {"required": True},
        "failure_reason": {"required": True, "enum": FAILURE_REASONS},
        "contact_attempted": {"required": True, "default": "false"},
    },
    "order_issues": {
        "issue_id": {"required": True},
        "order_id": {"required": True},
        "issue_type": {"required": True, "enum": ISSUE_TYPES},
        "reported_by": {"required": True, "enum": REPORTED_BY},
        "severity": {"default": "medium", "required": True, "enum": SEVERITY},
        "resolution": {"default": "pending", "required": True, "enum": RESOLUTIONS},
        "reported_at": {"required": True},
    },
    "delivery_ratings": {
        "rating_id": {"required": True},
        "delivery_id": {"required": True},
        "order_condition": {"default": "5", "required": True},
        "driver_service": {"default": "5", "required": True},
        "delivery_time": {"default": "5", "required": True},
        "rated_at": {"required": True},
    },
    "expenses": {
        "expense_id": {"required": True},
        "delivery_id": {"required": True},
        "expense_type": {"required": True, "enum": EXPENSE_TYPES},
        "amount": {"default": "0", "required": True},
        "expense_date": {"required": True, "default": "as_of_date"},
        "created_at": {"default": "as_of", "required": True},
    },
}

# Foreign keys: (child table, column, parent table). A NULL child value never dangles.
FOREIGN_KEYS = [
    ("customer_preferences", "customer_id", "customers"),
    ("parcel_orders", "customer_id", "customers"),
    ("parcel_orders", "category_id", "order_categories"),
    ("deliveries", "order_id", "parcel_orders"),
    ("deliveries", "vehicle_id", "vehicles"),
    ("delivery_attempts", "delivery_id", "deliveries"),
    ("order_issues", "order_id", "parcel_orders"),
    ("order_issues", "delivery_id", "deliveries"),
    ("delivery_ratings", "delivery_id", "deliveries"),
    ("expenses", "delivery_id", "deliveries"),
]

# Unique keys beyond the primary key. Text columns compare without case, accents or trailing spaces.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "order_categories": [["category_name"]],
    "vehicles": [["license_plate"]],
    "customer_preferences": [["customer_id"]],
    "delivery_ratings": [["delivery_id"]],
    "delivery_attempts": [["delivery_id", "attempt_number"]],
}

"""Lookup values and rule constants shared by the whole warehouse."""

# Raw tokens that an export uses for "no value"; matched exactly, untrimmed.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Care-level labels (lower-cased, outer white space stripped) and their codes.
CARE_LEVEL_CODES = {
    "il": "IL",
    "independent": "IL",
    "independent living": "IL",
    "al": "AL",
    "assisted": "AL",
    "assisted living": "AL",
    "mc": "MC",
    "memory": "MC",
    "memory care": "MC",
}

# Valid ranges of scored fields.
ACUITY_MIN, ACUITY_MAX = 1, 10
SEVERITY_MIN, SEVERITY_MAX = 1, 5
RATING_MIN, RATING_MAX = 1, 5

# Reject and anomaly reasons.
REASON_ACUITY = "acuity_score_out_of_range"
REASON_FUTURE_DISCHARGE = "future_dated_discharge"
REASON_UNKNOWN_COMMUNITY = "unknown_community_id"
REASON_UNRESOLVABLE_RATE = "unresolvable_hourly_rate"
REASON_LEAD_COLLISION = "duplicate_lead_id_conflicting_data"
REASON_FILE_REVISED = "source_file_content_revised"

# Change reasons written on synthesised care-level versions.
OPENING_VERSION_REASON = (
    "Admission (opening balance, backfilled from earliest recorded change's previous_level)"
)
SEED_VERSION_REASON = "Admission (no recorded change events in window)"

# Lineage columns carried by every landed source row.
SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
LINEAGE = (SOURCE_FILE, INGESTED_AT)

# Business columns of each source export, in export order.
SOURCE_COLUMNS = {
    "resident_snapshots": (
        "resident_id", "community_id", "first_name", "last_name", "dob", "gender",
        "admit_date", "discharge_date", "care_level", "acuity_score", "preferred_language",
    ),
    "care_changes": ("resident_id", "change_date", "previous_level", "new_level", "reason"),
    "incident_reports": (
        "incident_id", "resident_id", "community_id", "incident_date", "incident_type",
        "severity", "reported_by",
    ),
    "unit_snapshots": ("unit_id", "community_id", "unit_type", "monthly_rent", "snapshot_date"),
    "leases": (
        "lease_id", "resident_id", "unit_id", "community_id", "move_in_date", "move_out_date",
        "move_out_reason", "monthly_rate",
    ),
    "shifts": (
        "shift_id", "community_id", "employee_id", "role", "shift_date", "hours_worked",
        "hourly_rate", "shift_type",
    ),
    "reviews": (
        "review_id", "community_id", "review_date", "rating", "review_text", "response_text",
        "responded_at",
    ),
    "leads": (
        "lead_id", "community_id", "lead_source", "created_date", "tour_date", "deposit_date",
        "move_in_date", "status", "lost_reason",
    ),
}
SOURCE_TABLES = tuple(SOURCE_COLUMNS)

# Date columns of each source.
SOURCE_DATE_COLUMNS = {
    "resident_snapshots": ("dob", "admit_date", "discharge_date"),
    "care_changes": ("change_date",),
    "incident_reports": ("incident_date",),
    "unit_snapshots": ("snapshot_date",),
    "leases": ("move_in_date", "move_out_date"),
    "shifts": ("shift_date",),
    "reviews": ("review_date", "responded_at"),
    "leads": ("created_date", "tour_date", "deposit_date", "move_in_date"),
}

# Numeric columns of each source.
SOURCE_NUMERIC_COLUMNS = {
    "resident_snapshots": ("acuity_score",),
    "incident_reports": ("severity",),
    "unit_snapshots": ("monthly_rent",),
    "leases": ("monthly_rate",),
    "shifts": ("hours_worked",),
    "reviews": ("rating",),
}

# Sources whose rows carry a community_id.
COMMUNITY_SOURCES = tuple(t for t, cols in SOURCE_COLUMNS.items() if "community_id" in cols)

# Exact decimal type for money, hours and scores.
DECIMAL = "decimal(18,4)"

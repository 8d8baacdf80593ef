"""Explicit schemas for the input tables.

Reading with them skips schema inference, fills missing columns with null, ignores undeclared
columns and allows a missing table to be treated as empty.
"""

_ID_ARRAY_TYPE = "array<struct<id: string>>"

SCHEMAS = {
    "lms_users": """
        id bigint, firstname string, lastname string, timecreated bigint, lastaccess bigint,
        deleted int, gender string, cadre string, program_stage string, is_sister int""",
    "lms_memberships": """
        id bigint, kind string, userid bigint, cohortid bigint, enrolid bigint,
        timecreated bigint""",
    "lms_grades": """
        id bigint, userid bigint, itemid bigint, rawgrade double, rawgrademax double,
        timemodified bigint""",
    "lms_completions": """
        id bigint, userid bigint, coursemoduleid bigint, completionstate int,
        timemodified bigint""",
    "lms_certificates": """
        id bigint, userid bigint, courseid bigint, templateid bigint, timecreated bigint""",
    "lms_catalog": """
        id bigint, kind string, name string, idnumber string, courseid bigint, category bigint,
        instance bigint, module int""",
    "tracked_entities": """
        tracked_entity string, tracked_entity_type string, created_at string, updated_at string,
        org_unit string, inactive boolean, deleted boolean,
        program_owners array<struct<org_unit: string>>,
        attributes array<struct<attribute: string, value: string>>""",
    "tracker_enrollments": """
        enrollment string, tracked_entity string, org_unit string, program string, status string,
        enrolled_at string""",
    "tracker_events": """
        event string, status string, program string, program_stage string, enrollment string,
        tracked_entity string, org_unit string, org_unit_name string, occurred_at string,
        created_at string, updated_at string, deleted boolean, attribute_option_combo string,
        attribute_category_options string,
        data_values array<struct<data_element: string, value: string>>""",
    "facility_values": """
        data_element string, period string, org_unit string, category_option_combo string,
        value string, created string, followup boolean""",
    "national_responses": """
        response_id bigint, country string, fetched_at timestamp, status int, body string""",
    "hub_metadata": f"""
        id string, kind string, name string, code string, parent string, program_type string,
        program_stages {_ID_ARRAY_TYPE}, organisation_units {_ID_ARRAY_TYPE},
        elements array<struct<data_element: struct<id: string>>>,
        options array<struct<id: string, code: string, name: string>>""",
}

# Composite keys for a facility's time series and for a single monthly value within it.
SERIES_KEY = ("data_element", "org_unit", "category_option_combo")
VALUE_KEY = ("data_element", "period", "org_unit", "category_option_combo")

"""Jobs paired with the expected-result SQL that states their result."""
from auditlake.plans import quality as qa
from auditlake.plans import schemas as sc

# Expected-result SQL whose text depends on the tables' columns: (job, sql builder of source_dir).
SCHEMA_DRIVEN = {
    "scan_slashed_date_columns": (qa.scan_slashed_date_columns, qa.scan_slashed_date_columns_sql),
    "sample_slashed_date_values": (qa.sample_slashed_date_values, qa.sample_slashed_date_values_sql),
    "null_profile_by_column": (qa.null_profile_by_column, qa.null_profile_by_column_sql),
    "discover_source_schema": (sc.discover_source_schema, sc.discover_source_schema_sql),
    "schema_drift_report": (sc.schema_drift_report, sc.schema_drift_report_sql),
}

"""Table schemas of the CRM export. The first column of each table is its primary key."""

CRM_TABLES = (
    "sales_reps",
    "accounts",
    "contacts",
    "leads",
    "deals",
    "deal_stage_history",
    "activities",
)

COLUMNS = {
    "sales_reps": {
        "rep_id": "bigint",
        "name": "string",
        "email": "string",
        "region": "string",
        "hire_date": "date",
        "termination_date": "date",
        "is_active": "boolean",
        "annual_quota_usd": "double",
    },
    "accounts": {
        "account_id": "bigint",
        "account_name": "string",
        "domain": "string",
        "industry": "string",
        "employee_count": "bigint",
        "size_band": "string",
        "region": "string",
        "country": "string",
        "annual_revenue_usd": "double",
        "owner_rep_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "contacts": {
        "contact_id": "bigint",
        "account_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "job_title": "string",
        "seniority": "string",
        "created_at": "timestamp_ntz",
    },
    "leads": {
        "lead_id": "bigint",
        "created_at": "timestamp_ntz",
        "source": "string",
        "contact_id": "bigint",
        "account_id": "bigint",
        "owner_rep_id": "bigint",
        "status": "string",
        "status_changed_at": "timestamp_ntz",
        "disqualify_reason": "string",
        "converted_deal_id": "bigint",
    },
    "deals": {
        "deal_id": "bigint",
        "deal_name": "string",
        "account_id": "bigint",
        "primary_contact_id": "bigint",
        "lead_id": "bigint",
        "owner_rep_id": "bigint",
        "deal_type": "string",
        "source": "string",
        "product_tier": "string",
        "stage": "string",
        "amount_usd": "double",
        "probability_pct": "bigint",
        "expected_close_date": "date",
        "created_at": "timestamp_ntz",
        "stage_changed_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "is_closed": "boolean",
        "is_won": "boolean",
        "lost_reason": "string",
    },
    "deal_stage_history": {
        "history_id": "bigint",
        "deal_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "from_stage": "string",
        "to_stage": "string",
        "amount_usd": "double",
        "probability_pct": "bigint",
        "expected_close_date": "date",
        "owner_rep_id": "bigint",
    },
    "activities": {
        "activity_id": "bigint",
        "activity_at": "timestamp_ntz",
        "activity_type": "string",
        "direction": "string",
        "outcome": "string",
        "duration_min": "bigint",
        "rep_id": "bigint",
        "contact_id": "bigint",
        "account_id": "bigint",
        "lead_id": "bigint",
        "deal_id": "bigint",
    },
    "stored_briefings": {
        "entry_id": "bigint",
        "deal_id": "bigint",
        "deal_name": "string",
        "generated_on": "date",
        "model": "string",
        "material_key": "string",
        "body": "string",
        "stale": "boolean",
        "stale_reason": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
    },
    "export_info": {"data_through": "date"},
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table].items()
    )


def get_primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(COLUMNS[table]))

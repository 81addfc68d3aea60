"""Declared schemas of the extracts. All columns are nullable and any table may contain duplicate rows."""

ACCOUNTS = "cust_sf_account"
USERS = "cust_sf_user"
TEAM_MEMBERS = "cust_sf_account_team_member"
SUBSCRIPTIONS = "cust_sf_subscription"
CUSTOMERS = "dim_customer"
PLANS = "dim_subscription_plan"
INDUSTRIES = "dim_industry"
OPPORTUNITIES = "cust_sf_opportunity"
PROJECTS = "cust_gae_account"
EXPERIMENTS = "cust_gae_experiment"
EXPERIMENT_LINES = "cust_gae_experiment_delta"
CUSTOMER_CHANGES = "dim_customer_change"
REVENUE_ENTRIES = "cust_sf_account_mrr"

COLUMNS: dict[str, dict[str, str]] = {
    ACCOUNTS: {
        "account_id": "string",
        "account_name": "string",
        "account_number": "string",
        "recurly_account_code": "string",
        "monthly_recurring_revenue": "decimal(18,2)",
        "owner_id": "string",
        "industry_id": "string",
        "recurly_subscriber": "string",
        "recurly_plan_code": "string",
        "customer_type": "string",
        "region": "string",
    },
    USERS: {"user_id": "string", "user_name": "string", "user_role_id": "string"},
    TEAM_MEMBERS: {
        "account_id": "string",
        "user_id": "string",
        "team_member_role": "string",
    },
    SUBSCRIPTIONS: {
        "account_id": "string",
        "account_code": "string",
        "subscription_id": "string",
    },
    CUSTOMERS: {
        "customer_id": "string",
        "current_subscription_id": "bigint",
        "current_subscription_state_id": "int",
    },
    PLANS: {"subscription_id": "bigint"},
    INDUSTRIES: {"industry_id": "string", "industry_name": "string"},
    OPPORTUNITIES: {
        "account_id": "string",
        "subscription_start_date": "timestamp_ntz",
        "stage_name": "string",
        "bookings_type": "string",
        "opportunity_type": "string",
        "close_date": "timestamp_ntz",
        "lost_reason": "string",
        "churn_category": "string",
    },
    PROJECTS: {
        "account_id": "bigint",
        "admin_account_id": "string",
        "project_platforms": "string",
        "project_status": "string",
        "snippet_revision": "bigint",
        "include_geotargeting": "boolean",
        "include_jquery": "boolean",
        "js_file_size": "bigint",
        "usage_cumulative": "bigint",
    },
    EXPERIMENTS: {
        "experiment_id": "bigint",
        "account_id": "bigint",
        "condition_id": "string",
        "audiences": "string",
        "activation_mode": "string",
        "editor_compatibility_mode": "string",
        "percentage_included": "double",
        "status": "string",
        "experiment_type": "string",
        "created_gae": "timestamp_ntz",
    },
    EXPERIMENT_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "raw_line": "string",
    },
    CUSTOMER_CHANGES: {
        "change_id": "bigint",
        "customer_id": "string",
        "current_subscription_id": "bigint",
        "current_subscription_state_id": "int",
        "is_deleted": "boolean",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    REVENUE_ENTRIES: {
        "entry_id": "bigint",
        "account_id": "string",
        "revenue_month": "timestamp_ntz",
        "amount": "decimal(18,2)",
        "recorded_at": "timestamp_ntz",
    },
}

FEEDS = (EXPERIMENT_LINES, CUSTOMER_CHANGES)
REPORT_TABLES = tuple(
    table for table in COLUMNS if table not in (*FEEDS, REVENUE_ENTRIES)
)


def schema_of(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table].items()
    )

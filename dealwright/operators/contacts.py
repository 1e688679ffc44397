"""Contact deduplication.

Records are duplicates if they have the same account, first name and last name, ignoring case and surrounding
spaces. The oldest record is the master. Records without a name in a catch-all account can form a heavily
skewed key, so deduplication uses aggregations rather than window functions.
"""

from pyspark.sql import DataFrame

from dealwright.functions.sql import exprs
from dealwright.functions.text import normalize_text, trim_spaces
from dealwright.operators.joins import lookup_join

DEDUP_KEY = ("account_id", "first_key", "last_key")
OLDEST_FIRST = "struct(created_at, contact_id)"
NUM_SALT_BUCKETS = 4096


def _with_dedup_key(contacts: DataFrame) -> DataFrame:
    return contacts.selectExpr(
        "*",
        f"{normalize_text('first_name')} AS first_key",
        f"{normalize_text('last_name')} AS last_key",
    )


def build_master_mapping(contacts: DataFrame) -> DataFrame:
    """Map each `contact_id` to its `master_contact_id`; a master maps to itself.

    Records are joined to their master on the salted dedup key. A master is replicated only for the salts used
    by its records, which spreads skewed keys across many tasks at no extra cost for other keys.
    """
    salted_contacts = _with_dedup_key(contacts).selectExpr(
        "*", f"pmod(hash(contact_id), {NUM_SALT_BUCKETS}) AS salt"
    )
    salted_masters = (
        salted_contacts.groupBy(*DEDUP_KEY)
        .agg(
            *exprs(
                f"min_by(contact_id, {OLDEST_FIRST}) AS master",
                "count(*) AS records",
                "collect_set(salt) AS salts",
            )
        )
        .filter("records > 1")
        .selectExpr(*DEDUP_KEY, "master", "explode(salts) AS salt")
    )
    return lookup_join(
        salted_contacts, salted_masters, [*DEDUP_KEY, "salt"]
    ).selectExpr("contact_id", "coalesce(master, contact_id) AS master_contact_id")


def merge_duplicates(contacts: DataFrame) -> DataFrame:
    """Return one master record per person, filling a missing phone, job title or seniority from its duplicates."""
    contact_struct = "struct(contact_id, first_name, last_name, email, phone, job_title, seniority, created_at)"
    return (
        _with_dedup_key(contacts)
        .groupBy(*DEDUP_KEY)
        .agg(
            *exprs(
                f"min_by({contact_struct}, {OLDEST_FIRST}) AS master",
                "max(phone) AS any_phone",
                "max(job_title) AS any_job_title",
                "max(seniority) AS any_seniority",
                "count(*) - 1 AS duplicates_merged",
            )
        )
        .selectExpr(
            "master.contact_id",
            "account_id",
            f"{trim_spaces('master.first_name')} AS first_name",
            f"{trim_spaces('master.last_name')} AS last_name",
            f"{normalize_text('master.email')} AS email",
            "coalesce(master.phone, any_phone) AS phone",
            "coalesce(master.job_title, any_job_title) AS job_title",
            "coalesce(master.seniority, any_seniority, 'Unknown') AS seniority",
            "master.created_at",
            "duplicates_merged",
        )
    )


def remap_to_master_contact(
    df: DataFrame, master_mapping: DataFrame, column: str = "contact_id"
) -> DataFrame:
    """Replace the contact ID in `column` with its master ID, or with null if the contact is unknown."""
    with_master = lookup_join(
        df, master_mapping.withColumnRenamed("contact_id", column), column
    )
    columns = (
        f"master_contact_id AS {name}" if name == column else name
        for name in df.columns
    )
    return with_master.selectExpr(*columns)

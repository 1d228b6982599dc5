"""Column expressions for account status and contact details."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from daymark.defaults import ACTIVE_STATUS

SEPARATOR = "_"


def is_active() -> Column:
    """Return whether the account is active, or null if its status is null."""
    return F.expr(f"status = {ACTIVE_STATUS}")


def contact_key() -> Column:
    """Build the reports' user key from raw mobile and email, treating nulls as empty strings."""
    return F.expr(f"concat(coalesce(mobile, ''), '{SEPARATOR}', coalesce(email, ''))")


def normalize_mobile() -> Column:
    """Strip non-digits from the mobile number, returning null if no digits remain."""
    return F.expr("nullif(regexp_replace(mobile, '[^0-9]+', ''), '')")


def normalize_email() -> Column:
    """Trim the email and lowercase its ASCII letters, returning null if it has no ``@``.

    ``lower`` would also change non-ASCII letters. ``translate`` is slow, so it runs only on the
    few addresses that contain an uppercase letter.
    """
    email = F.trim("email")
    lowercased = F.translate(email, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.when(email.rlike("[A-Z]"), lowercased).otherwise(email)
    return F.when(email.contains("@"), normalized)

"""Column expressions for site ids, user ids and record fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the user id column in the target table.
USER_ID_LENGTH = 100


def site_id(siteseq: Column) -> Column:
    """Parse a site id as a bigint, or null if invalid. Allows surrounding spaces, a sign and leading zeros."""
    return F.when(siteseq.rlike(r"\A *[+-]?\d+ *\z"), siteseq.try_cast("bigint"))


def full_user_id(account_id: Column, device_id: Column) -> Column:
    """Return the account id, or the device id for anonymous users. An empty account id does not fall back."""
    return F.coalesce(account_id, device_id)


def cut_user_id(user_id: Column) -> Column:
    """Truncate a user id to the column width of the target table."""
    return F.substring(user_id, 1, USER_ID_LENGTH)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle instead of wide values. Null and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))

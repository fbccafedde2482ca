"""Copies without personal data, in which the same person can still be recognised.

An email becomes a keyed hash (HMAC-SHA-256) of its trimmed, lower-case form: equal emails
give equal pseudonyms in every table and every run, and without the secret nobody can work
one out from an email.  The hash runs in Python workers on purpose.  As a column expression,
the secret would stand in query plans and event logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns with names or free text; empty in a masked copy.
PERSONAL_COLUMNS = frozenset(
    "name firstname lastname first_name last_name display_name login login_name finding_title action_description".split()
)
EMAIL_COLUMNS = frozenset(["email", "responsible_email"])


def pseudonym(email: Column, secret: str) -> Column:
    """Pseudonym of an email, the same whatever its case and outer spaces; null for null."""
    if not secret:
        raise ValueError("a masked copy needs a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(emails: pd.Series) -> pd.Series:
        return emails.map(lambda e: hmac.new(key, e.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash(F.lower(F.trim(email)))


def mask(table: DataFrame, secret: str) -> DataFrame:
    """All rows of ``table`` with empty names and texts and with pseudonyms for emails."""
    out = []
    for f in table.schema.fields:
        column = F.col(f"`{f.name}`")
        if f.name.lower() in PERSONAL_COLUMNS:
            column = F.lit(None).cast(f.dataType)
        elif f.name.lower() in EMAIL_COLUMNS:
            column = pseudonym(column, secret)
        out.append(column.alias(f.name))
    return table.select(*out)
